"""Encoding against the library that the vocabulary is made for, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import regex

from parcelhouse.llm.byte_bpe import _encoding, byte_bpe_report, decode_ids, encode_texts, read_ranks


@pytest.mark.parametrize(("chunk", "overlap"), [(1 << 17, 256), (50, 5), (7, 0)])
def test_ids_and_round_trip(spark, odd_texts, chunk, overlap):
    rng = random.Random(2)
    texts = [*odd_texts[-30:], "a" * 300 + "1" * 200, "x" * 400, " " * 200 + "end", "it's they'll\x1c\x85 　x  \n\n y" * 30, "don't <|endoftext|> stop"]
    texts += ["".join(rng.choices("ab1 \n\t.'é漢😀\x1c s", k=rng.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i // 2, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    ranks = read_ranks()
    encoding = _encoding(ranks)
    got = decode_ids(encode_texts(docs.repartition(3), ranks, chunk=chunk, overlap=overlap), ranks).collect()
    want = sorted((i // 2, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert sorted((r.document.doc_id, r.ids, bytes(r.decoded)) for r in got) == want


def test_digests_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Hello hello"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in byte_bpe_report(spark, str(tmp_path)).collect()}
    ids = _encoding(read_ranks()).encode_ordinary("Hello hello")
    assert got[1][1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(b"Hello hello").hexdigest())
    assert got[2][1:] == (0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert encode_texts(docs.limit(0), read_ranks()).count() == 0


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair encoding as defined: join the neighbours of lowest rank until none has one."""
    parts = [word[k : k + 1] for k in range(len(word))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("chunk", [1 << 14, 40])
def test_ids_against_plain_merges(spark, odd_texts, chunk):
    content = read_ranks()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    split = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    texts = [t or "" for t in odd_texts[-40:]] + ["It's 2024, they'll pay  $5.00!\n\n  été 漢字 😀", "the quick brown fox " * 1200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.document.doc_id: r.ids for r in encode_texts(docs, content, chunk=chunk).collect()}
    assert got == {k: [i for word in split.findall(t) for i in merged(word.encode(), ranks)] for k, t in enumerate(texts)}
