"""Token ids against the tokenizer on whole texts, and packings that hold every piece once. Texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from parcelhouse.llm.sequence_packing import _Words, pack_pieces, packed_sequences, plan_sequences, read_tokenizer, token_pieces


def whole_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def test_ids_pieces_and_sequences(spark, odd_texts):
    rng = random.Random(6)
    texts = [*odd_texts, "Don't stop now  x", "é é ́a \x85b\x1cc", "<|endoftext|> ΑΣ ας 12 3,4!?", "İstanbul ǅ", "ab" * 3000]
    texts += ["".join(rng.choices("aB1 \n\t\r.'é漢😀́\x0b\x0c\x1e　s", k=rng.randint(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    packed = pack_pieces(token_pieces(docs, read_tokenizer(), capacity=500), 500)
    rows = packed.collect()
    ids = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.document.doc_id, r.piece)):
        assert row.start == len(ids[row.document.doc_id]) == 500 * row.piece and row.length == len(row.ids) // 4 <= 500
        ids[row.document.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert [ids[k] for k in range(len(texts))] == whole_ids(texts)

    sequences = {r.sequence_id: bytes(r.ids) for r in packed_sequences(packed).collect()}
    assert all(sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids for r in rows)
    assert sum(map(len, sequences.values())) == 4 * sum(r.length for r in rows) and max(map(len, sequences.values())) <= 2000


def test_words_are_known_whatever_follows_them():
    texts = ["Hotel, hotel. HOTEL! hotel", "a\x01 b\x01\x01 \x01", "J\u030c. j\u030c, xJ\u030c'S I'LL. don't's ('re'x=\u0338 a1b.2", "", "é.e." + "Long" * 40 + ";"]
    data = [t.encode() for t in texts]
    words = _Words(read_tokenizer())
    for _ in range(2):
        ids, bounds = words.ids(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        assert [[*ids[a:b].tolist(), 1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == whole_ids(texts)

    words = _Words(read_tokenizer())
    many = " ".join(f"{a}{b}{c}{mark}" for a in "abcdefghijklmnopqrst" for b in "aeiouy" for c in "bcdfghjklmnpqrst" for mark in ".,!?").encode()
    words.ids(np.frombuffer(many, np.uint8), np.array([0, len(many)]))
    assert len(words._keys) == 20 * 6 * 16 + 4
    assert sum(x.nbytes for x in (words._keys, words._first, words._sizes, words._ids)) < 40 * len(words._keys)


def check(lengths: list[int], capacity: int) -> int:
    """Place pieces by the plan, see that they fill sequences without gaps or overlaps, and count those."""
    counts, taken, filled = Counter(lengths), Counter(), defaultdict(list)
    runs = sorted(plan_sequences(dict(counts), capacity))
    for (length, first, sequence, each, offset), after in zip(runs, [*runs[1:], None], strict=True):
        assert first == taken[length]
        until = after[1] if after and after[0] == length else counts[length]
        for k in range(until - first):
            filled[sequence + k // each].append((offset + k % each * length, length))
        taken[length] = until
    assert taken == counts
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(filled)


def test_plan_is_tight():
    rng = random.Random(1)
    for capacity in (10, 97, 4096):
        for _ in range(20):
            lengths = [min(capacity, int(rng.lognormvariate(0, 1) * capacity / rng.choice([3, 6, 20])) + 1) for _ in range(rng.randint(1, 3000))]
            large = sum(3 * x > capacity for x in lengths)
            least = max(-(-sum(lengths) // capacity), sum(2 * x > capacity for x in lengths), -(-large // 2))
            assert check(lengths, capacity) <= 1.12 * least + 2
    assert check([5, 5, 5], 10) == 2 and check([4, 6, 4, 6, 7, 3], 10) == 3 and check([1] * 25, 10) == 3


def test_many_equal_lengths_in_many_tasks(spark):
    rows = spark.range(0, 5000, 1, 13).selectExpr("id", "if(id % 3 = 0, 7, id % 10 + 1) as length", "'own' as offset")
    packed = pack_pieces(rows, 10).collect()
    places = {(r.sequence_id, r.offset + k) for r in packed for k in range(r.length)}
    assert len(packed) == 5000 and len(places) == sum(r.length for r in packed) and max(at for _, at in places) < 10


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, read_tokenizer())).count() == 0
