"""Removal of repeated byte strings against a brute-force version over every suffix."""

from __future__ import annotations

from collections import Counter

import pytest

from parcelhouse.llm.suffix_dedup import remove_repeated_bytes


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if starts[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, x in zip(d, gone, strict=True) if not x)))
    return out


@pytest.mark.parametrize(("partitions", "block", "length"), [(1, 1 << 20, 400), (6, 1 << 20, 50), (5, 3000, 50)])
def test_equals_brute_force(spark, odd_texts, partitions, block, length):
    rows = [*enumerate(odd_texts), (None, "lone text"), (4, "other text under a used id " * 3), (7, odd_texts[7])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digit string").repartition(partitions)
    got = [(str(r.document.doc_id), *r[1:4], bytes(r[4])) for r in remove_repeated_bytes(docs, length=length, block_bytes=block).collect()]
    want = [(str(i), *x) for (i, _), x in zip(rows, brute_force([t for _, t in rows], length), strict=True)]
    assert sorted(got) == sorted(want)


def test_one_passage_in_many_surroundings(spark):
    """Made-up documents that share a passage and nothing else: it goes from all of them, and they keep the rest."""
    own = lambda side: f"concat_ws(' ', transform(sequence(1, 12), k -> sha2(concat('{side}', id, 'x', k), 256)))"
    passage = " shared passage" * 30
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat({own('a')}, '{passage}', {own('b')}) AS text").repartition(16)
    rows = remove_repeated_bytes(docs).select("n_bytes", "n_removed", "n_spans").distinct().collect()
    sizes = {(r.n_bytes - r.n_removed, r.n_spans) for r in rows}
    # A neighbouring character may be the same in several documents, so that it belongs to the repeat.
    assert all(2 * (12 * 65 - 1) - 16 <= left <= 2 * (12 * 65 - 1) and spans == 1 for left, spans in sizes)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
