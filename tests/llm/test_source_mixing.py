"""Targets against a plain water-filling loop, and the words that the mix takes."""

from __future__ import annotations

import random
import re

import pytest

from parcelhouse.llm.source_mixing import mix_sources, mixed_documents, rotating_weights


def fill(sizes: dict, weights: dict, epochs: float) -> dict:
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] >= epochs * sizes[s]}
        if not over:
            return target | share
        target |= {s: epochs * sizes[s] for s in over}
        left -= sum(epochs * sizes[s] for s in over)
        free -= over
    return target


def test_targets_and_taken_words(spark):
    """Words made up for the test."""
    rng = random.Random(5)
    sources = [None, "a", "B", "é", "z", "tiny", "empty"]
    rows = [(i, "w " * rng.randint(0, 60), rng.choices(sources[:6], [40, 30, 9, 9, 9, 1])[0]) for i in range(1500)]
    rows += [(9000, None, "empty"), (9001, " ", "empty"), (None, "null id", "a"), (7, rows[7][1], rows[7][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mix_sources(docs, rotating_weights(docs)).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len(re.findall(r"\S+", t or "")) for _, t, x in rows if x == s) for s in sources}
    order = sorted((s for s in sources if s is not None), key=lambda s: s.encode()) + [None]
    want = fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    for s in sources:
        own = [r for r in got if r.document.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert own[0].target == pytest.approx(want[s])
        assert abs(sum(r["size"] * r.copies + r.part for r in own) - want[s]) <= min(60, 0.02 * want[s] + 1)
        assert all(0 <= r.copies <= 3 for r in own)
    assert sum(want.values()) == pytest.approx(sum(sizes.values()))
    again = mix_sources(docs.repartition(3), rotating_weights(docs)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    mixed = mixed_documents(docs, rotating_weights(docs))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies + (r.part > 0) for r in got)


def test_different_texts_under_one_id(spark):
    """Words made up for the test; most of the documents have no id."""
    rows = [(None if k % 10 else k, f"w{k} " * 20, "ab"[k % 2]) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, rotating_weights(docs)).collect()
    for source in "ab":
        own = [r for r in got if r.document.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 10


def test_one_document_is_most_of_a_source(spark):
    """Words made up for the test. The long document comes at any place among the others."""
    for turn in range(4):
        rows = [(k, f"w{k}\t" * 30, "ab"[k % 2]) for k in range(120)] + [(1000 + turn, "  long\n\nx" * 6000, "a"), (2000, None, "a")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        mixed = mixed_documents(docs, spark.createDataFrame([("a", 6.0), ("b", 4.0)], "source string, weight double")).collect()
        for source, want in (("a", 15600 - 5400), ("b", 5400)):  # b reaches its cap
            assert abs(sum(len(r.text.split()) for r in mixed if r.source == source and r.text) - want) <= 0.02 * want
        texts = {text for _, text, _ in rows}
        assert all(r.text in texts or any(text and text.startswith(r.text) for text in texts) for r in mixed)


def test_empty_table_and_missing_weight(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (2, "c", "y", 1)], "doc_id long, text string, source string, size int")
    got = mix_sources(docs, spark.createDataFrame([("x", 1.0)], "source string, weight double")).collect()
    assert {r.document.doc_id: r.copies for r in got} == {1: 1, 2: 0}
    assert mix_sources(docs.limit(0), rotating_weights(docs)).count() == 0
