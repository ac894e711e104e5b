"""Substring removal against a brute-force version over every window."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm.substring_dedup import _SEEDS, _frequent_seeds, _seeds_of, remove_repeated_passages, without_repeated_passages
from parcelhouse.llm.tables import keyed


def kept_words(rows: list[tuple[int | None, str | None]], window: int) -> list[tuple[int, list[str]]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ids = [2**63 - 1 if i is None else i for i, _ in rows]
    least: dict[tuple, int] = {}
    for i, own in zip(ids, words, strict=True):
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            least[key] = min(i, least.get(key, i))
    out = []
    for i, own in zip(ids, words, strict=True):
        gone = {j for k in range(len(own) - window + 1) if least[tuple(own[k : k + window])] < i for j in range(k, k + window)}
        out.append((len(own), [w for j, w in enumerate(own) if j not in gone]))
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_brute_force(spark, odd_texts, partitions):
    rows = list(zip([*range(5, 5 + len(odd_texts) - 1), None], odd_texts, strict=True))
    rows = rows[::-1] + [rows[3], rows[3], (8, "other text under a used id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n_words string, key int")
    got = remove_repeated_passages(docs.repartition(partitions)).select("document.*", "*").collect()
    want = sorted((str(i), n, n - len(kept), " ".join(kept)) for (i, _), (n, kept) in zip(rows, kept_words(rows, 13), strict=True))
    assert sorted((str(r[0]), r[4], r[5], r[6]) for r in got) == want
    assert any(r[5] for r in got) and all(r[1] == "x" for r in got)


def test_copies_of_one_text_in_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        text = " ".join(f"t{k}" for k in range(40))
        docs = spark.createDataFrame([(k, text if k % 5 else f"{text} own{k}") for k in range(100)], "doc_id long, text string")
        got = {r.doc_id: r.text for r in without_repeated_passages(docs.repartition(9)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got[0] == f"{text} own0"
    assert got[1] == ""
    assert got[5] == "own5"


def test_windows_of_a_frequent_phrase_are_dealt_out(spark):
    """Made-up documents with one phrase in different surroundings, and one document twice."""
    around = lambda k, x: " ".join(f"{x}{k}n{j}" for j in range(12))
    rows = [(k, f"{around(k, 'a')} {' '.join(f'p{j}' for j in range(12))} {around(k, 'b')}") for k in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, rows[17][1])], "doc_id long, text string").repartition(4)
    assert {r.document.doc_id: r.n_removed for r in remove_repeated_passages(docs).where("n_removed > 0").collect()} == {5000: 36}
    source = keyed(docs, "doc_id", "text")
    seeds = source.select("id", "version", "text").mapInArrow(_seeds_of(13, 5, _frequent_seeds(source, 13, 5)), _SEEDS)
    assert seeds.groupBy("key").agg(F.sum("windows").alias("n")).agg(F.max("n")).first()[0] < 100


def test_windows_that_differ_are_no_repeats(spark):
    """Made-up words: the fingerprints of the two windows agree in 40 of their 64 bits, and so do their seeds in all."""
    start = " ".join(f"p{k}" for k in range(12))
    docs = spark.createDataFrame([(1, f"{start} c3335229"), (2, f"{start} c2104386")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]


def test_layout_of_the_text_stays(spark, odd_texts):
    """Texts made up for the test."""
    passage = "\n".join(f"t{k}" for k in range(20))
    odd = [(100 + k, f"u{k}\t {text[:60]}\r\n" if text else text) for k, text in enumerate(odd_texts)]
    rows = [(1, passage), (2, f"def f():\n\treturn  1\n\n{passage} \n\n    é end\n"), (3, f" a\n {passage}\t b"), (4, f"{passage}\n"), (5, " x\r\n\ty "), *odd]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_passages(docs.repartition(3)).collect()}
    removed = {r.document.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert [got[k] for k in range(1, 6)] == [passage, "def f():\n\treturn  1\n\n\n\n    é end\n", " a\n b", "\n", " x\r\n\ty "]
    assert all(got[i] == text for i, text in rows if not removed[i])


def test_empty_table_and_digest(spark, tmp_path):
    from parcelhouse.llm.substring_dedup import substring_dedup_report

    schema = "doc_id long, text string, lang string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    spark.createDataFrame([(1, " a  b\n", None), (2, None, None)], schema).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r[1:] for r in substring_dedup_report(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 0, hashlib.sha256(b"a b").hexdigest()), 2: (0, 0, hashlib.sha256(b"").hexdigest())}
