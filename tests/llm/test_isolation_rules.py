"""Rule statistics against plain Python, and the forest's verdicts on labelled rows it hasn't seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from parcelhouse.llm.isolation_rules import grow_forest, judge_documents, keep_good_documents, threshold

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_python(spark, odd_texts):
    texts = [*odd_texts, "a b c\na b c\n\n \na b c \r\na b c", "x\n" * 70, "# | < a&b"]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.document.doc_id: r for r in judge_documents(docs, labels).collect()}
    for i, text in enumerate(texts):
        want = plain_statistics(text)
        assert tuple(got[i][1:6]) == want, text
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert (got[i].base_failed, got[i].kept) == (failed, not failed)


def test_rejects_unusual_documents(spark):
    """Made-up junk: words broken by symbols."""
    rng = random.Random(3)
    say = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200)))
    rows = [(i, say() if i % 5 else say().replace(" ", " | "), int(i % 5 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "en") for i, t, _ in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, q if i % 7 else None) for i, _, q in rows if i % 2], "doc_id long, quality int")
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    kept = {r.doc_id: r.text for r in kept.collect()}
    held_out = [(i, t, q) for i, t, q in rows if i % 2 == 0]
    assert sum((i in kept) == bool(q) for i, _, q in held_out) >= 0.98 * len(held_out)
    assert all(kept[i] == t for i, t, _ in rows if i in kept)


def test_threshold_and_forest_without_spread():
    assert threshold(np.array([]), np.array([], bool)) == -np.inf
    assert threshold(np.array([1.0, 2.0]), np.array([True, True])) == -np.inf
    assert threshold(np.array([1.0, 2.0, 3.0]), np.array([False, True, True])) == 1.5
    same = np.zeros((9, 2))
    assert np.isfinite(grow_forest(same, same).total(same)).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_every_labelled_document_counts(spark):
    """Made-up junk, words broken by symbols, that comes last in the order of hashed ids among many good documents."""
    words = "transform(sequence(1, 60), k -> substring(sha2(concat(doc_id, 'x', k), 256), 1, 3 + k % 6))"
    rows = spark.range(22_000).selectExpr("id AS doc_id", "row_number() OVER (ORDER BY xxhash64(id)) <= 21000 AS good").repartition(4)
    docs = rows.selectExpr("doc_id", f"concat_ws(if(good, ' ', ' | '), {words}) AS text", "good")
    labels = rows.selectExpr("doc_id", "int(good) AS quality")
    found = judge_documents(docs, labels).groupBy("document.good").agg({"kept": "count_if"}).collect()
    kept = {r[0]: r[1] for r in found}
    assert kept[True] >= 0.98 * 21_000 and kept[False] <= 0.02 * 1000
