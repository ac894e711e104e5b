"""The classifier's held-out accuracy, and its trees against a walk node by node."""

from __future__ import annotations

import os

import numpy as np
import pytest

from parcelhouse.llm.boosted_quality import boost, boosted_quality_report, score_quality


def test_learns_a_rule_of_two_features():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 5))
    good = ((rows[:, 1] > 0.3) ^ (rows[:, 3] > -0.2)).astype(float)
    trees, start = boost(rows[:3000], good[:3000])
    margin = start + trees.total(rows[3000:])
    assert ((margin > 0) == good[3000:]).mean() > 0.97

    def walk(row: np.ndarray, node: int) -> float:
        while trees.child[node] != node:
            node = trees.child[node] + int(row[trees.feature[node]] > trees.split[node])
        return trees.value[node]

    for row, total in zip(rows[3000:3010], margin, strict=False):
        assert start + sum(walk(row, r) for r in trees.roots) == pytest.approx(total)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    report = boosted_quality_report(spark, folder)
    assert report.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = report.where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i if i else None, t, 0.5) for i, t in enumerate(odd_texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (41, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels).collect())
    none = score_quality(docs, labels.limit(0)).collect()
    assert len(none) == len(odd_texts) and {r.score for r in none} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
