"""Neighbours against brute force: exact scores and order, and recall."""

from __future__ import annotations

import os

import numpy as np

from parcelhouse.llm.nearest import nearest_neighbours, nearest_vectors_report


def test_recall_and_order(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(20, 48))
    vectors = [(middles[k % 20] + rng.normal(size=48)).tolist() for k in range(2000)]
    vectors[100:160] = [vectors[0]] * 60
    odd = [None, [0.0] * 48, [float("nan")] * 48, [1.0] * 5, [None] * 48, [float("inf")] * 48]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)] + [(None, vectors[3], 0), (5, vectors[5], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(4)
    got = nearest_neighbours(table, table["vec_id"] % 50 == 0, cell_rows=16).collect()
    data, hits = np.array(vectors), 0
    for query in range(0, 2000, 50):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        assert all(r.score == distance[r.vec_id] for r in own)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        best = sorted((d, i) for i, d in enumerate(distance) if i != query)[:10]
        hits += len({i for _, i in best} & {r.vec_id for r in own})
    assert len(got) == 400 and hits >= 0.95 * 400


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(table, table["vec_id"] == 0).collect()] == [(0, 1, 1, 0.5)]
    none = table.limit(0)
    assert nearest_neighbours(none, none["vec_id"] == 0).count() == 0


def test_recall_on_stored_embeddings(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, data = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    want = set()
    for query in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((ids, distance)) if k != query][:10]
        want |= {(int(ids[query]), int(ids[k]), float(distance[k])) for k in best}
    got = [(r.query_id, r.vec_id, r.score) for r in nearest_vectors_report(spark, folder).collect()]
    assert len(got) == len(want) and len(want & set(got)) >= 0.95 * len(want)


def test_huge_and_tiny_parts(spark):
    rows = [(0, [1e300, 0.0]), (1, [1e-300, 0.0]), (2, [0.0, 1e-300]), (3, [2e-300, 1e-300])] + [(k, [float(k), 1.0]) for k in range(4, 30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table["vec_id"] == 1, neighbours=2).collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 2), (2, 3)]
