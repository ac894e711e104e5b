"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns a unit vector, and the hash is the
signed axis that lies nearest. Near vectors often share that axis. Each table has its own rotation and one bucket for
each signed axis. A vector lies in one bucket of every table; a query looks into the buckets of the axes that are
nearest to it. Spark brings the two together by bucket, and the candidates are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.tables import stored

TABLES = 4
PROBES = 32
NEIGHBOURS = 10
#: Vectors of a bucket that one task holds, about; fuller buckets are split.
CELL_ROWS = 1 << 18
SEED = 5
#: Distances computed at once.
_DISTANCES = 1 << 22


def _rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Vectors after three rounds of sign flips and Hadamard transforms; the last axis is padded to a power of two."""
    width = signs.shape[1]
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    for flips in signs:
        out = out * flips
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            step *= 2
    return out


def _axes(vectors: np.ndarray, signs: np.ndarray, count: int) -> np.ndarray:
    """The `count` signed axes that lie nearest to each vector after one table's rotation."""
    turned = _rotated(vectors, signs)
    return np.argpartition(-np.concatenate([turned, -turned], axis=1), count - 1, axis=1)[:, :count]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one size as the rows of a matrix, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hashed(signs: np.ndarray, count: int):
    """Rows that start with a vector to the same with their `buckets`: the `count` nearest axes of every table."""
    axes = 2 * signs.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _unit(_matrix(batch.column(0)))
                buckets = np.concatenate([_axes(vectors, flips, count) + table * axes for table, flips in enumerate(signs)], axis=1)
                edges = np.arange(len(batch) + 1, dtype=np.int32) * buckets.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(buckets.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "buckets"])

    return run


def _nearest(query: np.ndarray, vectors: np.ndarray, owners: list[list[int]], keep: int) -> list[tuple[float, int]]:
    """Exact distances and ids of the best candidates, nearest first, ties by id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    return sorted((d, i) for d, own in zip(distance.tolist(), owners, strict=True) for i in own)[:keep]


def _shortlists(queries: np.ndarray, vectors: np.ndarray, keep: int) -> Iterator[np.ndarray]:
    """For each query the places of its `keep` nearest vectors, and of all that rounding could confuse with them."""
    if len(vectors) <= keep:
        yield from (np.arange(len(vectors)) for _ in queries)
        return
    scale = max(np.abs(vectors).max(), np.abs(queries).max())
    vectors, queries = vectors / scale, queries / scale
    squares = (vectors**2).sum(axis=1)
    slack = 1e-12 * vectors.shape[1]
    step = max(1, _DISTANCES // len(vectors))
    for at in range(0, len(queries), step):
        # The query's own square is the same for all of its candidates.
        distances = squares - 2 * queries[at : at + step] @ vectors.T
        limits = np.partition(distances, keep - 1, axis=1)[:, keep - 1] + slack
        yield from (np.flatnonzero(row <= limit) for row, limit in zip(distances, limits, strict=True))


def _ranked(keep: int):
    """Cells in order, each with its vectors before its queries, to the best ids for each query in each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, owners = None, [], []
        for batch in batches:
            if not len(batch):
                continue
            places = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)], axis=1)
            edges = np.append(np.flatnonzero(np.append(True, (places[1:] != places[:-1]).any(axis=1))), len(batch))
            for first, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                bucket, part, asks = places[first].tolist()
                if cell != (bucket, part):
                    cell, held, owners = (bucket, part), [], []
                rows, ids = _matrix(batch.column(3).slice(first, stop - first)), batch.column(4).slice(first, stop - first).to_pylist()
                if not asks:
                    held.append(rows)
                    owners += ids
                elif held:
                    held = [np.concatenate(held)] if len(held) > 1 else held
                    found = []
                    for query, name, at in zip(rows, ids, _shortlists(rows, held[0], keep), strict=True):
                        found += [(name[0], i, d) for d, i in _nearest(query, held[0][at], [owners[k] for k in at], keep)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["query", "vec_id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    neighbours: int = NEIGHBOURS,
    tables: int = TABLES,
    probes: int = PROBES,
    seed: int = SEED,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score`, the Euclidean distance, for the rows of `vectors` that `is_query` picks.

    Every vector is sent to one bucket of each of the `tables`, and every query to its `probes` nearest buckets of each.
    A bucket of more than `cell_rows` vectors is split into cells, and its queries go to all of them. Candidates are all
    rows but the query's own; equal distances go to smaller ids. Equal vectors are looked up once. Null, zero and
    wrongly sized vectors and those with null or non-finite parts take no part, nor do null ids. The sizes of most
    vectors count as right. A repeated id is one row.
    """
    session = vectors.sparkSession
    kind = "array<float>" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "array<double>"
    values = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector_column].cast(kind).alias("vector"), is_query.alias("asks"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    values = values.where(F.col("id").isNotNull() & fine).dropDuplicates(["id"])
    size = values.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    values = stored(values.where(F.size("vector") == size["size"]))

    # No vector needs more owners than one query can return besides itself.
    order = Window.partitionBy("vector").orderBy("id")
    distinct = values.withColumn("n", F.row_number().over(order)).where(F.col("n") <= neighbours + 1).groupBy("vector").agg(F.collect_list("id").alias("ids"))
    asked = values.where("asks").groupBy("vector").agg(F.min("id").alias("query"))

    width = 1 << max(1, (size["size"] - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    columns = f"vector {kind}, ids array<long>, buckets array<int>"
    held = stored(distinct.mapInArrow(_hashed(signs, 1), columns)).withColumn("bucket", F.explode("buckets"))
    looking = asked.select("vector", F.array("query").alias("ids")).mapInArrow(_hashed(signs, min(probes, 2 * width)), columns)

    # One row for each signed axis of each table, however many vectors there are.
    parts = F.broadcast(held.groupBy("bucket").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parts")))
    held = held.join(parts, "bucket").select("bucket", F.pmod(F.xxhash64("ids"), "parts").cast("int").alias("part"), F.lit(0).alias("asks"), "vector", "ids")
    looking = looking.withColumn("bucket", F.explode("buckets")).join(parts, "bucket")
    looking = looking.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), "vector", "ids")
    # A fixed number of partitions: small ones would be merged by their bytes, but the work is in their pairs.
    cells = held.union(looking).repartition(int(session.conf.get("spark.sql.shuffle.partitions")), "bucket", "part")
    found = cells.sortWithinPartitions("bucket", "part", "asks").mapInArrow(_ranked(neighbours + 1), "query long, vec_id long, score double")

    best = found.distinct().withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))).where(F.col("n") <= neighbours + 1)
    best = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("best"))
    names = values.where("asks").select(F.col("id").alias("query_id"), "vector").join(asked, "vector").select("query_id", "query")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    each = names.join(best, "query").select("query_id", F.posexplode(others).alias("place", "hit"))
    return each.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors for every hundredth embedding in `folder`."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors["vec_id"] % 100 == 0)
