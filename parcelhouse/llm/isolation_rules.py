"""Quality rules: fixed limits first, then an isolation forest over the statistics that such rules look at.

Random splits isolate an unusual document after few steps, so the mean path length over many random trees tells how
normal its statistics are. Each tree splits until few of its own random rows are left together; how long the paths
beyond its leaves are follows from all labelled documents of good quality, counted by leaf. The score below which a
document is rejected is calibrated on all labelled documents of both kinds, counted by score. Both tables of counts
are of a size that no corpus changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.statistics import SHARES, measure_texts, shares
from parcelhouse.llm.tables import stored, with_text
from parcelhouse.llm.trees import Trees

TREES = 200
#: Rows that each tree is grown on.
TREE_ROWS = 256
#: Mean paths are told apart in steps of one in so many.
PATH_STEPS = 1 << 16
#: Wrongly rejecting one good document weighs as much as letting so many bad ones pass.
GOOD_WEIGHT = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_FEATURES = [f"feature{k}" for k in range(len(SHARES))]
_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _usual_path(rows: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of so many rows."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else 1.0


def grow_forest(rows: np.ndarray, around: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0) -> Trees:
    """Isolation trees whose leaves hold path lengths, in shares of the usual one and of all trees.

    Splits are drawn from the whole space that `around` spans, not only from where `rows` lie, so that a statistic
    in which all of `rows` agree still isolates whatever differs in it.
    """
    rng, forest = np.random.default_rng(seed), Trees()
    tree_rows = min(tree_rows, len(rows))
    forest.depth = 2 * int(np.ceil(np.log2(max(tree_rows, 2))))
    scale = trees * max(_usual_path(tree_rows), 1.0)
    spread = np.flatnonzero(around.max(axis=0) > around.min(axis=0))

    def grow(node: int, own: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> None:
        if depth == forest.depth or len(own) < 2 or not len(spread):
            forest.value[node] = (depth + _usual_path(len(own))) / scale
            return
        feature = rng.choice(spread)
        split = rng.uniform(low[feature], high[feature])
        above = own[:, feature] > split
        left, right = forest.divide(node, feature, split)
        edge = np.arange(len(low)) == feature
        grow(left, own[~above], low, np.where(edge, split, high), depth + 1)
        grow(right, own[above], np.where(edge, split, low), high, depth + 1)

    for _ in range(trees):
        root = forest.add()
        forest.roots.append(root)
        grow(root, rows[rng.choice(len(rows), tree_rows, replace=False)], around.min(axis=0), around.max(axis=0), 0)
    return forest.packed()


def with_populations(forest: Trees, population: np.ndarray, rows: int, tree_rows: int = TREE_ROWS) -> Trees:
    """`forest` with path lengths by the `population` of its leaves, in which each tree deals out the same `rows` rows."""
    tree_rows = min(tree_rows, rows)
    inner = np.flatnonzero(forest.child != np.arange(len(forest.child)))
    depth = np.zeros(len(forest.child))
    for node in inner:  # parents come before their children
        depth[forest.child[node] : forest.child[node] + 2] = depth[node] + 1
    usual = [_usual_path(k) for k in range(tree_rows + 1)]
    value = depth + np.interp(population * (tree_rows / rows), np.arange(tree_rows + 1), usual)
    value[inner] = 0
    return replace(forest, value=value / (len(forest.roots) * max(usual[-1], 1.0)))


def threshold(scores: np.ndarray, good: np.ndarray, good_weight: float = GOOD_WEIGHT, bad: np.ndarray | None = None) -> float:
    """The score under which rejecting costs least: halfway between two labelled rows, or under all of them.

    `good` tells good rows from bad ones, or counts the good rows of each score, as `bad` then does the others.
    """
    if not len(scores):
        return -np.inf
    order = np.argsort(scores, kind="stable")
    ranked = scores[order]
    cost = np.cumsum(np.append(0.0, (good_weight * good - (~good if bad is None else bad))[order]))
    allowed = np.append(True, np.append(ranked[1:] > ranked[:-1], True))
    least = int(np.argmin(np.where(allowed, cost, np.inf)))
    edges = np.concatenate([[-np.inf], ranked, [ranked[-1] + 1]])
    return float(-np.inf if least == 0 else (edges[least] + edges[least + 1]) / 2)


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Square roots even out how much shares vary."""
    return np.sqrt(shares(counts))


def _paths(forest: Trees, features: np.ndarray) -> np.ndarray:
    return np.round(forest.total(features) * PATH_STEPS) / PATH_STEPS


def _labelled(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Features of all labelled documents that pass the base rules, and how many labels call them `good` and `bad`.

    Texts are measured before they meet their labels, so that none is shuffled.
    """

    def measure(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {"failed": _base_failed(counts)} | dict(zip(_FEATURES, np.ascontiguousarray(_features(counts).T), strict=True))

    columns = "failed boolean, " + ", ".join(f"{name} double" for name in _FEATURES)
    measured = measure_texts(docs.select(id_column, text_column), id_column, text_column, columns, measure)
    votes = labels.where("quality is not null").groupBy(F.col(id_column).alias("id"))
    votes = votes.agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
    return stored(measured.where("not failed").select(F.col("document")[id_column].alias("id"), *_FEATURES).join(votes, "id"))


def _counted(labelled: DataFrame, key: str, count: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple]) -> tuple[np.ndarray, ...]:
    """Keys and the sums of their `good` and `bad`, from the parts that `count` makes of features, `good` and `bad`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, bad, *features = (column.to_numpy() for column in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in count(np.column_stack(features), good, bad)], ["key", "good", "bad"])

    found = labelled.select("good", "bad", *_FEATURES).mapInArrow(run, f"key {key}, good long, bad long")
    found = found.groupBy("key").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas()
    return tuple(found[name].to_numpy() for name in ("key", "good", "bad"))


def fit_forest(labelled: DataFrame) -> tuple[Trees, float]:
    """The forest of all good rows and the path under which a document is rejected; no trees if no row is good."""
    good = labelled.where("good > 0")
    # Rows for the trees to draw from: one of each share of all rows, by hashes and so the same in every run.
    share = F.pmod(F.xxhash64("id", *_FEATURES), F.lit(TREES * TREE_ROWS))
    drawn = good.groupBy(share.alias("share")).agg(F.min(F.struct(F.xxhash64(F.lit(1), "id", *_FEATURES).alias("order"), *_FEATURES)).alias("row"))
    rows = drawn.select("share", "row.*").toPandas().sort_values("share")[_FEATURES].to_numpy()
    if not len(rows):
        return Trees(), -np.inf
    edges = labelled.agg(*[F.min(name) for name in _FEATURES], *[F.max(name) for name in _FEATURES]).first()
    forest = grow_forest(rows, np.array(edges, float).reshape(2, -1))

    def by_leaf(features: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = np.bincount(forest.leaves(features).ravel(), np.repeat(good, len(forest.roots)), len(forest.value)).astype(np.int64)
        leaves = np.flatnonzero(found)
        return leaves, found[leaves], np.zeros(len(leaves), np.int64)

    leaves, found, _ = _counted(good, "long", by_leaf)
    population = np.zeros(len(forest.value))
    population[leaves] = found
    forest = with_populations(forest, population, int(found.sum()) // len(forest.roots))
    paths, good_rows, bad_rows = _counted(labelled, "double", lambda features, good, bad: (_paths(forest, features), good, bad))
    return forest, threshold(paths, good_rows, bad=bad_rows)


def judge_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `document` (its columns but the text), rule statistics, `base_failed`, `path`, `kept`.

    `labels` has `quality` (1: good, 0: bad, null: not used) by id. A text fails the base rules if it has under 50
    words or if over half of its words lie in 3-word windows that it repeats. Of the others the forest rejects those
    with a mean path (`path`, 1 is usual for a random tree) under the calibrated threshold. Null and empty texts have
    no words and so fail. Without labelled good documents only the base rules count.
    """
    forest, limit = fit_forest(_labelled(docs, labels, id_column, text_column))

    def measure(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        failed = _base_failed(counts)
        path = _paths(forest, _features(counts)) if len(forest.roots) else np.ones(len(failed))
        return {name: counts[name] for name in _BASE} | {"base_failed": failed, "path": path, "kept": ~failed & (path >= limit)}

    columns = ", ".join(f"{name} long" for name in _BASE) + ", base_failed boolean, path double, kept boolean"
    return measure_texts(docs, id_column, text_column, columns, measure)


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that the rules keep, unchanged."""
    copy = f"{text_column} of the row"
    kept = judge_documents(docs.withColumn(copy, docs[text_column]), labels, id_column, text_column).where("kept")
    return with_text(docs, kept, text_column, F.col("document")[copy])


def isolation_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rule statistics of every document in `folder` and whether the rules keep it."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return judge_documents(docs, labels).select("document.doc_id", *_BASE, "base_failed", "kept", "path")
