"""Quality classifier: gradient-boosted trees grown on histograms of document statistics.

The trees are fitted on a bounded sample of labelled documents, flattened into arrays and sent to the tasks, which
score every document by walking all trees at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.statistics import labelled_sample, measure_texts, shares
from parcelhouse.llm.trees import Trees

#: Labelled documents that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.15
#: Added to the sum of second derivatives in each leaf; keeps leaves of few rows near 0.
DAMPING = 1.0


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _best_splits(places: np.ndarray, nodes: np.ndarray, count: int, bins: int, slopes: np.ndarray, curves: np.ndarray):
    """For each node the feature and bin after which to split, and what the split gains."""
    features = places.shape[1]
    cell = (nodes[:, None] * features + np.arange(features)) * bins + places
    low, curve = (np.bincount(cell.ravel(), np.repeat(x, features), count * features * bins).reshape(count, features, bins).cumsum(axis=2) for x in (slopes, curves))
    worth = lambda g, h: g**2 / (h + DAMPING)
    gain = worth(low, curve) + worth(low[..., -1:] - low, curve[..., -1:] - curve) - worth(low[..., -1:], curve[..., -1:])
    gain = gain.reshape(count, -1)
    best = gain.argmax(axis=1)
    return best // bins, best % bins, gain[np.arange(count), best]


def boost(rows: np.ndarray, good: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS, rate: float = RATE) -> tuple[Trees, float]:
    """Trees whose summed leaves, with the returned start, are the log odds that a row is good."""
    share = (good.sum() + 1) / (len(good) + 2)
    start, forest = float(np.log(share / (1 - share))), Trees(depth=depth)
    if len(np.unique(good)) < 2:
        return forest, start
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins)[:-1], method="lower")) for x in rows.T]
    places = np.column_stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T, strict=True)])
    margin = np.full(len(rows), start)
    for _ in range(trees):
        chance = _chance(margin)
        slopes, curves = good - chance, chance * (1 - chance)
        leaves = [forest.add()]
        forest.roots.append(leaves[0])
        own = np.zeros(len(rows), np.int64)
        for _ in range(depth):
            found = _best_splits(places, own, len(leaves), bins, slopes, curves)
            below, moved = [], own.copy()
            for node, (leaf, feature, place, gain) in enumerate(zip(leaves, *found, strict=True)):
                here = own == node
                moved[here] = len(below)
                if gain > 1e-6 and place < len(cuts[feature]):
                    moved[here] += places[here, feature] > place
                    below += forest.divide(leaf, int(feature), float(cuts[feature][place]))
                else:
                    below.append(leaf)
            leaves, own = below, moved
        steps = rate * np.bincount(own, slopes, len(leaves)) / (np.bincount(own, curves, len(leaves)) + DAMPING)
        for leaf, step in zip(leaves, steps, strict=True):
            forest.value[leaf] = float(step)
        margin += steps[own]
    return forest.packed(), start


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([shares(counts), np.log1p(counts["n_words"]), np.log1p(counts["n_symbols"]), np.log1p(counts["n_dup_lines"])])


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of `docs`: `document` (its columns but the text), `score` from 0 to 1, `predicted` 1 from 0.5 on.

    `labels` has `quality` (1: good, 0: bad, null: not used) by id. Only texts are looked at. Null and empty texts
    get the score of a text without words. Without labels of both kinds every score is the share of good ones.
    """
    counts, quality = labelled_sample(docs, labels, id_column, text_column, sample_rows)
    forest, start = boost(_features(counts), (quality == 1).astype(float))

    def measure(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        score = _chance(start + (forest.total(_features(counts)) if len(forest.roots) else np.zeros(len(counts["n_words"]))))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return measure_texts(docs, id_column, text_column, "score double, predicted int", measure)


def held_out(id_column: Column) -> Column:
    """The third of all ids that is kept from learning."""
    return F.crc32(id_column.cast("string")) % 3 == 1


def boosted_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document in `folder`, learnt from labels outside the held-out third."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score", "predicted")
