"""Near duplicates by a Jaccard join on word n-grams with Bayesian pruning.

Texts get MinHash signatures, and texts that agree in a whole band of one become candidates. A candidate pair is
compared a few MinHash values at a time. After each step the matches so far give the posterior probability that the
true similarity reaches the threshold, under a uniform prior; a pair whose probability falls below the tolerance is
dropped, and the pairs that last are verified on their n-grams.

A group of thousands of near copies never becomes all its pairs. Equal texts are one node. In each band, every node is
first compared with three leaders of its bucket, among them its middle, which connects nearly all groups. What that may miss are links between
nodes that share a bucket and are still in different classes. Buckets are too coarse for those: all texts that contain one
long passage may share them. So these nodes are matched on their rarest n-grams. Two texts of the wanted similarity
share one so early in the order from rare to frequent that enough n-grams follow it in both, which a common passage
alone can't bring about. Among nodes with such an n-gram, everything outside of the largest class is compared with the
members of other classes.

Links never cross classes, so each class is then searched for all of its own. It is dealt into blocks, every pair of
blocks is compared by itself, and only the number of links of each node leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.components import connected
from parcelhouse.llm.hashing import mix, sequence_hashes, text_blocks, word_hashes, word_spans
from parcelhouse.llm.tables import keyed, result_schema, stored, with_text

WORDS = 5
THRESHOLD = 0.8
#: Texts of similarity 0.8 share no band once in 500,000 pairs.
BANDS, BAND_VALUES = 25, 4
#: MinHash values compared between two looks at the posterior.
STEP = 20
TOLERANCE = 1e-5
#: Nodes, and bytes of text, that are compared with as many others at a time to count links.
BLOCK_NODES, BLOCK_TEXT = 2048, 16 << 20
#: N-grams in one step of that comparison.
_COLUMNS = 2048
#: Nodes with one n-gram that are matched in one go. More are matched by their sizes, this many at a time.
GRAM_NODES = 1024

_VALUES = BANDS * BAND_VALUES
_RNG = np.random.default_rng(11)
_FLIPS = _RNG.integers(0, 2**32, _VALUES, dtype=np.uint32)
_FACTORS = _RNG.integers(0, 2**32, _VALUES, dtype=np.uint32) | np.uint32(1)


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and where each text's begin; a shorter text is one n-gram of all its words."""
    starts, ends, first = word_spans(data, offsets)
    counts = np.diff(first)
    hashes = np.append(word_hashes(data, starts, ends), np.zeros(words, np.uint64))
    grams = sequence_hashes(hashes, words)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    index = np.repeat(first[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    found = grams[index]
    edges = np.append(0, np.cumsum(sizes))
    for text in np.flatnonzero((counts > 0) & (counts < words)):
        short = np.zeros(words, np.uint64)
        short[: counts[text]] = hashes[first[text] : first[text + 1]]
        found[edges[text]] = sequence_hashes(short, words)[0]
    return found, edges


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(3), 1 << 20):
                grams, edges = _shingles(data, offsets, words)
                full = np.flatnonzero(np.diff(edges))
                rows = [batch.column(k).slice(row, len(offsets) - 1) for k in range(3)]
                node = np.zeros(len(offsets) - 1, np.uint64)
                values = np.zeros((len(offsets) - 1, _VALUES), np.uint32)
                if len(full):
                    node[full] = np.add.reduceat(mix(grams), edges[full])
                    low = (grams >> np.uint64(20)).astype(np.uint32)
                    for k in range(_VALUES):
                        values[full, k] = np.minimum.reduceat((low ^ _FLIPS[k]) * _FACTORS[k], edges[full])
                mask = np.diff(edges) == 0
                signature = pa.array([None if m else v.tobytes() for m, v in zip(mask, values, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows, pa.array(node.view(np.int64), mask=mask), signature], ["document", "id", "version", "node", "signature"])

    return run


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
        for k in range(BAND_VALUES):
            keys = mix(keys ^ values[:, :, k]) + np.uint64(k)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["bucket", "node"])


@lru_cache
def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest matches among so many values that leave a pair the probability `tolerance` to reach the threshold.

    With a uniform prior, the posterior P(similarity >= t) is the chance of at most that many hits in one more trial of t.
    """
    total = 0.0
    for matches in range(compared + 1):
        total += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if total >= tolerance:
            return matches
    return compared


def _likely(threshold: float, tolerance: float):
    """Pairs with two signatures to the pairs that stay likely at every step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, _VALUES) for k in (2, 3))
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for at in range(0, _VALUES, STEP):
                matches = matches + (left[alive, at : at + STEP] == right[alive, at : at + STEP]).sum(axis=1)
                stays = matches >= least_matches(at + STEP, threshold, tolerance)
                alive, matches = alive[stays], matches[stays]
            yield batch.select([0, 1]).take(pa.array(alive))

    return run


def _gram_rows(words: int):
    """One row per text and distinct n-gram, with the number of the text's n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1), 1 << 20):
                found, edges = _shingles(data, offsets, words)
                sets = [np.unique(found[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
                sizes = np.array([len(x) for x in sets])
                columns = [np.repeat(nodes[row : row + len(sets)], sizes), np.concatenate(sets).view(np.int64), np.repeat(sizes, sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "gram", "size"])

    return run


def _gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text."""
    for _, data, offsets in text_blocks(texts, 1 << 20):
        found, edges = _shingles(data, offsets, words)
        yield from (np.unique(found[a:b]) for a, b in zip(edges, edges[1:], strict=False))


def _verified(words: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for left, right in zip(_gram_sets(batch.column(2), words), _gram_sets(batch.column(3), words), strict=True):
                common = len(left) + len(right) - len(np.unique(np.concatenate([left, right])))
                shares.append(common / max(1, len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(np.array(shares) >= threshold))

    return run


def _similar(sets: list[np.ndarray], split: int, threshold: float) -> np.ndarray:
    """Which of the first `split` sets (by row) are similar to which of the others, or to each other if there are none."""
    sizes = np.array([len(x) for x in sets])
    _, gram, nodes = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = nodes[gram] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(nodes > 1) - 1)[gram[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    others = slice(split if split < len(sets) else 0, None)
    common = np.zeros((split, len(sizes[others])), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        own = slice(*np.searchsorted(column, [at, at + _COLUMNS]))
        has = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - at)), np.float32)
        has[owner[own], column[own] - at] = 1
        common += has[:split] @ has[others].T
    return common / np.maximum(1, sizes[:split, None] + sizes[others] - common.astype(np.float64)) >= threshold


def _counted(words: int, threshold: float):
    """Rows sorted by class and pair of blocks to the number of documents that each node is linked to within the pair."""

    def links(rows: pa.RecordBatch | pa.Table, sets: list[np.ndarray]) -> np.ndarray:
        low, block, copies = (rows.column(k).to_numpy() for k in (1, 3, 5))
        order = np.argsort(block != low, kind="stable")
        split = int((block == low).sum())
        copies, count = copies[order].astype(np.float64), np.zeros(len(order))
        if 0 < split:
            similar = _similar([sets[k] for k in order], split, threshold)
            if rows.column(2)[0].as_py() == low[0]:
                np.fill_diagonal(similar, False)
                count[order] = similar @ copies
            elif split < len(order):
                count[order] = np.append(similar @ copies[split:], copies[:split] @ similar)
        return count.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(rows: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
            sets = list(_gram_sets(rows.column(6).combine_chunks(), words))
            found = [links(rows.slice(a, b - a), sets[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            return pa.RecordBatch.from_arrays([rows.column(4).combine_chunks(), pa.array(np.concatenate(found))], ["node", "links"])

        held = None
        for batch in batches:
            if not len(batch):
                continue
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])]).combine_chunks()
            keys = [held.column(k).to_numpy() for k in range(3)]
            edges = np.flatnonzero(np.logical_or.reduce([np.append(True, x[1:] != x[:-1]) for x in keys]))
            if len(edges) > 1:  # the last pair of blocks may go on in the next batch
                yield counts(held.slice(0, edges[-1]), edges)
                held = held.slice(edges[-1])
        if held:
            yield counts(held, np.array([0, len(held)]))

    return run


def _link_counts(nodes: DataFrame, labels: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """`node` and `links`, the documents with another text that it is linked to, for the nodes in `labels`."""
    found = stored(_node_texts(nodes.join(labels.select("node"), "node"), texts).join(labels, "node").join(nodes.select("node", "copies"), "node"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum(F.octet_length("text")) / BLOCK_TEXT))
    dealt = found.join(found.groupBy("label").agg(blocks.cast("int").alias("blocks")), "label")
    dealt = dealt.withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pairs = dealt.select("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "text")
    pairs = pairs.repartition("label", "low", "high").sortWithinPartitions("label", "low", "high")
    return pairs.mapInArrow(_counted(words, threshold), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """`node` and `text`, one row per node."""
    return texts.join(nodes.select("node", "id", "version"), ["id", "version"]).dropDuplicates(["node"]).select("node", "text")


def _rare_grams(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """`node`, `gram`, `size`, `rest`: the n-grams of each node that the first one it shares with a similar node may be.

    N-grams are ordered from rare to frequent; `rest` counts those of the node from this one on. What a similar text
    shares is at least `threshold` of the node's n-grams, so the first shared one leaves that many. N-grams of one node
    alone take their place in the order but match nothing.
    """
    grams = stored(texts.mapInArrow(_gram_rows(words), "node long, gram long, size long"))
    frequent = grams.groupBy("gram").agg(F.count("*").alias("nodes")).where("nodes > 1")
    order = Window.partitionBy("node").orderBy(F.desc("nodes"), "gram")
    ranked = grams.join(frequent, "gram").withColumn("rest", F.row_number().over(order))
    return ranked.where(F.col("rest") >= threshold * F.col("size") - 1e-6).select("node", "gram", "size", "rest")


def _crossing(grams: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Pairs (`a`, `b`) of nodes in different classes whose first shared n-gram leaves enough others for the threshold."""
    placed = grams.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    largest = placed.groupBy("gram", "label").count().groupBy("gram")
    largest = largest.agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count("*").alias("labels"), F.sum("count").alias("nodes"))
    # The largest partner that could still be similar if this n-gram is the first they share.
    reach = F.floor(F.col("rest") * (1 + threshold) / threshold - F.col("size") + 1e-6)
    mixed = stored(placed.join(largest.where("labels > 1"), "gram").withColumns({"reach": reach, "outside": F.expr("label <> largest")}))
    few, many = mixed.where(F.col("nodes") <= GRAM_NODES), mixed.where(F.col("nodes") > GRAM_NODES)
    columns = ["node", "label", "size", "reach"]
    side = lambda rows, name, *keys: rows.select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in columns])
    possible = F.expr("x_label <> y_label and x_size <= y_reach and y_size <= x_reach")
    pairs = side(few.where("outside"), "x", "gram").join(side(few, "y", "gram"), "gram").where(possible)

    smaller, larger = _size_cells(many, threshold)
    cell = ["gram", "way", "low", "high"]
    counts = [rows.groupBy(*cell).agg(F.ceil(F.count("*") / GRAM_NODES).alias(name)) for rows, name in ((smaller, "x_blocks"), (larger, "y_blocks"))]
    cells = stored(counts[0].join(counts[1], cell))
    dealt = lambda own, other: [F.expr(f"pmod(xxhash64(node), {own}_blocks)").alias(f"{own}_block"), F.explode(F.expr(f"sequence(0L, {other}_blocks - 1)")).alias(f"{other}_block")]
    blocks = [*cell, "x_block", "y_block"]
    sides = [side(rows.join(cells, cell).select(*cell, *columns, *dealt(*names)), names[0], *blocks) for rows, names in ((smaller, "xy"), (larger, "yx"))]
    pairs = pairs.select("x_node", "y_node").union(sides[0].join(sides[1], blocks).where(possible).select("x_node", "y_node"))
    return pairs.select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct()


def _size_cells(rows: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """`rows` as the smaller and as the larger node of a pair, once for each cell of sizes (`low`, `high`) that its partners may be in.

    Pages of one template share its n-grams, but most have too much else to be similar. They reach no partner of their
    size, so they meet none. `way` keeps the members of an n-gram's largest class from meeting each other.
    """
    band = lambda size: F.floor(F.log(size) * 32)
    partners = lambda least, most: F.explode(F.sequence(band(least), band(most)))
    smaller = rows.where("reach >= size").withColumns({"way": F.col("outside").cast("int"), "low": band(F.col("size"))})
    smaller = smaller.withColumn("high", partners(F.col("size"), F.col("reach")))
    least, most = F.greatest(F.lit(1), F.ceil(F.col("size") * threshold - 1e-6)), F.least("size", "reach")
    larger = rows.where(most >= least).withColumns({"high": band(F.col("size")), "low": partners(least, most)})
    larger = larger.withColumn("way", F.explode(F.expr("if(outside, array(0, 1), array(1))")))
    return smaller, larger


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, threshold: float, tolerance: float) -> DataFrame:
    """The candidate pairs (`a`, `b`) whose texts really are that similar."""
    sides = [nodes.select(F.col("node").alias(x), F.col("signature").alias(f"signature_{x}")) for x in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "signature_a", "signature_b")
    likely = stored(both.mapInArrow(_likely(threshold, tolerance), "a long, b long"))
    used = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
    found = _node_texts(nodes.join(used, "node"), texts)
    sides = [found.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    both = likely.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(_verified(words, threshold), "a long, b long"))


def join_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, threshold: float = THRESHOLD, tolerance: float = TOLERANCE, count_links: bool = True
) -> DataFrame:
    """One row per row of `docs`: `document` (its columns but the text), `id`, `version`, `class_id`, `n_links`, `first`.

    Two texts are linked if their sets of `words`-word n-grams have a Jaccard similarity of `threshold` or more; a
    shorter text counts as one n-gram. Documents that links connect form a class, named by its smallest id. `n_links`
    counts all other documents that a document is linked to, equal copies included; without `count_links` it is null. `first` marks one row of each class, the one that stays if the others go. Null and
    empty texts are never linked: each row is first of its own class. Null ids come last.
    """
    source = keyed(docs, id_column, text_column)
    signed = source.select("document", "id", "version", "text").mapInArrow(_signatures(words), result_schema(source, "id long, version long, node long, signature binary"))
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "row", "version", "signature")).alias("one"), F.count("*").alias("copies"))
    nodes = stored(nodes.select("node", "one.*", "copies"))
    texts = source.select("id", "version", "text")

    banded = nodes.select("node", "signature").mapInArrow(_band_keys, "bucket long, node long")
    sizes = stored(banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    members = stored(banded.join(sizes, "bucket"))
    # The node that shares most buckets with others lies in the middle of its group, so it leads.
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    members = stored(members.join(shared, "node"))
    leaders = members.groupBy("bucket").agg(F.max(F.struct("shared", "node")).alias("one"), F.min("node").alias("two"), F.max("node").alias("three"))
    leaders = leaders.select("bucket", F.explode(F.array_distinct(F.array("one.node", "two", "three"))).alias("leader"))
    pairs = members.join(leaders, "bucket").where("node <> leader").select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    links = _links(pairs, nodes, texts, words, threshold, tolerance)

    labels = connected(links)
    placed = members.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))
    several = placed.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    open_nodes = placed.join(several, "bucket").select("node").distinct()
    crossing = _crossing(_rare_grams(_node_texts(nodes.join(open_nodes, "node"), texts), words, threshold), labels, threshold)
    late = _links(crossing.join(pairs, ["a", "b"], "left_anti"), nodes, texts, words, threshold, tolerance)
    if not late.isEmpty():
        links = links.union(late)
        labels = connected(links)

    known = nodes.select("node", "id", "row", "copies").join(labels, "node", "left")
    if count_links:
        known = known.join(_link_counts(nodes, labels, texts, words, threshold), "node", "left")
    known = known.withColumn("label", F.coalesce("label", "node"))
    heads = known.groupBy("label").agg(F.min(F.struct("id", "row")).alias("head"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1 if count_links else F.lit(None).cast("long")
    known = known.join(heads, "label").select("node", "head", n_links.alias("n_links"))
    head = F.coalesce("head", F.struct("id", "row"))
    return signed.drop("signature").join(known, "node", "left").select(
        "document", "id", "version", head["id"].alias("class_id"), (F.coalesce("n_links", F.lit(0)) if count_links else F.col("n_links")).alias("n_links"), (head["row"] == F.col("row")).alias("first")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """`docs` with one row left of each class of near duplicates, the one with the smallest id."""
    stays = join_near_duplicates(docs, id_column, text_column, count_links=False, **options).where("first").select("id", "version")
    rows = keyed(docs, id_column, text_column).join(stays, ["id", "version"]).dropDuplicates(["id", "version"])
    return with_text(docs, rows, text_column, F.col("text"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document in `folder` belongs to, and its number of links."""
    found = join_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("document.doc_id", "class_id", "n_links", "first")
