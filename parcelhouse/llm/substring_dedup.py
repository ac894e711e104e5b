"""Remove passages that repeat across documents: seeds chosen by winnowing, extended both ways to whole windows.

A window is a run of `window` consecutive words. Winnowing picks one seed, a shorter run of words, inside each
window, and it picks by content alone: equal windows have equal seeds at equal places. Rows are therefore dealt by
seed, and each seed carries the fingerprints of the windows that extend it to the left and right. Among the rows of
one seed, a window that also stands in a document with a smaller id is a repeat; overlapping and neighbouring
repeats join into maximal ones, and their words go.

Most seeds stand in one document only. So the seeds travel alone first, and only those that several documents have are
extended. Their documents are read once more for that.

Each task first settles the repeats inside the text it holds, and passes on only the windows that it found in no
smaller document. A passage that a third of all documents share thus reaches its seed's task once for each block of
text, not once for each document. The reading side keeps one entry for each distinct window of the seed at hand.

A short phrase that many documents hold in different surroundings gives one seed many distinct windows. Seeds that are
frequent in a sample are therefore set aside, and their windows are dealt one by one by their own fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.hashing import mix, sequence_hashes, sliding_minimum, text_blocks, word_hashes, word_spans
from parcelhouse.llm.tables import keyed, result_schema, with_text

WINDOW = 13
SEED = 5
#: Share of the documents that frequent seeds are looked for in, and the windows there that make a seed frequent.
SAMPLE, FREQUENT = 1 / 64, 64
#: No more seeds than this are set aside; any other one then has less than this part of all windows.
MOST_FREQUENT = 1 << 16

_PLACES = "seed long, version long, known boolean"
_SEEDS = "key long, id long, version long, first int, windows int, checks binary"
_SPANS = "id long, version long, first int, past int"


def _starts(*changing: np.ndarray) -> np.ndarray:
    """Where a new group begins: the places at which any of the arrays changes."""
    new = np.ones(len(changing[0]), bool)
    new[1:] = False
    for values in changing:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _in_smaller(prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a print also occurs with a smaller id."""
    order = np.argsort(prints)
    groups = _starts(prints[order])
    least = np.minimum.reduceat(ids[order], groups)
    found = np.empty(len(prints), bool)
    found[order] = ids[order] > np.repeat(least, np.diff(np.append(groups, len(prints))))
    return found


def _windows(data: np.ndarray, offsets: np.ndarray, window: int, seed: int):
    """For every window: its first word, its text, its seed and where that lies; then the hashes of all words and each text's first."""
    choices = window - seed + 1
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[: max(0, len(text) - window + 1)] == text[window - 1 :])
    if not len(at):
        return at, at, hashes, at, hashes, first
    seeds = sequence_hashes(hashes, seed)
    least = sliding_minimum(seeds, choices)[at]
    anchor = at.copy()
    for k in reversed(range(choices)):  # equal seeds: the leftmost
        same = seeds[at + k] == least
        anchor[same] = at[same] + k
    return at, text[at], least, anchor, hashes, first


def _all_seeds(window: int, seed: int):
    """Texts to their seeds. Of those that several texts at hand have, only one row looks for more; the others are known to be shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column(1)):
                at, text, least, anchor, *_ = _windows(data, offsets, window, seed)
                if not len(at):
                    continue
                runs = _starts(anchor)
                seeds, owners = least[runs], versions[row + text[runs]]
                order = np.lexsort((owners, seeds))
                seeds, owners = seeds[order], owners[order]
                kept = _starts(seeds, owners)
                seeds, owners = seeds[kept], owners[kept]
                groups = _starts(seeds)
                sizes = np.diff(np.append(groups, len(seeds)))
                shared = np.repeat(sizes > 1, sizes)
                columns = [np.append(seeds[groups], seeds[shared]).view(np.int64), np.append(owners[groups], owners[shared]), np.arange(len(groups) + shared.sum()) >= len(groups)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["seed", "version", "known"])

    return run


def _shared_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by seed to those whose seed more than one document has; some come twice."""
    last: list[np.ndarray] = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
    for batch in batches:
        if not len(batch):
            continue
        seeds, versions, known = (np.append(old, column.to_numpy(zero_copy_only=False)) for old, column in zip(last, batch.columns, strict=True))
        groups = _starts(seeds)
        several = np.minimum.reduceat(versions, groups) < np.maximum.reduceat(versions, groups)
        found = np.repeat(several, np.diff(np.append(groups, len(seeds)))) | known
        yield pa.RecordBatch.from_arrays([pa.array(versions[found]), pa.array(seeds[found])], ["version", "seed"])
        last = [seeds[-1:], versions[-1:], np.zeros(1, bool)]


def _seeds_of(window: int, seed: int, frequent: np.ndarray, chosen: bool = False):
    """Arrow batches of texts to rows of seeds, or of single windows for the `frequent` seeds (sorted).

    With `chosen`, a fourth column lists the seeds of each text that matter. Repeats settled here travel as rows without
    `checks`.
    """

    def block(ids, versions, data, offsets, wanted: pa.Array | None) -> Iterator[pa.RecordBatch]:
        at, text, least, anchor, hashes, first = _windows(data, offsets, window, seed)
        if wanted is not None and len(at):
            named = lambda seeds, texts: mix(seeds ^ mix(texts.astype(np.uint64)))
            listed = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            matters = np.isin(named(least, text), named(wanted.flatten().to_numpy().view(np.uint64), listed))
            at, text, least, anchor = at[matters], text[matters], least[matters], anchor[matters]
        if not len(at):
            return
        prints = sequence_hashes(hashes, window)[at]
        settled = _in_smaller(prints, ids[text])

        alone = np.zeros(len(at), bool)
        if len(frequent):
            alone = frequent[np.minimum(np.searchsorted(frequent, least), len(frequent) - 1)] == least
        key = np.where(alone, prints, least)
        runs = _starts(anchor, np.where(alone, at, -1))
        sizes = np.diff(np.append(runs, len(at)))
        open_runs = ~np.logical_and.reduceat(settled, runs)
        sent = np.repeat(open_runs, sizes)
        runs, sizes = runs[open_runs], sizes[open_runs]
        edges = np.append(0, np.cumsum(sizes * 8)).astype(np.int32)
        checks = pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(edges), pa.py_buffer(prints[sent].tobytes())])
        row = text[runs]
        yield _batch(key[runs].view(np.int64), ids[row], versions[row], at[runs] - first[row], sizes, checks)

        done = np.flatnonzero(settled)
        if len(done):
            runs = _starts(at[done] - np.arange(len(done)), text[done])
            sizes = np.diff(np.append(runs, len(done)))
            row, runs = text[done[runs]], at[done[runs]]
            yield _batch(mix(runs.astype(np.uint64)).view(np.int64), ids[row], versions[row], runs - first[row], sizes, pa.nulls(len(runs), pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for row, data, offsets in text_blocks(batch.column(2)):
                rows = slice(row, row + len(offsets) - 1)
                yield from block(ids[rows], versions[rows], data, offsets, batch.column(3).slice(row, len(offsets) - 1) if chosen else None)

    return run


def _batch(key, ids, versions, first, sizes, checks) -> pa.RecordBatch:
    names = ["key", "id", "version", "first", "windows", "checks"]
    columns = [pa.array(key), pa.array(ids), pa.array(versions), pa.array(first.astype(np.int32)), pa.array(sizes.astype(np.int32)), checks]
    return pa.RecordBatch.from_arrays(columns, names)


def _repeats_of(window: int):
    """Rows sorted by seed and id to the spans of words that a smaller document has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known, known_ids = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            settled = batch.column(5).is_null().to_numpy(zero_copy_only=False)
            if settled.any():
                rows = batch.filter(pa.array(settled))
                first, sizes = rows.column(3).to_numpy(), rows.column(4).to_numpy()
                yield _spans(rows.column(1), rows.column(2), first, first + sizes + window - 1)
                batch = batch.filter(pa.array(~settled))
            if not len(batch):
                continue
            key, ids, versions, first, sizes = (batch.column(k).to_numpy() for k in range(5))
            checks = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint64)
            row = np.repeat(np.arange(len(batch)), sizes)
            prints = mix(key.view(np.uint64)[row] ^ mix(checks))
            old = len(known) if last == key[0] else 0
            prints = np.concatenate([known[:old], prints])
            owners = np.concatenate([known_ids[:old], ids[row]])
            repeated = _in_smaller(prints, owners)
            found = np.flatnonzero(repeated[old:])
            if len(found):
                runs = _starts(found - np.arange(len(found)), row[found])
                sizes = np.diff(np.append(runs, len(found)))
                at = found[runs]
                begin = first[row[at]] + at - np.searchsorted(row, row[at])
                yield _spans(pa.array(ids[row[at]]), pa.array(versions[row[at]]), begin, begin + sizes + window - 1)
            last = key[-1]
            tail = np.concatenate([np.full(old, key[0] == last), key[row] == last]) & ~repeated
            known, index = np.unique(prints[tail], return_index=True)
            known_ids = owners[tail][index]

    return run


def _spans(ids: pa.Array, versions: pa.Array, first: np.ndarray, past: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, versions, pa.array(first.astype(np.int32)), pa.array(past.astype(np.int32))], ["id", "version", "first", "past"])


def _cut_out(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Which bytes stay if the words that aren't kept go, each with the white space after it; line breaks after a passage stay."""
    text_ends = np.repeat(offsets[1:], np.diff(first))
    last = np.ones(len(starts), bool)
    last[:-1] = text_ends[1:] != text_ends[:-1]
    after = np.where(last, text_ends, np.append(starts[1:], len(data)))
    breaks = np.append(np.flatnonzero((data == 0x0A) | (data == 0x0D)), len(data))
    closes = last | np.append(kept[1:], True)
    past = np.where(closes, np.minimum(after, breaks[np.searchsorted(breaks, ends)]), after)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts[~kept], 1)
    np.add.at(change, past[~kept], -1)
    return np.cumsum(change[:-1]) == 0


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with a space after each kept word but a text's last, and which of them make up the kept words so joined."""
    index = np.flatnonzero(kept)
    text = np.repeat(np.arange(len(left)), left)
    stays = np.zeros(len(data) + 1, np.int8)
    np.add.at(stays, starts[index], 1)
    np.add.at(stays, ends[index], -1)
    stays = np.cumsum(stays[:-1], dtype=np.int8).astype(bool)
    inner = ends[index[:-1]][text[:-1] == text[1:]]
    data = data.copy()
    data[inner] = 0x20
    stays[inner] = True
    return data, stays


def _without_spans(layout: bool):
    """Texts and their spans of words to the text left: its words joined by one space, or with `layout` as they stood."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for row, data, offsets in text_blocks(batch.column(1)):
                count = len(offsets) - 1
                starts, ends, first = word_spans(data, offsets)
                own = spans.slice(row, count)
                flat = own.flatten()
                owner = np.repeat(np.arange(count), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                change = np.zeros(len(starts) + 1, np.int64)
                for name, by in (("first", 1), ("past", -1)):
                    np.add.at(change, first[owner] + flat.field(name).to_numpy(zero_copy_only=False), by)
                kept = np.cumsum(change[:-1]) == 0
                left = np.diff(np.append(0, np.cumsum(kept))[first])

                if layout:
                    stays = _cut_out(data, offsets, starts, ends, first, kept)
                else:
                    data, stays = _joined(data, starts, ends, kept, left)
                edges = np.append(0, np.cumsum(stays))[offsets].astype(np.int64)
                texts = pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(edges), pa.py_buffer(data[stays])]).cast(pa.string())
                if layout:
                    texts = pc.if_else(batch.column(1).slice(row, count).is_valid(), texts, None)
                words = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, count), pa.array(words), pa.array(words - left), texts],
                    ["document", "n_words", "n_removed", "kept_text"],
                )

    return run


def _frequent_seeds(source: DataFrame, window: int, seed: int) -> np.ndarray:
    """The seeds with most windows in a sample of the documents, sorted. They decide where windows meet, not what repeats."""
    rows = source.select("id", "version", "text").sample(SAMPLE, 1).mapInArrow(_seeds_of(window, seed, np.empty(0, np.uint64)), _SEEDS)
    windows = rows.where("checks is not null").groupBy("key").agg(F.sum("windows").alias("windows")).where(F.col("windows") >= FREQUENT)
    found = windows.orderBy(F.desc("windows")).limit(MOST_FREQUENT).select("key").toArrow()
    return np.sort(found.column(0).to_numpy().astype(np.int64).view(np.uint64))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, seed: int = SEED, layout: bool = False) -> DataFrame:
    """One row per row of `docs`: `document` (its columns but the text), `n_words`, `n_removed`, `kept_text`.

    Words are runs of anything but ASCII white space. A word goes if a window of `window` words over it also stands
    in a document with a smaller id; all windows are judged on the input. Null and empty texts have no words and
    keep an empty text, texts shorter than a window keep all words. Rows that repeat an id don't remove each
    other's words. A null id counts as the largest. Memory in a task follows its longest text, not its rows.

    `kept_text` has the kept words joined by one space. With `layout` it is the text itself with only the passages cut
    out: line breaks, tabs and indentation stay, and a text that loses nothing, null included, stays as it was.
    """
    source = keyed(docs, id_column, text_column).withColumn("version", F.xxhash64("id", "version"))
    places = source.select("version", "text").mapInArrow(_all_seeds(window, seed), _PLACES)
    places = places.repartition(F.when(F.col("known"), F.col("version")).otherwise(F.col("seed"))).sortWithinPartitions("seed")
    shared = places.mapInArrow(_shared_seeds, "version long, seed long").groupBy("version").agg(F.collect_list("seed").alias("seeds"))

    # The same columns as in the last join: Spark then shuffles the texts once for both.
    opened = source.join(shared, "version").select("id", "version", "text", "seeds", "document")
    seeds = opened.mapInArrow(_seeds_of(window, seed, _frequent_seeds(source, window, seed), chosen=True), _SEEDS)
    spans = seeds.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_repeats_of(window), _SPANS)
    removed = spans.groupBy("version").agg(F.collect_list(F.struct("id", "first", "past")).alias("spans"))
    return (
        source.join(removed, "version", "left")
        .select("document", "text", F.filter("spans", lambda span: span["id"] == F.col("id")).alias("spans"))
        .mapInArrow(_without_spans(layout), result_schema(source, "n_words long, n_removed long, kept_text string"))
    )


def without_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """`docs` with the repeated words cut out of the texts, which are otherwise unchanged."""
    return with_text(docs, remove_repeated_passages(docs, layout=True, **options), options.get("text_column", "text"), F.col("kept_text"))


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """What substring removal leaves of every document in `folder`: word counts and a digest of the kept words."""
    result = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
