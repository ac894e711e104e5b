"""Remove byte strings that occur more than once, by a radix sort of suffixes that stops at the threshold depth.

Two suffixes that agree in their first `length` bytes mark a repeat, so suffixes need ordering by those bytes alone,
most significant digit first, and a suffix that is alone in its group after any pass is settled. Groups that are left
after the last pass are exactly the repeated strings. Three passes suffice, because digits are chosen by content:

1. The first digit is a block of half the length, picked by winnowing inside the suffix's first `length` bytes.
   Equal strings pick equal blocks. Neighbouring suffixes mostly pick the same block and so travel as one run.
2. The second digit is the whole text of such a run. Equal runs are repeats in all their suffixes at once.
3. Runs that share their block but not their text are cut up, and each of their suffixes is compared by all of its
   first `length` bytes.

Digits are 64-bit hashes. Each task merges equal runs and suffixes of its own block of text before it sends them, so
a string that a third of all documents share arrives once for each block of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.hashing import ByteWindows, mix, sliding_minimum, text_blocks
from parcelhouse.llm.tables import keyed, result_schema, stored

LENGTH = 400
BLOCK = 1 << 20
#: A winnowed position and its hash share 64 bits.
_PLACE_BITS = np.uint64(24)

_RUNS = "digit long, print long, id long, version long, first long, suffixes int, copies int"


def _pieces(texts: pa.Array, length: int, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place of the piece in it, bytes, offsets): whole texts, or overlapping parts of a very long one."""
    for row, data, offsets in text_blocks(texts, limit):
        if len(data) <= 2 * limit:
            yield row, 0, data, offsets
            continue
        for at in range(0, len(data) - length + 1, limit):
            part = data[at : at + limit + length - 1]
            yield row, at, part, np.array([0, len(part)])


def _breaks(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def _merged(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each print, how often it occurs; and whether it is the one to send for all that equal it."""
    _, index, inverse, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    sent = np.zeros(len(prints), bool)
    sent[index] = True
    return counts[inverse], sent


def _table(digit, prints, ids, versions, first, suffixes, copies) -> pa.RecordBatch:
    wide = [np.ascontiguousarray(x).view(np.int64) for x in (digit, prints)]
    columns = [*wide, ids, versions, first.astype(np.int64), suffixes.astype(np.int32), copies.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in _RUNS.split(", ")])


def _settled(ids, versions, text, first) -> Iterator[pa.RecordBatch]:
    """Rows without copies: suffixes known to repeat, joined where they are neighbours and spread over all tasks."""
    if len(first):
        runs = _breaks(first - np.arange(len(first)) + text * (1 << 40))
        sizes = np.diff(np.append(runs, len(first)))
        spread = mix(first[runs].astype(np.uint64) ^ ids[text[runs]].view(np.uint64))
        yield _table(spread, spread, ids[text[runs]], versions[text[runs]], first[runs], sizes, np.zeros(len(runs)))


def _first_digits(length: int, limit: int):
    block = length // 2
    choices = length - block + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_versions = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for row, place, data, offsets in _pieces(batch.column(2), length, limit):
                sizes = np.diff(offsets)
                ends = np.repeat(offsets[1:], sizes)
                at = np.flatnonzero(np.arange(len(data)) + length <= ends)
                if not len(at):
                    continue
                windows = ByteWindows(data)
                blocks = windows.every(block)
                low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
                ranked = (blocks & ~low) | np.arange(len(blocks), dtype=np.uint64)
                anchor = (sliding_minimum(ranked, choices)[at] & low).astype(np.int64)
                runs = _breaks(anchor)
                counts = np.diff(np.append(runs, len(at)))
                first, anchor = at[runs], anchor[runs]
                prints = windows.at(first, first + counts + length - 1)
                copies, sent = _merged(prints)
                text = np.searchsorted(offsets, first, "right") - 1
                ids, versions = all_ids[row:], all_versions[row:]
                first = first - offsets[text] + place
                yield _table(blocks[anchor[sent]], prints[sent], ids[text[sent]], versions[text[sent]], first[sent], counts[sent], copies[sent])
                rest = ~sent
                if rest.any():
                    flat = np.repeat(first[rest] - np.cumsum(counts[rest]) + counts[rest], counts[rest]) + np.arange(counts[rest].sum())
                    yield from _settled(ids, versions, np.repeat(text[rest], counts[rest]), flat)

    return run


def _last_digits(length: int):
    """Texts with their open runs to one row for each suffix of those runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_versions = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            runs = batch.column(3)
            for row, data, offsets in text_blocks(batch.column(2), BLOCK):
                own = runs.slice(row, len(offsets) - 1)
                flat = own.flatten()
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                first, counts = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("first", "suffixes"))
                prints = [ByteWindows(data[a : a + n + length - 1]).every(length) for a, n in zip(offsets[text] + first, counts, strict=True)]
                prints = np.concatenate(prints)
                text = np.repeat(text, counts)
                at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(len(prints))
                copies, sent = _merged(prints)
                ids, versions = all_ids[row:], all_versions[row:]
                some = np.ones(int(sent.sum()))
                yield _table(prints[sent], prints[sent], ids[text[sent]], versions[text[sent]], at[sent], some, copies[sent])
                order = np.lexsort((at[~sent], text[~sent]))
                yield from _settled(ids, versions, text[~sent][order], at[~sent][order])

    return run


def _without_spans(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                count = len(offsets) - 1
                own = batch.column(2).slice(row, count)
                flat = own.flatten()
                base = offsets[np.repeat(np.arange(count), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
                first, suffixes = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("first", "suffixes"))
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, base + first, 1)
                np.add.at(change, base + first + suffixes + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = offsets[:-1][np.diff(offsets) > 0]
                begins[edges] = gone[edges]
                total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
                removed = total(gone)
                places = np.append(0, np.cumsum(~gone))[offsets].astype(np.int64)
                kept = pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(places), pa.py_buffer(data[~gone])])
                columns = [batch.column(0).slice(row, count), np.diff(offsets), removed, total(begins), kept.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], ["document", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return run


def _open_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat as a whole; and one of each text among the runs that share their block with another text.

    A block may stand in any number of different surroundings, so tasks first count what they hold of it and nothing
    ever gathers its runs.
    """
    blocks = runs.where("copies > 0").groupBy("digit").agg(F.count("*").alias("found"), F.min("print").alias("least"), F.max("print").alias("most"))
    blocks = blocks.where("found > 1").select("digit", F.expr("least < most").alias("several"))
    shared = stored(runs.join(blocks, "digit", "left").where("copies != 1 or several is not null"))

    place = F.struct("id", "version", "first", "suffixes")
    prints = shared.where("several is not null").groupBy("print").agg(F.count("*").alias("found"), F.min(place).alias("one"), F.max("several").alias("several"))
    prints = stored(prints.where("several or found > 1"))
    equal = shared.join(prints.where("found > 1").select("print", "found"), "print", "left").where("copies != 1 or found is not null")
    return equal.select("id", "version", "first", "suffixes"), prints.where("several").select("one.*")


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, block_bytes: int = BLOCK) -> DataFrame:
    """One row per row of `docs`: `document` (its columns but the text), `n_bytes`, `n_removed`, `n_spans`, `kept_bytes`.

    A byte of the UTF-8 text goes if a string of `length` bytes over it also starts anywhere else, in the same text
    or in another; overlaps count, and the first occurrence goes too. `n_spans` counts maximal removed runs. The
    kept bytes may break a character. Null and empty texts have no bytes; texts shorter than `length` stay whole.
    A row that occurs twice repeats itself and so goes if it is long enough. `block_bytes` of text are hashed at a
    time, which bounds a task's memory.
    """
    source = keyed(docs, id_column, text_column)
    runs = source.select("id", "version", "text").mapInArrow(_first_digits(length, block_bytes), _RUNS)
    equal, several = _open_runs(runs)

    opened = several.groupBy("id", "version").agg(F.collect_list(F.struct("first", "suffixes")).alias("runs"))
    # The same columns as in the last join: Spark then shuffles the texts once for both.
    suffixes = source.join(opened, ["id", "version"]).select("id", "version", "text", "runs", "document").mapInArrow(_last_digits(length), _RUNS)
    suffixes = suffixes.withColumn("found", F.count("*").over(Window.partitionBy("print"))).where("copies != 1 or found > 1")

    repeats = equal.union(suffixes.select("id", "version", "first", "suffixes"))
    removed = repeats.groupBy("id", "version").agg(F.collect_list(F.struct("first", "suffixes")).alias("spans"))
    return (
        source.join(removed, ["id", "version"], "left")
        .select("document", "text", "spans")
        .mapInArrow(_without_spans(length), result_schema(source, "n_bytes long, n_removed long, n_spans long, kept_bytes binary"))
    )


def suffix_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated byte strings leaves of every document in `folder`: counts and a digest of the rest."""
    result = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
