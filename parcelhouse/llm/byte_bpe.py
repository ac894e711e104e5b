"""Byte-level BPE: texts to token ids by a vocabulary of ranked byte strings, and ids back to bytes.

Merges never cross the pre-tokens that a split pattern makes, so a very long text can be encoded in parallel. It is cut
into overlapping chunks, and each chunk is pre-tokenised from its own start, which may fall inside a pre-token. Two
scans that meet at one boundary agree from there on, as the pattern only looks ahead; the chunks are stitched at the
first boundary that both neighbours have, and the pieces between the stitches are encoded. A chunk reaches on until it
holds the start of white space after a word, a boundary for every scan, so neighbours always meet.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.tables import keyed, result_schema

#: Splits text into pre-tokens: contractions, then words, numbers and marks with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters of a chunk; longer texts are encoded in parallel.
CHUNK = 1 << 14
OVERLAP = 256
#: Ids and bytes sent back to Spark at once.
_BATCH_IDS = 1 << 18


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranked bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _encode(ranks: bytes):
    """Rows of anything and a text to the same with the text's ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            ids, first, total = [], 0, 0
            for row, text in enumerate(batch.column(1)):
                ids.append(np.asarray(encoding.encode_ordinary(text.as_py() or ""), np.int32))
                total += len(ids[-1])
                if total >= _BATCH_IDS or row == len(batch) - 1:
                    yield _with_lists(batch.column(0).slice(first, len(ids)), ids, pa.int32(), "ids")
                    ids, first, total = [], row + 1, 0

    return run


def _with_lists(rows: pa.Array, values: list[np.ndarray], kind: pa.DataType, name: str) -> pa.RecordBatch:
    edges = np.append(0, np.cumsum([len(x) for x in values])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(values), kind))
    return pa.RecordBatch.from_arrays([rows, lists], ["document", name])


def _chunks(size: int, overlap: int):
    """Long texts to overlapping chunks; `met` is where the chunk before ends."""
    meeting = regex.compile(r"\P{White_Space}\p{White_Space}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                start = met = 0
                while met < len(text):
                    found = meeting.search(text, min(start + size + overlap, len(text)))
                    stop = found.end() if found else len(text)
                    yield pa.RecordBatch.from_pylist([{"key": key, "start": start, "met": met, "text": text[start:stop]}])
                    start, met = start + size, stop

    return run


def _boundaries(size: int):
    """Pre-tokenise chunks: boundaries in the overlaps with the chunk before (`head`) and after (`tail`).

    White space looks at what follows it, so boundaries after it are no places to cut at.
    """
    space = regex.compile(r"\p{White_Space}")
    scan = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = [row["start"] + found.end() for found in scan.finditer(row["text"]) if not space.match(found[0][-1])]
                row["head"] = [x for x in places if x < row["met"]]
                row["tail"] = [x for x in places if x >= row["start"] + size]
                yield pa.RecordBatch.from_pylist([row], _SCANNED)

    return run


_SCANNED = pa.schema([("key", pa.string()), ("start", pa.int64()), ("met", pa.int64()), ("text", pa.string()), ("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))])


def _long_text_ids(texts: DataFrame, ranks: bytes, size: int, overlap: int) -> DataFrame:
    """`key` and `ids` of distinct long texts, encoded piece by piece."""
    kinds = "key string, start long, met long, text string"
    chunks = texts.mapInArrow(_chunks(size, overlap), kinds).repartition("key", "start")
    scanned = chunks.mapInArrow(_boundaries(size), f"{kinds}, head array<long>, tail array<long>")

    # Only boundaries are brought together by text. The chunks stay where they are, one text's on many tasks.
    order = Window.partitionBy("key").orderBy("start")
    ends = scanned.select("key", "start", (F.col("start") + F.length("text")).alias("end"), "head", "tail")
    ends = ends.withColumn("cut", F.array_min(F.array_intersect("tail", F.lead("head").over(order))))
    before = F.max("cut").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.when(F.lead("start").over(order).isNotNull(), F.max("cut").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = ends.select("key", "start", F.coalesce(before, F.lit(0)).alias("since"), F.coalesce(after, "end").alias("until"))

    stitched = chunks.join(cuts, ["key", "start"])
    piece = F.substring("text", (F.col("since") - F.col("start") + 1).cast("int"), (F.col("until") - F.col("since")).cast("int"))
    pieces = stitched.select(F.struct("key", "start").alias("document"), piece.alias("text"))
    encoded = pieces.mapInArrow(_encode(ranks), result_schema(pieces, "ids array<int>"))
    parts = encoded.groupBy("document.key").agg(F.array_sort(F.collect_list(F.struct("document.start", "ids"))).alias("parts"))
    return parts.select("key", F.flatten("parts.ids").alias("ids"))


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The vocabulary file `name` in `folder`, by default the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per row of `docs`: `document` (its columns but the text) and `ids`, its token ids without special tokens.

    `ranks` is the content of a vocabulary file: a base64 token and its rank in each line. Texts of more than `chunk`
    characters are cut, and equal ones are encoded once. Null and empty texts have no ids. One task holds the ids of
    one text at a time.
    """
    source = keyed(docs, id_column, text_column).select("document", "text")
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = source.where(~long)
    short = short.mapInArrow(_encode(ranks), result_schema(source, "ids array<int>"))

    keyed_texts = source.where(long).select("document", F.sha2("text", 256).alias("key"), "text")
    ids = _long_text_ids(keyed_texts.select("key", "text").dropDuplicates(["key"]), ranks, chunk, overlap)
    return short.unionByName(keyed_texts.join(ids, "key").select("document", "ids"))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """`encoded` (`document`, `ids`) with `decoded`, the bytes that the ids stand for; they may break a character."""
    rows = encoded.select(F.struct("document", "ids").alias("document"), "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            decoded = [encoding.decode_bytes(ids.values.to_numpy().tolist()) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.binary())], ["document", "decoded"])

    return rows.mapInArrow(run, result_schema(rows, "decoded binary")).select("document.document", "document.ids", "decoded")


def byte_bpe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document in `folder`, with digests of its ids and of the bytes that they decode to."""
    ranks = read_ranks()
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return decoded.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
