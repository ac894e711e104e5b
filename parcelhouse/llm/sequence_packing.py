"""Pack tokenised documents into training sequences: large ones matched in pairs, small ones best-fit into the gaps.

Pieces longer than a third of a sequence fit in at most two at a time. They are matched greedily, the longest with the
longest that still fits, which leaves as few sequences as such pairs can. Every other piece goes, longest first, to the
sequence whose gap it fills best.

Both steps see lengths only, and pieces of one length can stand for each other. So the plan is made from the number of
pieces of each length, a table that no corpus makes longer than a sequence, and it deals in runs: so many pieces of one
length, so many to a sequence, from this sequence on. Each piece then finds its place from its length and its number
among the pieces of that length, which are numbered per task and offset by what the tasks before hold.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelhouse.llm.hashing import text_blocks, word_hashes, word_spans
from parcelhouse.llm.tables import keyed, result_schema, stored

CAPACITY = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Words that a worker remembers the ids of, and new words that are encoded at once.
_KNOWN_WORDS, _NEW_WORDS = 1 << 21, 4096
#: Text whose words are looked up together.
_BLOCK_BYTES = 1 << 20
#: Words of more bytes get a digest for a key, as the quick hash is meant for short ones.
_LONG_WORD = 64
#: Stands between new words that are encoded together; a token of its own where white space surrounds it.
_MARK = "\x01"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `word_spans`, with words cut between an ASCII letter and another ASCII character after it, where a token always ends."""
    starts, ends, _ = word_spans(data, offsets)
    letter = _IS_LETTER[data]
    edges = np.zeros((2, len(data) + 1), bool)
    edges[0, starts] = edges[1, ends] = True
    inner = np.flatnonzero(letter[:-1] & ~letter[1:] & (data[1:] < 0x80)) + 1
    inner = inner[~edges[1, inner]]
    edges[:, inner] = True
    starts = np.flatnonzero(edges[0])
    return starts, np.flatnonzero(edges[1]), np.searchsorted(starts, offsets)
#: Bytes of ids sent back to Spark at once.
_BATCH_BYTES = 4 << 20


class _Words:
    """Ids of words, by 64-bit hashes of the words. White space separates tokens and has none, so a text's ids are those of its words.

    Words are taken without the marks that follow them, so fewer of them are new.

    What is known lies in a few flat arrays, as a dictionary of so many words would take ten times the memory.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._mark = self._encoded([_MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self._keys, self._first, self._sizes, self._ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _encoded(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `words`, and how many each has."""
        ids = self._encoded([f" {_MARK} ".join(words)])[0]
        marks = ids == self._mark[0] if len(self._mark) == 1 else np.zeros(len(ids), bool)
        if marks.sum() == len(words) - 1:
            return ids[~marks], np.diff(np.concatenate([[-1], np.flatnonzero(marks), [len(ids)]])) - 1
        found = self._encoded(words)  # some word holds the mark
        return np.concatenate(found), np.array([len(x) for x in found])

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add `words`, whose `keys` ascend and are all new."""
        found = [self._encode(words[at : at + _NEW_WORDS]) for at in range(0, len(words), _NEW_WORDS)]
        sizes = np.concatenate([x for _, x in found])
        first = len(self._ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self._keys, keys)
        self._keys, self._first, self._sizes = (np.insert(old, at, new) for old, new in ((self._keys, keys), (self._first, first), (self._sizes, sizes)))
        self._ids = np.concatenate([self._ids, *[x for x, _ in found]])

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts that `offsets` delimit in UTF-8 bytes, and where those of each text begin (one more at the end)."""
        starts, ends, first = _parts(data, offsets)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        # The tokenizer ignores case, so fewer words are new. In other words an accent may follow and join a letter of one case only.
        ascii_word = np.maximum.reduceat(data, starts) < 0x80
        capital = _IS_LETTER[data] & (data <= ord("Z"))
        capital[starts[0] :] &= np.repeat(ascii_word, np.diff(np.append(starts, len(data))))
        data = data + np.uint8(32) * capital
        keys = word_hashes(data, starts, ends)
        for k in np.flatnonzero(ends - starts > _LONG_WORD):
            keys[k] = int.from_bytes(blake2b(data[starts[k] : ends[k]], digest_size=8).digest(), "little")

        keys, index, word = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(keys, self._keys, assume_unique=True)
        if new.any():
            if len(self._keys) > _KNOWN_WORDS:
                self._forget()
                new[:] = True
            text = data.tobytes()
            self._learn(keys[new], [text[a:b].decode() for a, b in zip(starts[index[new]].tolist(), ends[index[new]].tolist(), strict=True)])
        at = np.searchsorted(self._keys, keys)[word]
        sizes = self._sizes[at]
        until = np.append(0, np.cumsum(sizes))
        return self._ids[np.repeat(self._first[at] - until[:-1], sizes) + np.arange(until[-1])], until[first]


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
    return _Words(tokenizer)


def _pieces(tokenizer: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def batch(documents: pa.Array, rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        at, piece, ids = zip(*rows, strict=True)
        lengths = [len(x) // 4 for x in ids]
        columns = [documents.take(pa.array(at)), pa.array(piece, pa.int32()), pa.array([k * capacity for k in piece], pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["document", "piece", "start", "length", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer)
        for texts in batches:
            rows, size = [], 0
            for row, data, offsets in text_blocks(texts.column(1), _BLOCK_BYTES):
                found, bounds = words.ids(data, offsets)
                for at, (begin, until) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), row):
                    ids = found[begin:until].astype("<u4").tobytes() + end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        rows.append((at, piece, ids[first : first + 4 * capacity]))
                        size += len(rows[-1][2])
                        if size >= _BATCH_BYTES:
                            yield batch(texts.column(0), rows)
                            rows, size = [], 0
            if rows:
                yield batch(texts.column(0), rows)

    return run


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file `name` in `folder`, by default the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`document` (the columns of `docs` but the text), `piece`, `start`, `length` and `ids` for all pieces of all documents.

    `tokenizer` is the content of a tokenizer file that ignores case and whose tokens hold no white space and nothing
    after a letter but letters. Each document ends with `end_id`, null and empty texts are that id alone. Documents of more than `capacity` ids are cut: `piece` counts from 0, `start`
    is how many ids of the document come before. `ids` are little-endian unsigned 32-bit numbers.
    """
    source = keyed(docs, id_column, text_column).select("document", "text")
    return source.mapInArrow(_pieces(tokenizer, capacity, end_id), result_schema(source, "piece int, start long, length long, ids binary"))


class _Gaps:
    """Runs of sequences by the room that is left in them."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in self._runs:
                insort(self._sizes, gap)
            self._runs.setdefault(gap, []).append((first, count))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The run (gap, first sequence, sequences) with the least room for such a piece."""
        at = bisect_left(self._sizes, length)
        if at == len(self._sizes):
            return None
        gap = self._sizes[at]
        run = self._runs[gap].pop()
        if not self._runs[gap]:
            del self._runs[gap], self._sizes[at]
        return gap, *run


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first piece, first sequence, pieces in a sequence, offset) that place `counts[length]` pieces of each length."""
    left, done, runs, gaps, sequences = dict(counts), dict.fromkeys(counts, 0), [], _Gaps(), 0

    def place(length: int, count: int, first: int, each: int, offset: int) -> None:
        runs.append((length, done[length], first, each, offset))
        done[length] += count
        left[length] -= count

    large = sorted(length for length in counts if 3 * length > capacity and counts[length])
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at >= 0 and large[at] == longest and left[longest] == 1:
            at -= 1  # it can't be its own partner
        partner = large[at] if at >= 0 else 0
        count = left[longest] // 2 if partner == longest else min(left[longest], left[partner]) if partner else left[longest]
        place(longest, count, sequences, 1, 0)
        if partner:
            place(partner, count, sequences, 1, longest)
        gaps.add(capacity - longest - partner, sequences, count)
        sequences += count
        large = [length for length in large if left[length]]

    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            found = gaps.take(length)
            if found is None:
                each = capacity // length
                found = capacity, sequences, -(-left[length] // each)
                sequences += found[2]
            gap, first, count = found
            each = gap // length
            full, rest = min(count, left[length] // each), left[length] % each
            if full:
                place(length, full * each, first, each, capacity - gap)
                gaps.add(gap - each * length, first, full)
            if full < count and left[length]:
                place(length, rest, first + full, each, capacity - gap)
                gaps.add(gap - rest * length, first + full, 1)
                full += 1
            gaps.add(gap, first + full, count - full)
    return runs


def _slots(runs: list[tuple[int, int, int, int, int]]):
    """Pieces with their length and number to their sequence and place in it."""
    length, first, sequence, each, offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    order = (length << 44) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            at = np.searchsorted(order, (size << 44) + number, "right") - 1
            place = number - first[at]
            columns = [batch.column(0), pa.array(sequence[at] + place // each[at]), pa.array(offset[at] + place % each[at] * size)]
            yield pa.RecordBatch.from_arrays(columns, ["document", "sequence_id", "offset"])

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` (any columns with a `length` from 1 to `capacity`) with `sequence_id` and `offset`, their place in a sequence.

    Pieces in a sequence follow each other from offset 0 without gaps and never exceed `capacity`. Columns of these two
    names give way. Which of the pieces of one length takes which place depends on how the rows are dealt to tasks.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.struct(*[pieces[c] for c in pieces.columns]).alias("document"), F.col("length").cast("long").alias("size"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    parts = stored(rows.groupBy("size", "part").agg(F.count("*").alias("rows")))
    counts = {r["size"]: r["rows"] for r in parts.groupBy("size").agg(F.sum("rows").alias("rows")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    before = parts.withColumn("before", F.sum("rows").over(Window.partitionBy("size").orderBy("part")) - F.col("rows")).drop("rows")
    number = F.row_number().over(Window.partitionBy("size", "part").orderBy("row")) - 1
    numbered = rows.withColumn("number", number).join(before, ["size", "part"]).select("document", "size", (F.col("number") + F.col("before")).alias("number"))
    placed = numbered.mapInArrow(_slots(plan_sequences(counts, capacity)), result_schema(numbered, "sequence_id long, offset long"))
    return placed.select("document.*", "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """`sequence_id` and `ids`, the ids of all its pieces, from packed pieces that have `ids`."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.unhex(F.array_join(F.transform("parts", lambda part: F.hex(part["ids"])), "")).alias("ids"))


def sequence_packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document in `folder` lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), read_tokenizer())
    return pack_pieces(pieces.select("document.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
