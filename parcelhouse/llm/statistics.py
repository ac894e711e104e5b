"""Counts over whole texts, the raw material of quality rules and classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.hashing import ByteWindows, mix, sequence_hashes, text_blocks, word_hashes, word_spans
from parcelhouse.llm.tables import keyed, result_schema

#: Kinds of characters by their ASCII bytes; the names are those of the counts.
CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,;:?",
    "n_shouts": b"!",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_quotes": b"\"'()[]{}/\\=_@~^`",
}


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it has occurred before."""
    _, index, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), bool)
    earlier[index] = False
    return counts[inverse] > 1, earlier


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each of the texts that `offsets` delimit in UTF-8 bytes.

    `word_chars`: characters in words. `n_dup_lines`: lines with a word that equal an earlier line. `n_repeat_words`:
    words in 3-word windows that the text holds more than once. `n_same_words`: words equal to the one before.
    """
    texts = len(offsets) - 1
    by_text = lambda flags, at=offsets: np.diff(np.append(0, np.cumsum(flags))[at])
    starts, ends, first = word_spans(data, offsets)
    words, owner = word_hashes(data, starts, ends), np.repeat(np.arange(texts), np.diff(first))
    salt = mix(np.arange(texts, dtype=np.uint64))

    characters = (data & 0xC0) != 0x80
    in_word = np.zeros(256, bool)
    in_word[:] = True
    in_word[[0x20, *range(9, 14)]] = False
    out = {"n_words": np.diff(first), "n_chars": by_text(characters), "word_chars": by_text(characters & in_word[data])}
    for name, members in CHARACTERS.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        out[name] = by_text(table[data])

    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        at = np.flatnonzero(owner[:-2] == owner[2:])
        often, _ = _repeated(sequence_hashes(words, 3)[at] ^ salt[owner[at]])
        for k in range(3):
            covered[at[often] + k] = True
    out["n_repeat_words"] = by_text(covered, first)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    out["n_same_words"] = by_text(same, first)
    _, earlier = _repeated(words ^ salt[owner])
    out["n_distinct_words"] = by_text(~earlier, first)

    breaks = np.flatnonzero(data == 0x0A)
    line_ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    line_starts = np.sort(np.concatenate([breaks + 1, offsets[:-1]]), kind="stable")
    order = np.searchsorted(starts, line_starts)
    full = np.flatnonzero((order < len(starts)) & (np.append(starts, 0)[np.minimum(order, len(starts))] < line_ends))
    line_text = owner[order[full]]
    _, earlier = _repeated(ByteWindows(data).at(line_starts[full], line_ends[full]) ^ salt[line_text])
    out["n_lines"] = np.bincount(line_text, minlength=texts)
    out["n_dup_lines"] = np.bincount(line_text[earlier], minlength=texts)
    return {name: values.astype(np.int64) for name, values in out.items()}


#: What `shares` returns, in order.
SHARES = (
    "word length", "symbols", "stops", "shouts", "digits", "capitals", "quotes",
    "repeated windows", "same words", "distinct words", "repeated lines", "words a line",
)


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics that don't depend on a text's length but for the last, one column each; all 0 for a text without words."""
    words, letters, lines = (np.maximum(counts[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    columns = [counts["word_chars"] / words]
    columns += [counts[k] / letters for k in CHARACTERS]
    columns += [counts[k] / words for k in ("n_repeat_words", "n_same_words", "n_distinct_words")]
    return np.column_stack([*columns, counts["n_dup_lines"] / lines, counts["n_words"] / lines])


def measure_texts(docs: DataFrame, id_column: str, text_column: str, columns: str, measure: Callable[[dict], dict]) -> DataFrame:
    """`document` (the columns of `docs` but the text) and `columns`, which `measure` makes from the counts of a block of texts."""
    source = keyed(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), 1 << 20):
                found = measure(text_counts(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), *map(pa.array, found.values())], ["document", *found])

    return source.select("document", "text").mapInArrow(run, result_schema(source, columns))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, rows: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts and `quality` of at most `rows` labelled documents, chosen by a hash of the id and so the same in every run."""
    chosen = labels.where("quality is not null").select(id_column, "quality").orderBy(F.xxhash64(id_column), id_column, "quality").limit(rows)
    texts = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
    names = list(text_counts(np.empty(0, np.uint8), np.zeros(1, np.int64)))
    found = measure_texts(texts, id_column, text_column, ", ".join(f"{n} long" for n in names), dict)
    found = found.select("document.*", *names).orderBy(id_column, *names).toPandas()
    return {n: found[n].to_numpy() for n in names}, found["quality"].to_numpy()
