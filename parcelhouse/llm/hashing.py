"""Vectorised hashing of words and byte windows over the buffers of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space; every other byte belongs to a word.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Text that is hashed together: bounds a task's memory whatever the size of its partition.
BLOCK_BYTES = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_VALUES = np.where(_IS_WORD, _BYTE_VALUES, 0).astype(np.uint64)
_LETTERS = 1 << 12


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base % 2**64, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


_LETTER_POWERS = _powers(_MULTIPLIER, _LETTERS)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them may be used."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_MULTIPLIER)
    return values ^ (values >> np.uint64(32))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows within them) for blocks of whole texts; nulls are empty texts."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes, and the index of its first word for each text (one more at the end)."""
    is_word = _IS_WORD[data]
    begins, ends = is_word.copy(), is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = is_word[edges]
    ends[edges - 1] = is_word[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _WORD_VALUES[data[starts[0] :]] * _LETTER_POWERS[place % _LETTERS]
    return mix(np.add.reduceat(values, starts - starts[0]) + (ends - starts).astype(np.uint64))


def sequence_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` items, by its first item."""
    count = max(0, len(items) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total *= np.uint64(_MULTIPLIER)
        total += items[k : k + count]
    return mix(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values, by the first of them."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[: len(values) - step], values[step:])
        covered += step
    return values


class ByteWindows:
    """Hashes of windows of any length over one piece of text, from one pass of prefix sums."""

    _forward = _back = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(ByteWindows._forward) <= len(data):
            size = max(1 << 16, 2 * len(data))
            ByteWindows._forward = _powers(_MULTIPLIER, size)
            ByteWindows._back = _powers(pow(_MULTIPLIER, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._forward[: len(data)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each window of `length` bytes."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self._back[:count])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each window from a start up to its end."""
        return mix((self.sums[ends] - self.sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))
