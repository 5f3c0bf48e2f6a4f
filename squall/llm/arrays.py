"""Array views of Arrow text batches: word hashes without a Python object per word.

Spark hands text to Python as Arrow batches, whose text column is one block of
UTF-8 bytes with row offsets.  The functions here find words and hash them for
all rows of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from squall.operators.inference import ship_library

# Bytes hashed at a time: small enough for the processor's cache, and a bound on memory.
SLICE_BYTES = 1 << 20

# Rows in an Arrow batch: texts are long, and every task holds a few batches in the executor and in Python.
BATCH_ROWS = 1000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_BYTES = [0x20, *range(0x09, 0x0E)]
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

# Byte classes of the two kinds of word: runs without white space, and runs of letters and digits
# (every byte of a non-ASCII character counts as a letter).
NOT_WHITE = np.ones(256, dtype=bool)
NOT_WHITE[WHITE_BYTES] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer texts arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _ODD), ("down", _ODD_INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def prepare(spark: SparkSession) -> None:
    """Set the session up for operators that read texts in Python: the package on the workers, and small batches."""
    ship_library(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets into them; a null is an empty row."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows of about `size` text bytes: (rows, bytes, row offsets)."""
    for batch in batches:
        data, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last
        del data
        pa.default_memory_pool().release_unused()


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range data[start:end]; equal bytes hash alike wherever they lie."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of a slice in text order: their hashes, and where each row's words begin (`row`, one more than rows)."""

    hashes: np.ndarray
    row: np.ndarray

    def rows_of(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.row) - 1), np.diff(self.row))


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of `member` bytes that stays within its row, and where each row's runs begin."""
    inside = member[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, member: np.ndarray, lower: bool = True) -> Words:
    """Hash every word of a slice, letters A-Z lower-cased first unless `lower` is off."""
    start, end, row = find_words(data, offsets, member)
    return Words(substring_hashes(ASCII_LOWER[data] if lower else data, start, end), row)


def gram_hashes(words: Words, size: int, short: bool = False) -> Words:
    """Hash every run of `size` words within a row.

    With `short`, a row of fewer words (but not none) gives one hash of all it has.
    """
    h, row = words.hashes, words.row
    count = np.diff(row)
    grams = np.maximum(count - size + 1, 0)
    total = np.zeros(max(len(h) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total = mix(total + h[k:k + len(total)] + np.uint64(k + 1))
    keep = np.arange(len(total)) + size <= np.repeat(row[1:], count)[:len(total)]
    hashes = total[keep]
    if not short or not ((count > 0) & (count < size)).any():
        return Words(hashes, np.concatenate([[0], np.cumsum(grams)]))
    few = np.flatnonzero((count > 0) & (count < size))
    whole = np.zeros(len(few), dtype=np.uint64)
    for k in range(size - 1):
        some = count[few] > k
        whole[some] = mix(whole[some] + h[row[few[some]] + k] + np.uint64(k + 1))
    at = np.concatenate([[0], np.cumsum(grams)])
    return Words(np.insert(hashes, at[few], whole), np.concatenate([[0], np.cumsum(grams + np.isin(np.arange(len(count)), few))]))
