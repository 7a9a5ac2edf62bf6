"""Words and their hashes, taken from Arrow text columns without a Python loop.

A word is a maximal run of bytes other than separators: the six ASCII white-space characters,
or all ASCII characters but letters and digits. A-Z are folded to a-z first. Null texts have no
words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of a chunk of rows; ``first[i]:first[i + 1]`` are those of row i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; nulls are empty."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    ends = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    ends = ends[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
    pa.default_memory_pool().release_unused()  # a worker that is used again would keep it


def joined(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring batches together, until they hold ``most`` bytes."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= most:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def widened(docs: DataFrame, columns: str) -> StructType:
    """The schema of ``docs`` with more columns, given as DDL."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(columns).fields])


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


_POWERS: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n; the longest table made is kept."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(CHUNK_BYTES + CHUNK_BYTES // 4, n)
        tables = [np.full(size, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
        for table in tables:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
        _POWERS[:] = tables
    return _POWERS[0][:n], _POWERS[1][:n]


class RangeHasher:
    """Hashes of ranges of ``values``; equal content has equal hashes anywhere."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RangeHasher(values)(starts, ends)


def words_of(column: pa.Array, separators: np.ndarray = SPACE, fold: bool = True, sides: np.ndarray | None = None) -> Words:
    """The words of a text column; without ``fold``, capitals have their own hashes.

    With ``sides``, words are also cut between a byte of side 1 and one of side 2.
    """
    data, ends = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(column) + 1, np.int64))
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    if sides is not None:
        cut[1:-1] |= sides[data[:-1]] + sides[data[1:]] == 3
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    stops = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(range_hashes((_FOLDED if fold else _LETTERS)[data], starts, stops), starts, stops, np.searchsorted(starts, ends))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one row."""
    n = len(words.hashes)
    starts = np.arange(max(0, n - size + 1))
    row_end = np.repeat(words.first[1:], np.diff(words.first))
    return range_hashes(words.hashes, starts, starts + size), starts + size <= row_end[: len(starts)]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first of each distinct hash, and for every hash the number of its kind."""
    kind = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first = np.zeros(int(kind.max(initial=-1)) + 1, np.int64)
    first[kind[::-1]] = np.arange(len(kind))[::-1]
    return first, kind


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values
