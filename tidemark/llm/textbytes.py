"""Texts as flat byte arrays: words, hashes and word shingles without a Python object per word.

An Arrow text column already is one byte buffer plus row offsets.  The helpers
work on that buffer in pieces of bounded size.  A word is a run of bytes other
than space and the control characters 9 to 13, with A-Z folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer single text is a piece of its own.
PIECE = 1 << 20

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=U))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE + 1), base, U)
        steps[0] = 1
        _powers[base] = have = np.multiply.accumulate(steps)
    return have[:n]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offset at which each row starts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def pieces(offsets: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `size` bytes, or of one longer row."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, n)
        row = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, its 64-bit hash, and the index of each row's first word.

    `offsets` count from the start of `data`; the last array has one entry more than there are rows.
    `separators` marks the byte values that end a word.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE_VALUE[FOLD[data]] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each row the sorted hashes of its distinct n-word shingles.

    A row with fewer words has its whole sequence as the only shingle; one without words has none.
    """
    data, offsets = flat(column)
    for a, b in pieces(offsets):
        at = offsets[a : b + 1]
        _, _, hashes, rows = words(data[at[0] : at[-1]], at - at[0])
        last = np.repeat(rows[1:], np.diff(rows))
        index = np.arange(len(hashes))
        whole = index + n <= last
        whole[rows[:-1][np.diff(rows) > 0]] = True
        index, last = index[whole], last[whole]
        value = np.zeros(len(index), U)
        for j in range(n):
            there = index + j < last
            value = np.where(there, mix(value * U(3) + hashes[np.minimum(index + j, len(hashes) - 1)]), value)
        bounds = np.searchsorted(index, rows)
        for x, y in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(value[x:y])


def shares(spark: SparkSession, texts: DataFrame, column: str = "text", size: int = 8 << 20) -> int:
    """Number of shares to deal a text column into, so that each holds about `size` bytes."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // size))
