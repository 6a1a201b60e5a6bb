"""Vectorised word access to the UTF-8 bytes of an Arrow text column.

Operators work on whole Arrow batches: a slice of rows is one byte buffer, and
words, hashes and per-row sums come from numpy passes over it.  ``slices`` keeps
those passes to about a megabyte at a time, so memory follows the longest single
text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES = np.arange(256)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
#: Bytes of words made of digits, letters a-z and everything beyond ASCII.
ALNUM = ((BYTES >= 48) & (BYTES <= 57)) | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)
#: Bytes of words that end only at white space.
INK = ~(((BYTES >= 9) & (BYTES <= 13)) | (BYTES == 32))

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of a slice: byte ranges, and for each row the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text is a range of its own."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, rows)
        low = min(high, rows)


def split_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of ``member`` bytes; no run crosses a row border."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWER = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if len(_POWER[0]) < len(data) + 1:
        size = max(len(data) + 1, 3 << 19)
        _POWER[:] = _powers(BASE, size), _powers(UNBASE, size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTER[data] * _POWER[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWER[1][starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for step in range(width):
        total = total * np.uint64(BASE) + hashes[step : step + count]
    return mix(total)


def bounded_sample(rows: DataFrame, key: str, stratum: str, count: int, longest: int = 50_000) -> DataFrame:
    """About ``count`` rows of each value of ``stratum``, chosen by a hash of ``key``.

    For fitting models on the Spark driver.  Texts of more than ``longest``
    characters are not fitted on, so the sample's size is bounded.
    """
    rows = rows.where(F.col(stratum).isNotNull() & F.col("text").isNotNull() & (F.length("text") <= longest))
    counts = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, total in counts.items():
        chosen = chosen | ((F.col(stratum) == F.lit(value)) & (draw < F.lit(int((1 << 30) * min(1.0, count / total)))))
    return rows.where(chosen)
