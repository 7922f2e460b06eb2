"""Arrow and numpy helpers for whole texts inside Spark tasks.

A word is a maximal run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.sources import storage

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
NAMELESS = 1 << 62  # least number for a row without doc_id


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    Later steps read the files, so a lost executor never recomputes what led to them, and
    the optimiser knows the table's true size when it picks a join.
    """
    spark = df.sparkSession
    path = storage.new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_id() -> Column:
    """``doc_id``, or for a row without one a number from 2**62 up that stands for its text.

    Rows without doc_id so stay apart unless their texts are equal, and come after the others.
    """
    return F.coalesce(F.col("doc_id").cast("long"),
                      F.shiftrightunsigned(F.xxhash64(F.col("text").cast("string")), 2) + F.lit(NAMELESS))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a text column holds about ``max_bytes`` (or one row) each.

    At the end of a partition, memory that is free goes back to the system: Python workers live on
    and share their executor's limit with the JVM.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // max_bytes
        starts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.slice(int(a), int(b - a))
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim is not None:
        trim(0)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = utf8(column)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    return np.diff(np.searchsorted(np.flatnonzero(first), offsets))

# Hashes of byte spans: sum of value(byte) * BASE**position modulo 2**64, shifted to position 0.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest of each ``width`` neighbouring values."""
    at, low, have = np.arange(len(values), dtype=np.int32), values, 1
    while have < width:
        step = min(have, width - have)
        left, right = low[:-step], low[step:]
        later = right < left
        at, low = np.where(later, at[step:], at[:-step]), np.where(later, right, left)
        have += step
    return at


class SpanHash:
    """64-bit hashes of any spans of a byte buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            n = len(data) + (len(data) >> 2) + 1
            for k, base in enumerate((BASE, BASE_INVERSE)):
                steps = np.full(n, base)
                steps[0] = 1
                _powers[k] = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * _powers[0][:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * _powers[1][:len(self.sums)][start]


def drawn(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of ``keys``; whole rows travel only once they are drawn."""
    draw = F.xxhash64(*keys)
    last = rows.select(draw.alias("draw")).orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    return rows.where(draw <= F.lit(last)).limit(most)


def small(table: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """Mark a stored table for broadcast if its files are small; otherwise Spark joins by shuffle.

    Spares a shuffle of whole texts when what is joined to them is a few megabytes.
    """
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if size <= max_bytes else table
