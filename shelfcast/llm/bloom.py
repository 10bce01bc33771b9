"""Bloom filters over 64-bit hashes, as numpy arrays that tasks fill and test.

A filter's size follows the number of rows up to ``MAX_BITS``, so it can always be broadcast. A
fuller filter says "maybe" more often, which costs work later and never changes a result."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 27
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                   0xD6E8FEB86659FD93], "<u8")
BIT = (1 << np.arange(8)).astype(np.uint8)


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The four bit numbers of each hash."""
    mixed = hashes.astype("<u8")[:, None] * MIXERS
    return ((mixed ^ (mixed >> np.uint64(29))) & np.uint64(bits - 1)).astype(np.int64)


def holds(filled: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((filled[at >> 3] & BIT[at & 7]) > 0).all(axis=1)


def add(filled: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(filled, at.ravel() >> 3, BIT[at.ravel() & 7])


def two_pass_filters(hashes: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of all values of the one long column of ``hashes``, and of those that occur more
    than once. No such value is missed.

    Each task notes what it has seen and what it has seen again. Two tasks merge by adding up
    both filters and counting as repeated also what both have seen, in a tree on the
    executors."""
    bits = min(MAX_BITS, 1 << max(16 * rows, 1 << 12).bit_length())

    def fill(batches):
        seen, again = np.zeros(bits >> 3, np.uint8), np.zeros(bits >> 3, np.uint8)
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False),
                                       return_counts=True)
            at = places(values, bits)
            add(again, at[(counts > 1) | holds(seen, at)])
            add(seen, at)
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([again.tobytes()])],
                                         names=["seen", "again"])

    def merge(a, b):
        x, y = ([np.frombuffer(f, np.uint8) for f in pair] for pair in (a, b))
        return (x[0] | y[0]).tobytes(), (x[1] | y[1] | (x[0] & y[0])).tobytes()

    tasks = hashes.coalesce(4 * hashes.sparkSession.sparkContext.defaultParallelism)
    none = bytes(bits >> 3)
    seen, again = (tasks.mapInArrow(fill, "seen binary, again binary").rdd
                   .map(lambda row: (bytes(row[0]), bytes(row[1])))
                   .union(hashes.sparkSession.sparkContext.parallelize([(none, none)], 1))
                   .treeReduce(merge, depth=3))
    return np.frombuffer(seen, np.uint8), np.frombuffer(again, np.uint8)


def might_hold(df: DataFrame, filled: np.ndarray, hashed: Column) -> Column:
    """Whether a filter may hold the 64-bit hash in each row."""
    shared = df.sparkSession.sparkContext.broadcast(filled)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        bits = shared.value
        return pd.Series(holds(bits, places(values.to_numpy(), len(bits) * 8)))

    return test(hashed)
