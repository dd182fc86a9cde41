"""Tree aggregation of large per-task vectors, so that no single process holds all of them."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

SLICE_SCHEMA = "shard long, start long, numbers binary"

_SLICE_LENGTH = 1 << 18
_FAN_IN = 32
_MAX_COLLECTED_VALUES = 1 << 23


def slice_vector(
    shard: int, vector: np.ndarray, slice_length: int = _SLICE_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Split a task's vector of doubles into ``SLICE_SCHEMA`` rows."""
    for start in range(0, len(vector), slice_length):
        payload = vector[start : start + slice_length].tobytes()
        yield pa.record_batch(
            {"shard": [shard], "start": [start], "numbers": [payload]}
        )


def _sum_slices(slices: pa.Table) -> np.ndarray:
    """Sum in shard order, so floating-point rounding does not depend on task completion order."""
    return sum(
        np.frombuffer(payload.as_buffer())
        for payload in slices.sort_by("shard")["numbers"]
    )


def _merge_slices(key: tuple, slices: pa.Table) -> pa.Table:
    shard, start = (part.as_py() for part in key)
    return pa.table(
        {"shard": [shard], "start": [start], "numbers": [_sum_slices(slices).tobytes()]}
    )


def sum_vectors(
    slices: DataFrame, num_shards: int, vector_length: int, fan_in: int = _FAN_IN
) -> np.ndarray:
    """Sum the sliced vectors of shards 0 to ``num_shards`` - 1.

    Slices are tree-aggregated, ``fan_in`` shards at a time, until the remainder is small enough to
    collect to the driver. ``vector_length`` is the approximate length of each vector.
    """
    while num_shards > max(1, min(fan_in, _MAX_COLLECTED_VALUES // vector_length)):
        parent = floor(col("shard") / fan_in).alias("parent")
        slices = slices.groupBy(parent, "start").applyInArrow(
            _merge_slices, SLICE_SCHEMA
        )
        num_shards = math.ceil(num_shards / fan_in)
    partials = slices.toArrow()
    starts = sorted(set(partials["start"].to_pylist()))
    return np.concatenate(
        [
            _sum_slices(partials.filter(pc.equal(partials["start"], start)))
            for start in starts
        ]
    )
