"""Model weights stored as a table of ``tensor``, ``shape`` and row-major ``weights``."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tallyforge.operators.sizing import collect_if_small
from tallyforge.sources.scratch import write_table

Weights = dict[str, np.ndarray]

# Limit model size, because every task holds the whole model in memory.
MAX_TENSORS = 10_000
MAX_VALUES = 250_000_000


def tensors_to_arrow(weights: Weights) -> pa.Table:
    """Convert named NumPy arrays to an Arrow tensor table."""
    values = [array.astype(np.float64).ravel() for array in weights.values()]
    return pa.table(
        {
            "tensor": pa.array(list(weights), pa.string()),
            "shape": pa.array(
                [array.shape for array in weights.values()], pa.list_(pa.int32())
            ),
            "weights": pa.array(values, pa.list_(pa.float64())),
        }
    )


def tensors_from_arrow(table: pa.Table) -> Weights:
    """Convert an Arrow tensor table to named NumPy arrays."""
    rows = zip(
        table["tensor"].to_pylist(), table["shape"].to_pylist(), table["weights"]
    )
    return {
        name: values.values.to_numpy(zero_copy_only=False).reshape(shape)
        for name, shape, values in rows
    }


def store_tensors(spark: SparkSession, weights: Weights, path: str) -> DataFrame:
    """Overwrite the tensor table at ``path`` with ``weights`` and return the written table."""
    return write_table(spark.createDataFrame(tensors_to_arrow(weights)), path)


def list_shapes(df: DataFrame, prefix: str) -> dict[str, tuple[int, ...]]:
    """Return the shapes of tensors whose names start with ``prefix``, without reading weights."""
    shapes_df = df.filter(col("tensor").startswith(prefix)).select("tensor", "shape")
    if (arrow_table := collect_if_small(shapes_df, MAX_TENSORS)) is None:
        raise ValueError(f"a model has at most {MAX_TENSORS} tensors")
    return {row["tensor"]: tuple(row["shape"]) for row in arrow_table.to_pylist()}


def load_tensors(df: DataFrame, shapes: Mapping[str, tuple[int, ...]]) -> Weights:
    """Collect tensors, raising if any is missing, duplicated, non-finite or the wrong shape."""
    sizes = [math.prod(shape) for shape in shapes.values()]
    if sum(sizes) > MAX_VALUES:
        raise ValueError(f"a model has at most {MAX_VALUES} values")
    requested_df = df.filter(
        col("tensor").isin(*shapes) & (size("weights") <= max(sizes))
    )
    arrow_table = requested_df.limit(len(shapes) + 1).toArrow()
    weights = tensors_from_arrow(arrow_table)
    if len(weights) < arrow_table.num_rows:
        raise ValueError("a tensor is listed more than once")
    for name, shape in shapes.items():
        if name not in weights or weights[name].shape != shape:
            raise ValueError(f"tensor {name} is missing or not of shape {shape}")
        if not np.isfinite(weights[name]).all():
            raise ValueError(f"tensor {name} has null or infinite values")
    return {name: weights[name] for name in shapes}
