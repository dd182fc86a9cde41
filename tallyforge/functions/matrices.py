"""Conversion of batches of fixed-length arrays between Arrow and NumPy inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, without copying."""
    values = arrays.flatten()
    if (
        arrays.null_count
        or values.null_count
        or np.any(np.diff(arrays.offsets) != width)
    ):
        raise ValueError(f"every array must hold exactly {width} values, none null")
    return values.to_numpy().reshape(len(arrays), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to an Arrow binary value; zero-copy if the matrix is C-contiguous."""
    offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_binary_array(rows: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert the output of ``to_binary_array`` back to a matrix, without copying."""
    row_dtype = np.dtype((dtype, (width,)))
    rows = rows.cast(pa.binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, rows.offset + len(rows) + 1)[
        rows.offset :
    ]
    if rows.null_count or np.any(np.diff(offsets) != row_dtype.itemsize):
        raise ValueError(f"every row must hold exactly {row_dtype.itemsize} bytes")
    return np.frombuffer(data_buffer, row_dtype, len(rows), offsets[0])


def apply_in_batches(
    func: Callable[..., np.ndarray], batch_size: int, *matrices: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to ``batch_size`` rows at a time to keep its temporaries in the CPU cache."""
    starts = range(0, max(len(matrices[0]), 1), batch_size)
    return np.concatenate(
        [func(*(m[i : i + batch_size] for m in matrices)) for i in starts]
    )


def softmax_rows(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities with a softmax over the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def classify(
    vector: Column,
    width: int,
    score_func: Callable[[np.ndarray], np.ndarray],
    tie_tolerance: float = 0.0,
) -> Column:
    """Classify a vector, returning a struct of ``probability`` and ``prediction``.

    ``score_func`` maps a feature matrix to class scores. The prediction is the lowest class index
    whose score is within ``tie_tolerance`` of the maximum.
    """

    @arrow_udf("probability array<double>, prediction int")
    def class_scores(vectors: pa.Array) -> pa.Array:
        scores = score_func(to_matrix(vectors, width)).astype(np.float64)
        predictions = (
            scores >= scores.max(axis=1, keepdims=True) - tie_tolerance
        ).argmax(axis=1)
        fields = [
            to_list_array(softmax_rows(scores)),
            pa.array(predictions.astype(np.int32)),
        ]
        return pa.StructArray.from_arrays(fields, ["probability", "prediction"])

    return class_scores(vector)
