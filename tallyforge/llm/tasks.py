"""Shared Spark helpers for input cleaning, batch chunking, model caching and materialisation."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallyforge.llm.arrays import Ragged
from tallyforge.session import default_settings
from tallyforge.sources.scratch import materialise

Built = TypeVar("Built")

CHUNK_BYTES = 1 << 20
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}


def sanitize_text(text: Column | str) -> Column:
    """Replace malformed UTF-8 and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``chunk_bytes`` each. A longer text is never split."""
    byte_offsets = Ragged.from_binary(texts).offsets[:-1]
    start_rows = np.flatnonzero(
        np.diff(byte_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_rows, [*start_rows[1:], len(texts)])


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to keep intermediate arrays small."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that builds the model once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def make_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Callable:
    """Create an Arrow UDF that applies ``func`` to chunks of a non-null string or binary column."""

    @arrow_udf(return_type)
    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_chunk_slices(texts):
                yield func(texts[rows])

    return by_chunk


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and have Spark clean up its shuffle files.

    Uses small Arrow batches during the write, since the default size suits short rows, not texts.
    """
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialise(df, label)
