"""MLlib adapters for DataFrames where ``features`` is an array of doubles and ``label`` is 0 or 1."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from tallyforge.operators.sizing import clamp_partition_count

# Declaring the classes saves MLlib a pass, and keeps both even if a sample lacks one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
CONCURRENT_FITS = 8
_PARTS = 64
_LEAST_ROWS = 25_000
_MOST_ROWS = 1_000_000


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    if isinstance(df.schema["features"].dataType, ArrayType):
        return df.withColumn("features", array_to_vector("features"))
    return df


@contextmanager
def cached_examples(
    examples: DataFrame, key: str, fits: int = 1
) -> Iterator[DataFrame]:
    """Cache examples in MLlib format for the repeated passes of one or more concurrent fits.

    MLlib fits are reproducible only with identical partitioning and row order, so both depend only
    on the key and row count. Each partition adds statistics to merge on every pass, so concurrent
    fits use fewer partitions.
    """
    num_rows = examples.count()
    if not num_rows:
        raise ValueError("there are no labelled rows to learn from")
    min_partition_rows = _LEAST_ROWS * min(fits, CONCURRENT_FITS)
    num_partitions = clamp_partition_count(
        _PARTS, num_rows, min_partition_rows, _MOST_ROWS
    )
    partitioned_df = examples.select(key, "label", "features").repartition(
        num_partitions, key
    )
    prepared_df = _with_feature_vectors(
        partitioned_df.sortWithinPartitions(key)
    ).withMetadata("label", _BINARY_LABEL_METADATA)
    try:
        yield prepared_df.persist()
    finally:
        prepared_df.unpersist()


def score_table(df: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with a model's ``raw_prediction``, ``probability`` and ``prediction``."""
    return model.transform(_with_feature_vectors(df)).select(
        *(name for name in df.columns if name != "features"),
        vector_to_array("rawPrediction").alias("raw_prediction"),
        vector_to_array("probability").alias("probability"),
        col("prediction").cast("int").alias("prediction", metadata={}),
    )


def fit_in_parallel(
    spark: SparkSession,
    fit: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_FITS,
) -> list:
    """Apply ``fit`` to each item in a thread pool, so the Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        return [future.result() for future in futures]
