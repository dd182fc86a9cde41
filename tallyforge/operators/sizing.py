"""Size-based decisions on partitioning, collecting, broadcasting and salting."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyforge.sources.scratch import materialise

BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 16
_SALTS_PER_TASK = 4
_INPUT_SPLITS_PER_SALT = 1000


def clamp_partition_count(
    target_count: int, rows: int, least_rows: int, most_rows: int
) -> int:
    """Clamp ``target_count`` so partitions hold between ``least_rows`` and ``most_rows`` rows."""
    return max(1, min(target_count, rows // least_rows), math.ceil(rows / most_rows))


def choose_partition_count(
    spark: SparkSession, rows: int, least_rows: int, most_rows: int
) -> int:
    """Choose one partition per core, subject to the given partition size limits.

    Use only where the result does not depend on the partition count.
    """
    return clamp_partition_count(
        spark.sparkContext.defaultParallelism, rows, least_rows, most_rows
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    size = lit(_BYTES_PER_VALUE * len(table.columns)).cast("bigint")
    for name, dtype in table.dtypes:
        if dtype == "string":
            size += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            size += coalesce(array_size(name), lit(0)) * _BYTES_PER_VALUE
    return size


def collect_if_small(
    table: DataFrame, max_rows: int, max_row_bytes: int = 512
) -> pa.Table | None:
    """Collect the table, or return ``None`` if it exceeds the row count or row size limit.

    The limits also bound how much data the check fetches to the driver.
    """
    fits_limit = _estimate_row_bytes(table) <= max_row_bytes
    masked = (when(fits_limit, col(name)).alias(name) for name in table.columns)
    rows = (
        table.select(*masked, when(fits_limit, True).alias("_fits"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if rows.num_rows > max_rows or rows["_fits"].null_count:
        return None
    return rows.drop_columns("_fits")


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Runs a job to estimate its size."""
    return (
        table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
    ) <= BROADCAST_BYTES


def sketch_merge_salt() -> Column:
    """Return a grouping salt that distributes the merging of one group's sketches across tasks.

    Without it, one task would merge a sketch from every input split.
    """
    return (spark_partition_id() / _INPUT_SPLITS_PER_SALT).cast("int").alias("lane")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup table with one row per join key.

    ``lookup`` is measured, and broadcast if it is small. Otherwise each skewed key is salted in
    proportion to its row count: its lookup row is replicated per salt, and its rows in the large
    table are assigned a salt by hashing ``spread_by``. ``how`` is ``inner``, ``left`` or ``anti``.
    """
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    key_hash = xxhash64(*on)
    skewed_keys = broadcast(_find_skewed_keys(rows.select(key_hash.alias("_key"))))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = table.withColumn("_key", key_hash).join(
            skewed_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    salted_rows = add_salt(rows, pmod(F.hash(*spread_by), num_salts))
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def _find_skewed_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that need multiple ``_salts``: at most a few per shuffle partition."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialise(keys.groupBy("_key").count(), "key-counts")
    row_count = key_counts.agg(F.sum("count")).first()[0] or 1
    rows_per_salt = math.ceil(row_count / (num_partitions * _SALTS_PER_TASK))
    num_salts = ceil(col("count") / rows_per_salt).cast("int").alias("_salts")
    return key_counts.filter(col("count") > rows_per_salt).select("_key", num_salts)
