"""Split an archived table into deliveries (input batches) to backfill incremental jobs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lpad,
    percentile_approx,
    unix_micros,
    xxhash64,
)

from tallyforge.sources.files import list_names, qualify_path
from tallyforge.sources.scratch import new_scratch_path

_FINGERPRINT_SEPARATOR = " with content "


class Delivery(NamedTuple):
    """A batch of input rows. The name is used to detect duplicate deliveries."""

    name: str
    rows: DataFrame


def read_delivery(spark: SparkSession, path: str) -> Delivery:
    """Read a Parquet delivery, named by its fully qualified path and content fingerprint."""
    return with_fingerprint(
        Delivery(qualify_path(spark, path), spark.read.parquet(path))
    )


def with_fingerprint(delivery: Delivery) -> Delivery:
    """Add a content fingerprint, independent of row order and partitioning, to the name."""
    name, df = delivery
    if name != get_delivery_source(name):
        return delivery
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    row_count, checksum = df.agg(count("*"), F.sum(row_hash)).first()
    return Delivery(f"{name}{_FINGERPRINT_SEPARATOR}{row_count}:{checksum}", df)


def get_delivery_source(name: str) -> str:
    """Return a delivery's source by stripping any fingerprint from its name."""
    return name.rsplit(_FINGERPRINT_SEPARATOR, 1)[0]


def stage_folders(archive: DataFrame, key: Column) -> dict[str, str]:
    """Write the archive partitioned by ``key`` in one pass; return partition paths in name order.

    An empty archive produces one empty partition, so that jobs still create their tables.
    """
    spark = archive.sparkSession
    staging = new_scratch_path(spark, "deliveries")
    archive.withColumn("delivery", key).write.parquet(staging, partitionBy="delivery")
    if not list_names(spark, staging):
        archive.write.parquet(f"{staging}/delivery=none")
    return {
        folder.split("=")[1]: f"{staging}/{folder}"
        for folder in list_names(spark, staging)
    }


def split_into_deliveries(
    archive: DataFrame, key: Column, staged: bool = True
) -> list[Delivery]:
    """Return one delivery per distinct value of ``key``, sorted by name.

    With ``staged=False``, no data is copied and each delivery scans the archive, which is suitable
    for a small number of deliveries.
    """
    if not staged:
        name_col = coalesce(key.cast("string"), lit("none"))
        names = sorted(
            name for (name,) in archive.select(name_col).distinct().collect()
        )
        return [
            Delivery(name, archive.filter(name_col == name))
            for name in names or ["none"]
        ]
    reader = archive.sparkSession.read.schema(archive.schema)
    partition_paths = stage_folders(archive, key)
    return [
        Delivery(name, reader.parquet(path)) for name, path in partition_paths.items()
    ]


def assign_time_bucket(archive: DataFrame, time_column: str, spans: int) -> Column:
    """Assign each row to one of ``spans`` time buckets with roughly equal row counts."""
    epoch_micros = unix_micros(col(time_column).cast("timestamp"))
    quantiles = [i / spans for i in range(1, spans + 1)]
    upper_bounds = (
        archive.agg(percentile_approx(epoch_micros, quantiles, 100)).first()[0] or []
    )
    bucket = sum(((epoch_micros > bound).cast("int") for bound in upper_bounds), lit(1))
    return lpad(bucket.cast("string"), len(str(spans)), "0")
