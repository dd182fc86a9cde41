"""Read deliveries as a stream and write results exactly once across restarts and retries."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyforge.functions.aggregates import sum_columns
from tallyforge.session import default_settings
from tallyforge.sources.deliveries import Delivery
from tallyforge.sources.stored import StoredTable
from tallyforge.sources.tables import SCHEMAS

# These jobs accept arbitrarily late data, so state has no watermark and must be kept off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_inbox(
    spark: SparkSession, inbox: str, table: str, **options: object
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox``, using the schema of ``table``.

    Move each delivery in atomically as a complete folder, so that no micro-batch sees partial data.
    ``options``, such as ``maxBytesPerTrigger``, are passed to the file source.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(inbox)


def first_copies(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming rows with the same key are identical.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to the same task. Deduplicating
    within each Arrow batch first limits the skew from heavily duplicated keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([key])


def for_each_delivery(
    rows: DataFrame, output_dir: str, handler: Callable[[Delivery], None]
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler`` as a delivery whose name is stable across restarts."""
    return rows.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).foreachBatch(
        lambda batch_df, batch_id: handler(Delivery(f"batch-{batch_id}", batch_df))
    )


def append_each_batch(
    rows: DataFrame,
    output_dir: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Transform each micro-batch and append the result to a stored table exactly once."""

    def process_batch(delivery: Delivery) -> None:
        target_table = StoredTable(rows.sparkSession, f"{output_dir}/{table}")
        target_table.append(delivery.name, transform(delivery.rows))

    return for_each_delivery(rows, output_dir, process_batch)


def get_totals_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the stored table that holds a job's totals."""
    return StoredTable(spark, f"{output_dir}/totals")


def merge_totals(
    table: StoredTable, deltas: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the table's totals plus ``deltas``, summing all non-key columns by ``key``."""
    if table.exists:
        deltas = deltas.unionByName(table.read().select(deltas.columns))
    return deltas.groupBy(*key).agg(
        *sum_columns(*(name for name in deltas.columns if name not in key))
    )


def maintain_totals(
    deltas: DataFrame, key: Sequence[str], output_dir: str
) -> DataStreamWriter:
    """Maintain the sums of a stream's non-key columns by ``key`` in the job's totals table."""

    def process_batch(delivery: Delivery) -> None:
        table = get_totals_table(deltas.sparkSession, output_dir)
        if table.has(delivery.name):
            # Already applied, but upstream stateful operators commit only if the batch is consumed.
            delivery.rows.write.format("noop").mode("overwrite").save()
        else:
            table.replace(delivery.name, merge_totals(table, delivery.rows, key))

    return for_each_delivery(deltas, output_dir, process_batch)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session overrides it.

    The first run fixes the number of state partitions, so set ``spark.sql.shuffle.partitions``
    for the expected data volume. Local sessions default to one partition per core.
    """
    context = spark.sparkContext
    defaults = dict(_STATE_STORE_SETTINGS)
    if context.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    # A query copies the session config on start, so the settings can be restored immediately.
    with default_settings(spark, defaults):
        return writer.start()


def catch_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
