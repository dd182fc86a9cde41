"""Replay archived tables through a streaming job, one delivery at a time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyforge.sources.deliveries import stage_folders, assign_time_bucket
from tallyforge.sources.files import make_folder, commit_path
from tallyforge.sources.scratch import new_scratch_path
from tallyforge.streaming.sinks import catch_up, read_inbox

NUM_DELIVERIES = 3


class Backfill:
    """Stages archived rows, unmodified, as deliveries to replay through ``stream``."""

    def __init__(self, archive_df: DataFrame, table: str, delivery: Column):
        self._spark = archive_df.sparkSession
        self._inbox = new_scratch_path(self._spark, "inbox")
        self._waiting = list(stage_folders(archive_df, delivery).items())
        make_folder(self._spark, self._inbox)
        self.stream = read_inbox(self._spark, self._inbox, table)

    @classmethod
    def by_time(cls, archive_df: DataFrame, table: str, time_column: str) -> "Backfill":
        """Split the archive into deliveries of consecutive time ranges, oldest first."""
        return cls(
            archive_df,
            table,
            assign_time_bucket(archive_df, time_column, NUM_DELIVERIES),
        )

    @classmethod
    def by_key(cls, archive_df: DataFrame, table: str, key: str) -> "Backfill":
        """Hash-partition a table without timestamps, so rows with the same key arrive together."""
        return cls(
            archive_df, table, pmod(xxhash64(key, lit(table)), lit(NUM_DELIVERIES))
        )

    def deliver_next(self) -> bool:
        """Move the next delivery into the inbox. Return False if none remain."""
        if not self._waiting:
            return False
        name, folder = self._waiting.pop(0)
        commit_path(self._spark, folder, f"{self._inbox}/{name}")
        return True


def run_backfill(
    spark: SparkSession, writer: DataStreamWriter, *inputs: Backfill
) -> None:
    """Process one delivery per input at a time until all inputs are exhausted."""
    while sum(source.deliver_next() for source in inputs):
        catch_up(spark, writer)
