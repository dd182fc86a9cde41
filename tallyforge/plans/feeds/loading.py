"""Validate delivered CSV files and load them into typed tables, quarantining rejected lines."""

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, lit, when, xxhash64

from tallyforge.operators.csv_lines import OK, audit_files, infer_types, parse_feed
from tallyforge.operators.sizing import join_lookup
from tallyforge.sources.feeds import DIGITS, PATIENTS, RECEIPTS, TWEETS, Feed
from tallyforge.sources.scratch import materialise, new_scratch_path, write_table
from tallyforge.sources.stored import StoredTable
from tallyforge.sources.tables import load_table

_log = logging.getLogger(__name__)


class FeedTable:
    """A feed's typed table, its quarantine, and the ledger of loaded files.

    All three are partitions of one stored table, so a load parses each line once and updates them
    atomically.
    """

    def __init__(self, spark: SparkSession, feed: Feed, folder: str):
        self.feed = feed
        self._stored = StoredTable(spark, folder)

    def load(self, lines: DataFrame, delivery: str | None = None) -> "FeedTable":
        """Ingest this feed's files from ``lines``, skipping any that are already loaded.

        If a file was already loaded with different content, raise ``ValueError`` and ingest nothing.
        """
        lines = lines.filter(col("feed") == self.feed.name)
        fingerprint = bit_xor(xxhash64("line_no", "line_text")).alias("fingerprint")
        files = lines.groupBy("file_id").agg(fingerprint)
        if self._stored.exists:
            files = materialise(files, "files")
            loaded_files = self._known(files)
            lines = join_lookup(
                lines, loaded_files, ["file_id"], spread_by=["line_no"], how="anti"
            )
            files = files.join(loaded_files, "file_id", "anti")
        section = when(col("status") == OK, "accepted").otherwise("quarantine")
        parsed = parse_feed(lines, self.feed).withColumn("section", section)
        ledger = files.withColumn("section", lit("ledger"))
        sections = parsed.unionByName(ledger, allowMissingColumns=True)
        self._stored.append(
            delivery or uuid.uuid4().hex, sections, partition_by="section"
        )
        return self

    def _known(self, files: DataFrame) -> DataFrame:
        ledger = self._stored.read(["ledger"]).selectExpr(
            "file_id", "fingerprint AS loaded"
        )
        loaded_files = materialise(files.join(ledger, "file_id"), "known-files")
        min_changed_id = F.min(
            when(col("fingerprint") != col("loaded"), col("file_id"))
        )
        count, changed_id = loaded_files.agg(F.count("*"), min_changed_id).first()
        if changed_id is not None:
            raise ValueError(f"file {changed_id} was delivered with other content")
        if count:
            _log.warning(
                "skipped %d files, which %s already holds", count, self._stored.folder
            )
        return loaded_files.select("file_id")

    def accepted(self, delivery: str | None = None) -> DataFrame:
        """Return the typed rows of one or all deliveries, keyed by ``file_id`` and ``line_no``."""
        df = self._stored.read(["accepted"], delivery)
        return df.select("file_id", "line_no", *self.feed.columns)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their status and raw text."""
        return self._stored.read(["quarantine"]).select(
            "file_id", "line_no", "status", "line_text"
        )

    def outcomes(self) -> DataFrame:
        """Return every line's status, with the parsed values of accepted lines."""
        df = self._stored.read(["accepted", "quarantine"])
        return df.select("file_id", "line_no", "status", *self.feed.columns)


def parse_and_quarantine(
    lines: DataFrame, feed: Feed, quarantine_path: str
) -> DataFrame:
    """Return a feed's typed rows for one run; overwrite ``quarantine_path`` with rejected lines."""
    spark = lines.sparkSession
    feed_table = FeedTable(spark, feed, new_scratch_path(spark, feed.name)).load(lines)
    write_table(feed_table.quarantine(), quarantine_path)
    return feed_table.accepted()


def record_key() -> Column:
    """Build a unique key from a row's file id and line number, as ids in the files may repeat."""
    return concat_ws(":", "file_id", "line_no")


def load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> FeedTable:
    """Load a feed from the ``csv_lines`` table into a scratch directory."""
    lines = load_table(spark, data_dir, "csv_lines")
    return FeedTable(spark, feed, new_scratch_path(spark, feed.name)).load(lines)


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every delivered file before loading: check its header and count parseable lines."""
    return audit_files(load_table(spark, data_dir, "csv_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its records."""
    return infer_types(
        load_table(spark, data_dir, "csv_lines", spread_by=["file_id", "line_no"])
    )


def receipt_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered sales files and return each line's status and values."""
    return load_feed(spark, data_dir, RECEIPTS).outcomes()


def patient_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered patient files, labelled or not; return each line's status and values."""
    return load_feed(spark, data_dir, PATIENTS).outcomes()


def tweet_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered tweet files, preserving free text; return each line's status and values."""
    return load_feed(spark, data_dir, TWEETS).outcomes()


def digit_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered pixel files and return each line's status, label and pixel array."""
    return load_feed(spark, data_dir, DIGITS).outcomes()
