"""Incrementally update sales measures and totals from streams of till entries and CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyforge.functions.dates import calendar_columns, period
from tallyforge.operators.columns import round_numeric
from tallyforge.operators.versions import (
    CHANGE_COLUMN,
    MONTH_COLUMN,
    append_new_records,
)
from tallyforge.plans.feeds.loading import FeedTable
from tallyforge.plans.sales.lines import (
    AMOUNT_COLUMNS,
    ENTRY_INPUT_COLUMNS,
    RUNNING_TOTALS,
    correct_cities,
    load_receipts,
    build_measure_exprs,
    with_amounts,
    with_sale_date,
)
from tallyforge.plans.sales.summaries import with_closing_totals
from tallyforge.plans.sales.upkeep import open_invoice_table
from tallyforge.sources.deliveries import Delivery
from tallyforge.sources.feeds import RECEIPTS
from tallyforge.sources.scratch import new_scratch_path
from tallyforge.sources.stored import StoredTable
from tallyforge.sources.tables import load_table
from tallyforge.streaming.backfill import Backfill, run_backfill
from tallyforge.streaming.sinks import merge_totals, for_each_delivery, get_totals_table

# Store amounts as decimals so that retractions cancel exactly, which doubles would not.
# Sum extreme values separately as doubles, so that a decimal overflow cannot block the stream.
_DECIMAL_TYPE = "decimal(38,12)"
_OVERFLOW_THRESHOLD = 1e13
_AMOUNT_COLUMNS = ("market_total", "profit")


def append_measures(entries: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append deduplicated entries to ``measures``, with rounded measures and calendar columns.

    Duplicates are dropped no matter how late they arrive. Deduplicating against the target table
    avoids unbounded streaming state.
    """
    spark = entries.sparkSession

    def process_batch(delivery: Delivery) -> None:
        table = StoredTable(spark, f"{output_dir}/measures")
        append_new_records(table, delivery, "entry_id", "received_at")

    derived = calendar_columns(col("sale_date")) | build_measure_exprs()
    lines = with_sale_date(correct_cities(entries)).withColumns(derived)
    rounded = round_numeric(
        lines.select("entry_id", "city", "sale_date", *derived, "received_at")
    )
    return for_each_delivery(rounded, output_dir, process_batch)


def read_measures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the entries written by ``append_measures``."""
    return (
        StoredTable(spark, f"{output_dir}/measures")
        .read()
        .drop("received_at", MONTH_COLUMN)
    )


def keep_daily_totals(entries: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain daily and running totals over the latest entry for each invoice.

    Each micro-batch is upserted into an invoice table, whose signed changes update the totals. A
    correction therefore retracts the previous amounts from their original sale date.
    """
    spark = entries.sparkSession

    def process_batch(delivery: Delivery) -> None:
        invoices = open_invoice_table(
            spark, f"{output_dir}/invoices", ["sale_date", *AMOUNT_COLUMNS]
        )
        invoices.merge(delivery)
        sign = col(CHANGE_COLUMN)
        deltas = invoices.changes_of(delivery.name).select(
            "sale_date",
            sign.alias("invoices"),
            (sign * col("quantity")).alias("quantity"),
            *(
                part
                for name in _AMOUNT_COLUMNS
                for part in _split_by_magnitude(sign * col(name), name)
            ),
        )
        table = get_totals_table(spark, output_dir)
        daily_totals = merge_totals(table, deltas, ["sale_date"]).filter(
            col("invoices") > 0
        )
        total_exprs = {
            name: col(f"exact_{name}") + col(f"outsized_{name}")
            for name in _AMOUNT_COLUMNS
        }
        table.replace(
            delivery.name, with_closing_totals(daily_totals.withColumns(total_exprs))
        )

    sales = with_amounts(entries.filter(isnotnull("invoice_id")))
    projected = sales.select(
        "invoice_id", "received_at", "entry_id", "sale_date", *AMOUNT_COLUMNS
    )
    return for_each_delivery(projected, output_dir, process_batch)


def _split_by_magnitude(amount: Column, name: str) -> list[Column]:
    may_overflow = F.abs(amount) >= _OVERFLOW_THRESHOLD
    return [
        when(~may_overflow, amount).cast(_DECIMAL_TYPE).alias(f"exact_{name}"),
        when(may_overflow, amount).alias(f"outsized_{name}"),
    ]


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily and running totals maintained by ``keep_daily_totals``."""
    daily_totals = get_totals_table(spark, output_dir).read()
    return daily_totals.select(
        "sale_date", "invoices", *AMOUNT_COLUMNS, *RUNNING_TOTALS
    )


def keep_city_totals(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Load each sales CSV file into ``receipts`` once and maintain totals by month and city.

    All records from a file must arrive in the same micro-batch.
    """
    spark = lines.sparkSession

    def process_batch(delivery: Delivery) -> None:
        receipts = FeedTable(spark, RECEIPTS, f"{output_dir}/receipts")
        accepted = receipts.load(delivery.rows, delivery.name).accepted(delivery.name)
        deltas = with_amounts(correct_cities(accepted)).select(
            period(col("sale_date")).alias("period"),
            "city",
            lit(1).alias("lines"),
            *AMOUNT_COLUMNS,
        )
        table = get_totals_table(spark, output_dir)
        table.replace(delivery.name, merge_totals(table, deltas, ["period", "city"]))

    return for_each_delivery(
        lines.filter(col("feed") == RECEIPTS.name), output_dir, process_batch
    )


def _build_receipts_backfill(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Backfill:
    """Build a backfill of archived entries with the amount input columns and ``extra_columns``."""
    entries = load_receipts(spark, data_dir).select(
        *ENTRY_INPUT_COLUMNS, *extra_columns
    )
    return Backfill.by_time(entries, "till_receipts", "received_at")


def stream_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the till stream and return the measures for each deduplicated entry."""
    entries = _build_receipts_backfill(spark, data_dir, "city")
    output_dir = new_scratch_path(spark, "sales-measures")
    run_backfill(spark, append_measures(entries.stream, output_dir), entries)
    return read_measures(spark, output_dir)


def stream_sales_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the till stream and return daily and running totals after invoice corrections."""
    entries = _build_receipts_backfill(spark, data_dir, "invoice_id")
    output_dir = new_scratch_path(spark, "daily-totals")
    run_backfill(spark, keep_daily_totals(entries.stream, output_dir), entries)
    return read_daily_totals(spark, output_dir)


def stream_receipt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sales CSV stream and return monthly totals by city."""
    archive_df = load_table(spark, data_dir, "csv_lines").filter(
        col("feed") == RECEIPTS.name
    )
    lines = Backfill.by_key(archive_df, "csv_lines", "file_id")
    output_dir = new_scratch_path(spark, "city-totals")
    run_backfill(spark, keep_city_totals(lines.stream, output_dir), lines)
    return get_totals_table(spark, output_dir).read()
