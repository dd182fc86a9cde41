"""Incrementally update stored sales tables from deliveries of till receipts.

Each job skips deliveries already applied to its table, so it is safe to rerun if interrupted.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tallyforge.functions.dates import period, year_month
from tallyforge.operators.ordered import running_totals
from tallyforge.operators.versions import UpsertTable
from tallyforge.plans.sales.lines import (
    AMOUNT_COLUMNS,
    ENTRY_INPUT_COLUMNS,
    RUNNING_TOTALS,
    correct_cities,
    load_receipts,
    with_amounts,
)
from tallyforge.sources.deliveries import (
    Delivery,
    split_into_deliveries,
    assign_time_bucket,
)
from tallyforge.sources.scratch import new_scratch_path
from tallyforge.sources.stored import StoredTable

INVOICE_COLUMNS = (
    "invoice_id entry_id received_at branch city customer_type gender product_line unit_price "
    "quantity gross_margin_pct date_text sale_time payment rating"
).split()

_CUMULATIVE_COLUMNS = ("row_no", *RUNNING_TOTALS)


def open_invoice_table(
    spark: SparkSession, folder: str, taken_back: Sequence[str] = ()
) -> UpsertTable:
    """Open the table of each invoice's latest entry, by ``received_at`` then ``entry_id``."""
    version_cols = ["received_at", "entry_id"]
    return UpsertTable(
        StoredTable(spark, folder), ["invoice_id"], version_cols, taken_back
    )


def merge_invoices(
    spark: SparkSession, deliveries: Iterable[Delivery], folder: str
) -> DataFrame:
    """Upsert deliveries into the invoice table and return it, excluding null invoice IDs."""
    invoice_table = open_invoice_table(spark, folder)
    for name, receipts_df in deliveries:
        invoice_table.merge(
            Delivery(name, correct_cities(receipts_df).select(INVOICE_COLUMNS))
        )
    return invoice_table.read()


def refresh_totals(
    spark: SparkSession, deliveries: Iterable[Delivery], folder: str
) -> DataFrame:
    """Apply deliveries to the report's stored running totals and return the updated totals.

    The table is partitioned by sale month. Each delivery recomputes the partitions from its
    earliest sale onward. Of the earlier partitions, only the last is read, for its closing totals.
    """
    table = StoredTable(spark, folder)
    for delivery in deliveries:
        if not table.skips(delivery.name):
            table.replace(
                delivery.name,
                _recompute_running_totals(table, delivery.rows),
                partition_by="period",
            )
    masked_totals = (
        when(isnotnull(amount_col), col(name)).alias(name)
        for name, amount_col in RUNNING_TOTALS.items()
    )
    return table.read().select("row_no", "entry_id", "sale_date", *masked_totals)


def _recompute_running_totals(table: StoredTable, receipts_df: DataFrame) -> DataFrame:
    """Recompute running totals over new and stored sales from the first affected month onward."""
    sale_month = period(col("sale_date")).alias("period")
    sales_df = with_amounts(receipts_df).select(
        "entry_id", "sale_date", sale_month, *AMOUNT_COLUMNS
    )
    earliest_month = sales_df.agg(period(F.min("sale_date"))).first()[0]
    unchanged_partitions = [
        month for month in table.partitions if month < earliest_month
    ]
    if affected_partitions := table.partitions[len(unchanged_partitions) :]:
        sales_df = sales_df.unionByName(
            table.read(affected_partitions).select(sales_df.columns)
        )

    opening_totals = dict.fromkeys(_CUMULATIVE_COLUMNS, 0)
    if unchanged_partitions:
        opening_totals = (
            table.read(unchanged_partitions[-1:])
            .agg(F.max(struct(*_CUMULATIVE_COLUMNS)))
            .first()[0]
        )

    # Store totals even on rows with null amounts, so a month's last row has its closing totals.
    amount_exprs = {
        name: coalesce(amount_col, lit(0))
        for name, amount_col in RUNNING_TOTALS.items()
    }
    recomputed_df = running_totals(
        sales_df, ["sale_date", "entry_id"], amount_exprs, position="row_no"
    )
    return recomputed_df.withColumns(
        {name: col(name) + opening_totals[name] for name in _CUMULATIVE_COLUMNS}
    )


def sales_invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the receipts in monthly deliveries and return the latest version of each invoice."""
    receipts_df = load_receipts(spark, data_dir)
    deliveries = split_into_deliveries(
        receipts_df, year_month(col("received_at").cast("date"))
    )
    return merge_invoices(spark, deliveries, new_scratch_path(spark, "invoices"))


def sales_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the receipts as three deliveries and return the report's running totals."""
    receipts_df = load_receipts(spark, data_dir).select(ENTRY_INPUT_COLUMNS)
    deliveries = split_into_deliveries(
        receipts_df, assign_time_bucket(receipts_df, "received_at", spans=3)
    )
    return refresh_totals(spark, deliveries, new_scratch_path(spark, "running-totals"))
