"""The 25-column sales report: monetary measures, running totals and calendar columns."""

import datetime
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyforge.functions.aggregates import sum_columns
from tallyforge.functions.dates import calendar_columns, parse_date, period
from tallyforge.functions.money import two_place_text
from tallyforge.operators.columns import (
    constant_column,
    drop_columns,
    require_columns,
    round_numeric,
    select_columns,
)
from tallyforge.operators.ordered import running_totals
from tallyforge.plans.feeds.loading import parse_and_quarantine
from tallyforge.plans.sales.lines import (
    AMOUNT_COLUMNS,
    RUNNING_TOTALS,
    STORED_TOTALS,
    TAX_PCT,
    correct_cities,
    load_receipts,
    build_measure_exprs,
    with_sale_date,
)
from tallyforge.sources.csv_files import read_written_csv, write_csv, write_monthly_csv
from tallyforge.sources.feeds import RECEIPTS
from tallyforge.sources.files import list_names
from tallyforge.sources.scratch import new_scratch_path, write_table
from tallyforge.sources.tables import load_table

# Report columns in output order: (column name, data type, CSV header).
REPORT_LAYOUT = (
    ("city", "string", "City"),
    ("customer_type", "string", "Customer type"),
    ("gender", "string", "Gender"),
    ("product_line", "string", "Product line"),
    ("unit_price", "double", "Unit price"),
    ("tax_pct", "int", "Tax percentage"),
    ("price_incl_tax", "double", "Price incl. Tax"),
    ("gross_margin_pct", "double", "gross margin percentage"),
    ("unit_profit", "double", "Unit profit"),
    ("quantity", "bigint", "Quantity"),
    ("cum_quantity", "bigint", "Cum. Quantity"),
    ("customer_total", "double", "Customer total"),
    ("market_total", "double", "Market total"),
    ("cum_sales", "double", "Cum. sales"),
    ("tax_total", "double", "Tax total"),
    ("cogs", "double", "COGS"),
    ("profit", "double", "Profit"),
    ("cum_profit", "double", "Cum. profit"),
    ("date_text", "string", "Date"),
    ("week", "int", "Week"),
    ("month", "string", "Month"),
    ("year", "int", "Year"),
    ("sale_time", "string", "Time"),
    ("payment", "string", "Payment"),
    ("rating", "double", "Rating"),
)
REPORT_COLUMNS = [name for name, _, _ in REPORT_LAYOUT]
REQUIRED_COLUMNS = [
    name for name in RECEIPTS.columns if name not in ("invoice_id", "branch")
]


class PublishedReport(NamedTuple):
    """The name of the CSV output within the output directory, and the report DataFrame."""

    name: str
    rows: DataFrame


def build_report(
    receipts: DataFrame,
    key: Sequence[str] = ("entry_id",),
    tax_pct: float = TAX_PCT,
    sort_by: str = "sale_date",
    opening: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return each receipt's ``row_no``, ``key`` and report columns, ordered by ``sort_by`` and key.

    Receipts without a valid date sort last. The receipts are shuffled once, before the measure
    columns widen the rows. Rounding is applied last, so running totals sum unrounded amounts.
    ``opening`` holds the offsets for ``row_no`` and the running totals, carried from earlier rows.
    """
    require_columns(receipts, [*key, *REQUIRED_COLUMNS])
    line_measures = build_measure_exprs(tax_pct)
    amounts = {"quantity": col("quantity"), **line_measures}
    running_total_inputs = {
        name: amounts[amount] for name, amount in RUNNING_TOTALS.items()
    }
    return (
        receipts.transform(drop_columns, STORED_TOTALS)
        .transform(with_sale_date)
        .transform(
            running_totals, [sort_by, *key], running_total_inputs, position="row_no"
        )
        .withColumns(
            {name: col(name) + offset for name, offset in (opening or {}).items()}
        )
        .transform(constant_column, "tax_pct", tax_pct)
        .withColumns(line_measures | calendar_columns(col("sale_date")))
        .transform(correct_cities)
        .transform(select_columns, ["row_no", *key, *REPORT_COLUMNS])
        .transform(round_numeric)
    )


def display_columns() -> list[Column]:
    """Return the report columns aliased to their CSV headers, with doubles as two-decimal text."""
    return [
        (two_place_text(col(name)) if dtype == "double" else col(name)).alias(header)
        for name, dtype, header in REPORT_LAYOUT
    ]


def read_report(
    spark: SparkSession,
    path: str,
    by_month: bool = False,
    tax_type: str = "int",
    ids: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Read a published report, mapping its CSV headers back to column names.

    Set ``tax_type`` to ``double`` for a fractional tax rate. For a report partitioned by month,
    set ``by_month`` and pass the ``ids`` it was published with.
    """
    layout = [
        (name, tax_type if name == "tax_pct" else dtype, header)
        for name, dtype, header in REPORT_LAYOUT
    ]
    if by_month:
        id_fields = ((name, "bigint", name) for name in ids)
        layout = [*id_fields, *layout, ("period", "string", "period")]
    schema = ", ".join(f"`{header}` {dtype}" for _, dtype, header in layout)
    return read_written_csv(spark, path, schema).toDF(*(name for name, _, _ in layout))


def publish_report(
    receipts: DataFrame,
    output_dir: str,
    run_date: datetime.date | None = None,
    key: Sequence[str] = ("entry_id",),
    tax_pct: float = TAX_PCT,
) -> PublishedReport:
    """Write the report as ``output_<Month>.csv``, named after the run date (default today).

    The output is a directory of CSV files whose names sort in report order. A rerun overwrites it.
    """
    report = build_report(receipts, key, tax_pct)
    name = write_monthly_csv(report.select(display_columns()), output_dir, run_date)
    return PublishedReport(name, report)


def publish_report_from_lines(
    lines: DataFrame,
    output_dir: str,
    run_date: datetime.date | None = None,
    tax_pct: float = TAX_PCT,
) -> PublishedReport:
    """Parse raw CSV lines and publish the report; rejected lines go to ``quarantine``."""
    receipts = parse_and_quarantine(lines, RECEIPTS, f"{output_dir}/quarantine")
    return publish_report(
        receipts, output_dir, run_date, ("file_id", "line_no"), tax_pct
    )


def publish_months(
    report: DataFrame,
    output_dir: str,
    periods: Sequence[str] | None = None,
    ids: Sequence[str] = ("row_no",),
) -> None:
    """Write a report as CSV partitioned by sale month, preserving other data in ``output_dir``.

    ``periods`` selects the partitions to overwrite (``yyyy-MM`` or ``undated``), by default all.
    An existing partition that no longer has any sales is overwritten with a header-only file.
    Each row begins with the integer columns ``ids``.
    """
    sale_month = period(parse_date(col("date_text"))).alias("period")
    rows = report.select(*ids, *display_columns(), sale_month)
    names = list_names(report.sparkSession, output_dir)
    existing_periods = {
        name.removeprefix("period=") for name in names if name.startswith("period=")
    }
    if periods is not None:
        rows, existing_periods = rows.filter(
            col("period").isin(list(periods))
        ), existing_periods & set(periods)
    write_csv(
        rows.sortWithinPartitions("period", "row_no"), output_dir, partition_by="period"
    )
    if existing_periods:
        for empty_period in existing_periods - {
            month for (month,) in rows.select("period").distinct().collect()
        }:
            write_csv(
                rows.drop("period").limit(0), f"{output_dir}/period={empty_period}"
            )


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report for all till receipts and return its rows."""
    output_dir = new_scratch_path(spark, "sales-report")
    return publish_report(load_receipts(spark, data_dir), output_dir).rows


def sales_report_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report for all incoming sales files and return its rows."""
    lines = load_table(spark, data_dir, "csv_lines")
    return publish_report_from_lines(
        lines, new_scratch_path(spark, "sales-report")
    ).rows


def sales_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish this month's report and read it back from the CSV output."""
    output_dir = new_scratch_path(spark, "sales-report")
    name = publish_report(load_receipts(spark, data_dir), output_dir).name
    return read_report(spark, f"{output_dir}/{name}")


def sales_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report partitioned by month and return each partition's row range and totals."""
    output_dir = new_scratch_path(spark, "sales-months")
    publish_months(build_report(load_receipts(spark, data_dir)), output_dir)
    return (
        read_report(spark, output_dir, by_month=True)
        .groupBy("period")
        .agg(
            count("*").alias("lines"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            *sum_columns(*AMOUNT_COLUMNS),
        )
    )
