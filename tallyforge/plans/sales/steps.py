"""Standalone queries for each sales report step, for tracing a value back to its inputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.functions.dates import calendar_year, iso_week, month_name
from tallyforge.operators.columns import (
    constant_column,
    drop_columns,
    round_numeric,
    select_columns,
)
from tallyforge.operators.ordered import add_row_numbers, running_totals
from tallyforge.plans.sales.lines import (
    STORED_TOTALS,
    TAX_PCT,
    correct_cities,
    load_receipts,
    build_measure_exprs,
    with_sale_date,
)
from tallyforge.plans.sales.report import REQUIRED_COLUMNS

_REPORT_ORDER = ["sale_date", "entry_id"]


def _compute_measure(
    spark: SparkSession, data_dir: str, name: str, *input_cols: str
) -> DataFrame:
    return load_receipts(spark, data_dir).select(
        "entry_id", *input_cols, build_measure_exprs()[name].alias(name)
    )


def _extract_date_part(
    spark: SparkSession,
    data_dir: str,
    name: str,
    extract_fn: Callable[[Column], Column],
) -> DataFrame:
    return sale_dates(spark, data_dir).withColumn(name, extract_fn(col("sale_date")))


def _compute_running_total(
    spark: SparkSession, data_dir: str, name: str, amount_expr: Column
) -> DataFrame:
    sales_df = with_sale_date(load_receipts(spark, data_dir)).select(
        *_REPORT_ORDER, amount_expr.alias("amount")
    )
    return running_totals(
        sales_df, _REPORT_ORDER, {name: col("amount")}, position="row_no"
    )


def receipts_without_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts without the four stale totals stored by the till."""
    return drop_columns(load_receipts(spark, data_dir), STORED_TOTALS)


def report_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required by the report, in source file order."""
    return select_columns(
        load_receipts(spark, data_dir), ["entry_id", *REQUIRED_COLUMNS]
    )


def tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax rate for each entry."""
    return constant_column(
        load_receipts(spark, data_dir).select("entry_id"), "tax_pct", TAX_PCT
    )


def corrected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's city with its spelling corrected."""
    return correct_cities(load_receipts(spark, data_dir)).select("entry_id", "city")


def prices_incl_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's unit price including tax."""
    return _compute_measure(spark, data_dir, "price_incl_tax", "unit_price")


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total paid by the customer for each entry."""
    return _compute_measure(spark, data_dir, "customer_total", "unit_price", "quantity")


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's pre-tax revenue."""
    return _compute_measure(spark, data_dir, "market_total", "unit_price", "quantity")


def unit_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's profit per unit."""
    return _compute_measure(
        spark, data_dir, "unit_profit", "unit_price", "gross_margin_pct"
    )


def costs_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's cost of goods sold."""
    return _compute_measure(
        spark, data_dir, "cogs", "unit_price", "quantity", "gross_margin_pct"
    )


def profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's profit."""
    return _compute_measure(
        spark, data_dir, "profit", "unit_price", "quantity", "gross_margin_pct"
    )


def tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's customer total with the tax rate applied a second time."""
    return _compute_measure(spark, data_dir, "tax_total", "unit_price", "quantity")


def rounded_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven measures for each entry, rounded to two decimal places."""
    measure_exprs = (expr.alias(name) for name, expr in build_measure_exprs().items())
    return round_numeric(
        load_receipts(spark, data_dir).select("entry_id", *measure_exprs)
    )


def sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's raw date string and parsed sale date."""
    return with_sale_date(
        load_receipts(spark, data_dir).select("entry_id", "date_text")
    )


def sale_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ISO week from each entry's sale date."""
    return _extract_date_part(spark, data_dir, "week", iso_week)


def sale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month name from each entry's sale date."""
    return _extract_date_part(spark, data_dir, "month", month_name)


def sale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year from each entry's sale date."""
    return _extract_date_part(spark, data_dir, "year", calendar_year)


def sales_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the entries by sale date, nulls last, and add row numbers."""
    return add_row_numbers(sale_dates(spark, data_dir), _REPORT_ORDER, "row_no")


def running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of pre-tax revenue, in report order."""
    return _compute_running_total(
        spark, data_dir, "cum_sales", build_measure_exprs()["market_total"]
    )


def running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of units sold, in report order."""
    return _compute_running_total(spark, data_dir, "cum_quantity", col("quantity"))


def running_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of unrounded profit, in report order."""
    return _compute_running_total(
        spark, data_dir, "cum_profit", build_measure_exprs()["profit"]
    )
