"""Exact and approximate sales report aggregates. Duplicates and corrections are all counted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    get,
    grouping_id,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    xxhash64,
)

from tallyforge.functions.aggregates import sum_columns
from tallyforge.functions.dates import calendar_columns, period, year_month
from tallyforge.functions.money import price_incl_tax
from tallyforge.operators.ordered import running_totals
from tallyforge.operators.sizing import sketch_merge_salt
from tallyforge.plans.sales.lines import (
    AMOUNT_COLUMNS,
    RUNNING_TOTALS,
    TAX_PCT,
    correct_cities,
    load_receipts,
    build_measure_exprs,
    with_amounts,
    with_sale_date,
)

PERCENTILES = [25, 50, 75, 95, 99]

# Percentiles are exact up to this many values; beyond that, the rank error is about 1 in 5,000.
_QUANTILE_SKETCH_SIZE = 16_384

# Distinct counts are exact up to 2**14; beyond that, the standard error is 0.8%.
_THETA_LG_NOM_ENTRIES = 14


def with_closing_totals(daily_df: DataFrame) -> DataFrame:
    """Add running totals to a DataFrame with one row per ``sale_date``, ordering nulls last.

    An unpartitioned window is safe: the row count depends on the number of dates, not sales.
    """
    running_window = Window.orderBy(asc_nulls_last("sale_date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.withColumns(
        {
            name: F.sum(amount_col).over(running_window)
            for name, amount_col in RUNNING_TOTALS.items()
        }
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its calendar columns, null if parsing fails."""
    receipts_df = load_receipts(spark, data_dir).filter(col("date_text").isNotNull())
    return (
        with_sale_date(receipts_df.groupBy("date_text").agg(count("*").alias("lines")))
        .withColumns(calendar_columns(col("sale_date")))
        .select("date_text", "sale_date", "week", "month", "year", "lines")
    )


def sales_branch_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row numbers and running totals per branch. Scales to branches of any size."""
    sales_df = with_amounts(load_receipts(spark, data_dir))
    amount_exprs = {
        name: col(amount_col) for name, amount_col in RUNNING_TOTALS.items()
    }
    return (
        sales_df.select("entry_id", "branch", "sale_date", *AMOUNT_COLUMNS)
        .transform(
            running_totals,
            ["sale_date", "entry_id"],
            amount_exprs,
            ["branch"],
            "row_no",
        )
        .select("entry_id", "row_no", "branch", "sale_date", *RUNNING_TOTALS)
    )


def sales_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity, sales and profit by day, with end-of-day running totals."""
    sales_df = with_amounts(load_receipts(spark, data_dir))
    daily_df = sales_df.groupBy("sale_date").agg(
        count("*").alias("lines"), *sum_columns(*AMOUNT_COLUMNS)
    )
    return with_closing_totals(daily_df)


def sales_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales measures by city, calendar year and ISO week, excluding null dates."""
    sales_df = with_amounts(correct_cities(load_receipts(spark, data_dir))).withColumns(
        {
            "customer_total": price_incl_tax(col("market_total"), lit(TAX_PCT)),
            "cogs": col("market_total") - col("profit"),
            **calendar_columns(col("sale_date")),
        }
    )
    sum_exprs = sum_columns(
        "quantity", "customer_total", "market_total", "cogs", "profit"
    )
    # Counting dates and filtering on the count keeps Catalyst from parsing each date twice.
    weekly_df = sales_df.groupBy("city", "year", "week").agg(
        count("sale_date").alias("lines"), *sum_exprs
    )
    return weekly_df.filter(col("lines") > 0)


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales totals over month, city, product line and customer type.

    ``rolled_up`` is the grouping ID bitmask, where 8, 4, 2 and 1 mark the respective dimensions as
    rolled up. Sales are pre-aggregated to the finest grain, so the cube's 16x expansion applies to
    aggregated rows rather than raw sales.
    """
    dimensions = ["period", "city", "product_line", "customer_type"]
    preaggregated_df = (
        with_amounts(correct_cities(load_receipts(spark, data_dir)))
        .withColumn("period", year_month(col("sale_date")))
        .groupBy(dimensions)
        .agg(
            count("*").alias("lines"),
            count("rating").alias("ratings"),
            *sum_columns("rating", *AMOUNT_COLUMNS),
        )
    )
    cube_df = preaggregated_df.cube(dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("lines", *AMOUNT_COLUMNS),
        try_divide(F.sum("rating"), F.sum("ratings")).alias("mean_rating"),
    )
    return cube_df.select(
        "rolled_up", *dimensions, "lines", *AMOUNT_COLUMNS, "mean_rating"
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ``customer_total`` per product line from merged KLL sketches."""
    customer_total = build_measure_exprs()["customer_total"].alias("paid")
    quantile_ranks = lit([percentile / 100 for percentile in PERCENTILES])
    sketch = kll_sketch_agg_double("paid", _QUANTILE_SKETCH_SIZE)
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return (
        load_receipts(spark, data_dir)
        .select("product_line", sketch_merge_salt(), customer_total)
        .filter(isnotnull("paid"))
        .groupBy("product_line", "lane")
        .agg(count("*").alias("lines"), sketch.alias("sketch"))
        .groupBy("product_line")
        .agg(
            *sum_columns("lines"),
            kll_sketch_get_quantile_double(merged_sketch, quantile_ranks).alias(
                "amounts"
            ),
        )
        .select("*", posexplode("amounts").alias("place", "customer_total"))
        .withColumn("percentile", get(lit(PERCENTILES), "place"))
        .select("product_line", "percentile", "lines", "customer_total")
    )


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices per city and month, with city totals under period ``all``.

    A theta sketch depends only on the set of invoices, so duplicates and row order do not affect
    the estimate. Each city's total comes from the union of its monthly sketches.
    """
    invoiced_df = load_receipts(spark, data_dir).filter(col("invoice_id").isNotNull())
    monthly_sketches_df = (
        with_sale_date(correct_cities(invoiced_df))
        .select(
            "city",
            period(col("sale_date")).alias("period"),
            sketch_merge_salt(),
            "invoice_id",
        )
        .groupBy("city", "period", "lane")
        .agg(
            count("*").alias("lines"),
            # Hash the IDs first because the sketch ignores empty strings.
            theta_sketch_agg(xxhash64("invoice_id"), _THETA_LG_NOM_ENTRIES).alias(
                "sketch"
            ),
        )
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES))
    return (
        monthly_sketches_df.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("city", "period")
        .agg(*sum_columns("lines"), estimate.alias("invoices"))
    )
