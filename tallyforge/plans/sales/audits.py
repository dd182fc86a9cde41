"""Data quality checks on till receipts before reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyforge.functions.aggregates import total
from tallyforge.functions.dates import parse_date
from tallyforge.operators.columns import require_columns
from tallyforge.plans.sales.lines import load_receipts, build_measure_exprs
from tallyforge.sources.scratch import new_scratch_path, write_table

_MISMATCH_TOLERANCE = 0.01


def quarantine_problems(receipts: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate receipts, then write and return one row per entry and failed check."""
    key_columns = ["entry_id", "invoice_id", "branch"]
    require_columns(
        receipts,
        [*key_columns, "date_text", "unit_price", "quantity", "gross_margin_pct"],
    )
    checks = {
        "bad_date": parse_date(col("date_text")).isNull(),
        "missing_price": isnull("unit_price"),
        "missing_quantity": isnull("quantity"),
        "missing_margin": isnull("gross_margin_pct"),
        "margin_range": ~col("gross_margin_pct").between(0, 100),
    }
    # Rows for the same entry are exact duplicates, so grouping yields one row per entry.
    entries = (
        receipts.withColumns(checks)
        .groupBy(*key_columns, *checks)
        .agg(count("*").alias("copies"))
        .withColumn("repeated", col("copies") > 1)
    )
    failed_checks = array(*(when(col(name), name) for name in [*checks, "repeated"]))
    violations = entries.select(
        "entry_id",
        explode(failed_checks).alias("problem"),
        "invoice_id",
        "branch",
        "copies",
    )
    return write_table(violations.filter(col("problem").isNotNull()), quarantine_path)


def _compare_measure(name: str, recomputed: Column) -> Column:
    stored = col(name)
    abs_diff = F.abs(stored - recomputed)
    return struct(
        lit(name).alias("measure"),
        count(abs_diff).alias("compared"),
        count_if(abs_diff > _MISMATCH_TOLERANCE).alias("mismatches"),
        total(when(abs_diff.isNotNull(), stored)).alias("stored_sum"),
        total(when(abs_diff.isNotNull(), recomputed)).alias("recomputed_sum"),
        F.max(abs_diff).alias("largest_gap"),
    )


def compare_stored_totals(receipts: DataFrame) -> DataFrame:
    """Reconcile the till's four stored totals against recomputed values for each branch."""
    measures = build_measure_exprs()
    recomputed = {
        "total": measures["customer_total"],
        "tax_5pct": measures["customer_total"] - measures["market_total"],
        "cogs": measures["cogs"],
        "gross_income": measures["profit"],
    }
    comparisons = array(
        *(_compare_measure(name, expr) for name, expr in recomputed.items())
    )
    by_branch = receipts.groupBy("branch").agg(comparisons.alias("comparisons"))
    return by_branch.select("branch", inline("comparisons"))


def sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed checks for entries that would produce an incorrect or empty report row."""
    return quarantine_problems(
        load_receipts(spark, data_dir), new_scratch_path(spark, "problems")
    )


def sales_stale_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the discrepancies in the till's stored totals, which the report discards as stale."""
    return compare_stored_totals(load_receipts(spark, data_dir))
