"""Row-level receipt transformations shared by all sales jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.functions import money
from tallyforge.functions.dates import parse_date
from tallyforge.operators.columns import replace_values
from tallyforge.sources.tables import load_table

TAX_PCT = 5

# One city is misspelt in the source data.
CITY_CORRECTIONS = {"Naypyitaw": "Naypyidaw"}

# Totals computed by the till. They are based on an outdated price list, so reports recompute them.
STORED_TOTALS = ("tax_5pct", "total", "cogs", "gross_income")

# Maps each running total to the column it sums.
RUNNING_TOTALS = {
    "cum_quantity": "quantity",
    "cum_sales": "market_total",
    "cum_profit": "profit",
}
AMOUNT_COLUMNS = tuple(RUNNING_TOTALS.values())

# The columns an incremental job needs to order and date an entry and compute its amounts.
ENTRY_INPUT_COLUMNS = (
    "entry_id received_at date_text unit_price quantity gross_margin_pct".split()
)


def load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``till_receipts`` table."""
    return load_table(spark, data_dir, "till_receipts")


def build_measure_exprs(tax_pct: float = TAX_PCT) -> dict[str, Column]:
    """Return unrounded expressions for the report's seven monetary measures, keyed by name."""
    price = col("unit_price")
    quantity = col("quantity")
    margin = col("gross_margin_pct")
    tax = lit(tax_pct)
    return {
        "price_incl_tax": money.price_incl_tax(price, tax),
        "customer_total": money.customer_total(price, quantity, tax),
        "market_total": money.pre_tax_revenue(price, quantity),
        "unit_profit": money.unit_profit(price, margin),
        "cogs": money.cogs(price, quantity, margin),
        "profit": money.profit(price, quantity, margin),
        "tax_total": money.tax_total(price, quantity, tax),
    }


def with_sale_date(receipts: DataFrame) -> DataFrame:
    """Add ``sale_date``, which is null if ``date_text`` is not a valid date."""
    return receipts.withColumn("sale_date", parse_date(col("date_text")))


def with_amounts(receipts: DataFrame) -> DataFrame:
    """Add ``sale_date`` and the amounts aggregated in summaries: ``market_total`` and ``profit``."""
    revenue = money.pre_tax_revenue(col("unit_price"), col("quantity"))
    profit = money.profit_from_revenue(revenue, col("gross_margin_pct"))
    return with_sale_date(receipts).withColumns(
        {"market_total": revenue, "profit": profit}
    )


def correct_cities(receipts: DataFrame) -> DataFrame:
    """Correct misspelt city names."""
    return replace_values(receipts, "city", CITY_CORRECTIONS)
