"""Monetary measures for a sales line item. Null inputs produce null results.

The order of operations is part of each definition: it affects the last bit of the floating-point
result, which can occasionally change the rounded amount by a cent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, rint, when


def price_incl_tax(unit_price: Column, tax_pct: Column) -> Column:
    """Return the unit price including tax."""
    return unit_price * (1 + tax_pct / 100)


def customer_total(unit_price: Column, quantity: Column, tax_pct: Column) -> Column:
    """Return the line total paid by the customer, including tax."""
    return price_incl_tax(unit_price, tax_pct) * quantity


def pre_tax_revenue(unit_price: Column, quantity: Column) -> Column:
    """Return the revenue before tax."""
    return unit_price * quantity


def unit_profit(unit_price: Column, margin_pct: Column) -> Column:
    """Return the profit per unit."""
    return unit_price * (margin_pct / 100)


def cogs(unit_price: Column, quantity: Column, margin_pct: Column) -> Column:
    """Return the cost of goods sold."""
    return (unit_price - unit_profit(unit_price, margin_pct)) * quantity


def profit(unit_price: Column, quantity: Column, margin_pct: Column) -> Column:
    """Return revenue minus the cost of goods sold, as shown in the report."""
    return pre_tax_revenue(unit_price, quantity) - cogs(
        unit_price, quantity, margin_pct
    )


def profit_from_revenue(revenue: Column, margin_pct: Column) -> Column:
    """Return revenue times margin. Summaries sum this form to avoid floating-point cancellation."""
    return revenue * margin_pct / 100


def tax_total(unit_price: Column, quantity: Column, tax_pct: Column) -> Column:
    """Return the customer total with tax applied a second time. This is not the tax paid."""
    return customer_total(unit_price, quantity, tax_pct) * (1 + tax_pct / 100)


def round_scaled(value: Column, places: int = 2) -> Column:
    """Scale, round half to even and scale back, as NumPy and pandas do.

    Spark's ``round`` and ``bround`` use the decimal representation instead and differ on 2.675.
    """
    return rint(value * 10**places) / 10**places


def two_place_text(amount: Column) -> Column:
    """Format a rounded amount with two decimal places and no scientific notation.

    Casting via decimal is several times faster than ``format_string``, the fallback on overflow.
    """
    fallback = when(amount.isNotNull(), format_string("%.2f", amount))
    return coalesce(amount.try_cast("decimal(38,2)").cast("string"), fallback)
