"""Aggregation helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnan, lit, when


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return avg(condition.cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so aggregates skip it instead of ranking it above every number."""
    return when(~isnan(value), value)
