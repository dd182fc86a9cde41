"""Column utilities. Unlike Spark's own methods, these raise an error on unknown column names."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, raise_error, udf
from pyspark.sql.types import DataType

from tallyforge.functions.money import round_scaled


def named(name: str) -> Column:
    """The column of exactly this name, even if it holds dots, like ``Price incl. Tax``."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``table`` unchanged, or raise ``ValueError`` listing all missing columns."""
    present = set(table.columns)
    if missing := [name for name in names if name not in present]:
        raise ValueError(f"missing input columns: {', '.join(missing)}")
    return table


def select_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order."""
    return require_columns(table, names).select(*map(named, names))


def drop_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    return require_columns(table, names).drop(*names)


def constant_column(table: DataFrame, name: str, value: object) -> DataFrame:
    """Add a column with a constant value."""
    return table.withColumn(name, lit(value))


def fill_nulls(table: DataFrame, fill_value: str = "") -> DataFrame:
    """Fill nulls in string columns. Other columns, such as labels, keep their nulls."""
    return table.fillna(fill_value)


def drop_nulls(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. The filters support predicate pushdown."""
    require_columns(table, names)
    for name in names:
        table = table.filter(named(name).isNotNull())
    return table


def replace_values(
    table: DataFrame, name: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace exact matches in one column; substring matches are left unchanged."""
    return require_columns(table, [name]).replace(dict(replacements), subset=[name])


def cast_to_string(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast columns to string, replacing nulls with empty strings."""
    string_columns = {
        name: coalesce(named(name).cast("string"), lit("")) for name in names
    }
    return require_columns(table, names).withColumns(string_columns)


def round_numeric(table: DataFrame, places: int = 2) -> DataFrame:
    """Round every floating-point column. Apply this last to avoid accumulating rounding errors."""
    float_columns = [
        name for name, dtype in table.dtypes if dtype in ("double", "float")
    ]
    return table.withColumns(
        {name: round_scaled(named(name), places) for name in float_columns}
    )


def assemble_features(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a ``features`` array of doubles from the given columns. Any null fails the job."""
    values = [
        coalesce(named(name).cast("double"), raise_error(f"null in feature {name}"))
        for name in names
    ]
    return require_columns(table, names).withColumn("features", array(*values))


def select_features_and_label(table: DataFrame, key: str, label: str) -> DataFrame:
    """Select a numeric table's key and label, assembling all other columns into ``features``."""
    feature_columns = [name for name in table.columns if name not in (key, label)]
    return select_columns(
        assemble_features(table, feature_columns), [key, label, "features"]
    )


def apply_scalar(
    table: DataFrame,
    name: str,
    rule: Callable[[object], object],
    result_type: DataType | str,
    output: str | None = None,
) -> DataFrame:
    """Apply ``rule`` as a Python UDF to every value of a column, including nulls.

    The result replaces the column unless ``output`` names another. Values are sent to Python in
    Arrow batches, but built-in expressions are still much faster where available.
    """
    arrow_udf = udf(rule, result_type, useArrow=True)
    return require_columns(table, [name]).withColumn(
        output or name, arrow_udf(named(name))
    )
