"""Test helpers for building small tables and comparing results."""

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.sources.scratch import create_small_dataframe
from tallyforge.sources.tables import SCHEMAS


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(folder, **tables):
    """Write lists of row dicts as Parquet input tables; missing columns are null."""
    os.makedirs(folder, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from row dicts using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def collect_rows(df, *sort_cols):
    """Collect a DataFrame as row dicts, optionally sorted by the given columns."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in sort_cols])


def collect_values(df, expression):
    """Collect the values of one expression in row order."""
    return [row[0] for row in df.select(expression).collect()]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_split_size(spark, max_partition_bytes):
    """Return a new session with the given input split size in bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 6)
    return session


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in glob.glob(f"{data_dir}/*.parquet"):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            table_name = os.path.basename(path).removesuffix(".parquet")
            connection.read_parquet(files).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value[:40]])
    return (1, value)


def _close(actual, expected, tolerance):
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    return False


def assert_same_rows(actual, expected, tolerances=None):
    """Assert that two Arrow tables match in any row order, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: "double" in str(field.type)
    )
    names = [field.name for field in fields_doubles_last]

    def sort_rows(table):
        return sorted(
            table.to_pylist(), key=lambda row: [_sort_key(row[name]) for name in names]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name in names:
            tolerance = (tolerances or {}).get(name, 1e-9)
            assert _close(
                actual_row[name], expected_row[name], tolerance
            ), f"{name}: {actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql, tolerances=None):
    """Assert that a DataFrame matches the DuckDB query result over the same tables."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql), tolerances)


def parametrize_sql_cases(cases):
    """Parametrise a test over a mapping from query functions to their reference SQL."""
    names = [query.__name__ for query in cases]
    return pytest.mark.parametrize(("query", "sql"), cases.items(), ids=names)


def evaluate(spark, data_type, inputs, column_fn):
    """Apply a single-column function to the inputs and return the results in order."""
    df = create_small_dataframe(
        spark, [[value] for value in inputs], f"value {data_type}"
    )
    return collect_values(df, column_fn(df["value"]))


def make_receipt(
    entry_id, date_text="1/5/2020", price=10.0, quantity=1, margin=20.0, **overrides
):
    """Build a synthetic ``till_receipts`` row."""
    return {
        "entry_id": entry_id,
        "invoice_id": f"invoice-{entry_id}",
        "received_at": datetime.datetime(2020, 1, 1),
        "date_text": date_text,
        "unit_price": price,
        "quantity": quantity,
        "gross_margin_pct": margin,
    } | overrides


def make_csv_lines(file_id, feed, *lines):
    """Build the ``csv_lines`` rows for a synthetic file."""
    return [
        {"file_id": file_id, "line_no": line_no, "feed": feed, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def pairwise_auc(scores, is_positive):
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.array(scores)
    is_positive = np.array(is_positive, bool)
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)
