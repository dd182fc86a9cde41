"""Test running totals against a standard window, with skew, duplicates and many range partitions."""

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyforge.operators.ordered import add_row_numbers, running_totals
from tallyforge.sources.scratch import materialise, create_small_dataframe
from tests.support import (
    assert_same_rows,
    inject_task_failures,
    get_physical_plan,
    collect_rows,
    collect_values,
)

SCHEMA = "id long, shop string, at timestamp_ntz, amount long"


@pytest.fixture(scope="module")
def sales(spark):
    rng = random.Random(1)
    timestamps = [None] + [
        datetime.datetime(2020, 1, 1, microsecond=n) for n in range(5)
    ]
    shops = ["hot"] * 6 + [None, "", "é", "z"]
    rows = [
        (
            2**62 - n,
            rng.choice(shops),
            rng.choice(timestamps),
            rng.choice([None, -3, 5, 8]),
        )
        for n in range(3000)
    ]
    return materialise(create_small_dataframe(spark, rows, SCHEMA), "sales")


def get_partition_sizes(df):
    return collect_values(df.groupBy(spark_partition_id()).count(), "count")


@pytest.mark.parametrize("group_by", [[], ["shop"]])
def test_running_totals_match_window_functions(sales, group_by):
    amount = col("amount")
    window = Window.partitionBy(*group_by).orderBy(asc_nulls_last("at"), "id")
    expected_df = sales.withColumns(
        {
            "n": row_number().over(window),
            "total": when(amount.isNotNull(), F.sum(amount).over(window)),
        }
    )
    actual_df = running_totals(
        sales, ["at", "id"], {"total": amount}, group_by, "n", 70
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_running_totals_are_deterministic_under_task_retries(sales):
    baseline, retried = (
        running_totals(df, ["id"], {"total": col("amount")}, ["shop"], "n").toArrow()
        for df in (sales, inject_task_failures(sales))
    )
    assert_same_rows(retried, baseline)


def test_skewed_group_is_split_across_partitions(sales):
    numbered_df = running_totals(sales, ["id"], {}, ["shop"], "n", rows_per_range=300)
    assert max(get_partition_sizes(numbered_df)) < 450


def test_duplicate_rows_are_split_across_partitions_and_numbered_consecutively(spark):
    duplicates_df = spark.range(3000).select(greatest("id", lit(2000)).alias("id"))
    numbered_df = running_totals(
        duplicates_df, ["id"], {"total": lit(2)}, position="n", rows_per_range=300
    )
    assert max(get_partition_sizes(numbered_df)) < 450
    expected = [
        {"id": max(n - 1, 2000), "n": n, "total": 2 * n} for n in range(1, 3001)
    ]
    assert collect_rows(numbered_df, "n") == expected


def test_output_is_globally_sorted_after_one_shuffle(sales):
    numbered_df = add_row_numbers(sales, ["at", "id"], "n")
    assert get_physical_plan(numbered_df).count("Exchange") == 1
    assert collect_values(numbered_df, "n") == list(range(1, 3001))


def test_plan_size_is_bounded_with_many_ranges(sales):
    numbered_df = running_totals(sales, ["id"], {}, ["shop"], "n", rows_per_range=3)
    counts_df = (
        numbered_df.filter(col("n") > 1).groupBy("shop").agg(F.max("n").alias("count"))
    )
    assert get_physical_plan(counts_df).count("_sort_key") < 50
    assert_same_rows(counts_df.toArrow(), sales.groupBy("shop").count().toArrow())


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_handles_empty_and_small_all_null_inputs(spark, rows):
    df = create_small_dataframe(spark, [(None, None, None, None)] * rows, SCHEMA)
    numbered_df = running_totals(df, ["id"], {"total": col("amount")}, ["shop"], "n")
    assert collect_values(numbered_df, struct("n", "total")) == [
        (n + 1, None) for n in range(rows)
    ]


def test_partition_size_is_bounded_with_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    numbered_df = add_row_numbers(spark.range(1_600_000), ["id"], "n")
    sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1_600_000 and max(sizes) <= 1_200_000
