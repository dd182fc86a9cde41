"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tallyforge.operators.csv_lines import parse_feed
from tallyforge.plans.evaluation.predictions import eval_roc_auc, eval_roc_curve
from tallyforge.plans.sales.lines import load_receipts
from tallyforge.plans.sales.report import build_report, display_columns
from tallyforge.plans.sales.summaries import (
    sales_branch_running_totals,
    sales_daily_totals,
)
from tallyforge.plans.tweets.features import tweet_drop_unlocated, with_features
from tallyforge.plans.tweets.inputs import load_cleaner, load_tweets
from tallyforge.sources.feeds import RECEIPTS
from tallyforge.sources.tables import load_table
from tests.support import get_physical_plan


def test_report_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(build_report(load_receipts(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert not re.search("SinglePartition|Python|Join", plan)


@pytest.mark.parametrize(
    "query", [sales_branch_running_totals, eval_roc_curve, eval_roc_auc]
)
def test_windows_are_partitioned_by_range(spark, small_dir, query):
    windows = re.findall(
        r"windowspecdefinition\(([^)]*)", get_physical_plan(query(spark, small_dir))
    )
    assert windows and all("_range" in window for window in windows)


def test_text_cleaning_uses_no_shuffle_or_python_udfs(spark, small_dir):
    tweets_df = load_tweets(spark, small_dir, spread=False)
    plan = get_physical_plan(with_features(tweets_df, load_cleaner(spark, small_dir)))
    assert not re.search("Exchange|EvalPython", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "PushedFilters: [IsNotNull(location)]" in get_physical_plan(
        tweet_drop_unlocated(spark, small_dir)
    )
    schema_match = re.search(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(sales_daily_totals(spark, small_dir)),
    )
    required_columns = {"unit_price", "quantity", "date_text", "gross_margin_pct"}
    assert set(re.findall(r"(\w+):", schema_match[1])) == required_columns


def test_wide_projections_stay_within_jit_method_size_limit(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    build_report(load_receipts(session, small_dir)).select(display_columns()).explain(
        "codegen"
    )
    parse_feed(load_table(session, small_dir, "csv_lines"), RECEIPTS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
