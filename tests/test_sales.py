"""Test the sales jobs against reference SQL and on synthetic receipts."""

import csv
import datetime

import pytest
from pyspark.sql.functions import struct

from tallyforge.plans.sales import audits, report, steps, summaries, upkeep
from tallyforge.plans.sales import sql as expected
from tallyforge.sources.deliveries import Delivery
from tallyforge.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    make_receipt,
    collect_rows,
    run_sql,
    parametrize_sql_cases,
    create_input_df,
    write_tables,
)

# Floating-point sums vary slightly with summation order, which can shift a rounded total by a cent.
UNROUNDED_TOLERANCES = dict.fromkeys(["cum_sales", "cum_profit"], 1e-6)
ROUNDED_TOLERANCES = dict.fromkeys(["cum_sales", "cum_profit"], 0.010001)


@parametrize_sql_cases(
    {
        report.sales_report: expected.REPORT,
        report.sales_report_from_csv: expected.REPORT_FROM_CSV,
        report.sales_report_as_written: expected.REPORT_AS_WRITTEN,
    }
)
def test_reports_match_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql, ROUNDED_TOLERANCES)


SUMMARIES = {
    report.sales_monthly_folders: expected.MONTHLY_FOLDERS,
    audits.sales_validation: expected.DATA_QUALITY_ISSUES,
    audits.sales_stale_total_audit: expected.STALE_TOTALS,
    summaries.sales_calendar: expected.CALENDAR,
    summaries.sales_branch_running_totals: expected.BRANCH_RUNNING_TOTALS,
    summaries.sales_daily_totals: expected.DAILY_TOTALS,
    summaries.sales_weekly_summary: expected.WEEKLY_SUMMARY,
    summaries.sales_dashboard_cube: expected.DASHBOARD_CUBE,
    upkeep.sales_invoice_upsert: expected.CURRENT_INVOICES,
    upkeep.sales_report_refresh: expected.REFRESHED_TOTALS,
}
STEPS = {
    steps.receipts_without_stored_totals: expected.WITHOUT_STORED_TOTALS,
    steps.report_inputs: expected.REPORT_INPUTS,
    steps.tax_rates: expected.TAX_RATES,
    steps.corrected_cities: expected.CORRECTED_CITIES,
    steps.prices_incl_tax: expected.PRICES_INCL_TAX,
    steps.customer_totals: expected.CUSTOMER_TOTALS,
    steps.market_totals: expected.MARKET_TOTALS,
    steps.unit_profits: expected.UNIT_PROFITS,
    steps.costs_of_goods: expected.COSTS_OF_GOODS,
    steps.profits: expected.PROFITS,
    steps.tax_totals: expected.TAX_TOTALS,
    steps.rounded_measures: expected.ROUNDED_MEASURES,
    steps.sale_dates: expected.SALE_DATES,
    steps.sale_weeks: expected.SALE_WEEKS,
    steps.sale_months: expected.SALE_MONTHS,
    steps.sale_years: expected.SALE_YEARS,
    steps.sales_in_date_order: expected.DATE_ORDER,
    steps.running_sales: expected.RUNNING_SALES,
    steps.running_quantity: expected.RUNNING_QUANTITY,
    steps.running_profit: expected.RUNNING_PROFIT,
}


@parametrize_sql_cases(SUMMARIES | STEPS)
def test_summaries_and_steps_match_sql(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql, UNROUNDED_TOLERANCES)


@parametrize_sql_cases(SUMMARIES | {report.sales_report: expected.REPORT})
def test_empty_input_matches_sql(spark, tmp_path, query, sql):
    input_dir = write_tables(tmp_path, till_receipts=[])
    assert_matches_sql(query(spark, input_dir), input_dir, sql)


def test_published_report_is_sorted_by_date_and_overwritten_on_rerun(spark, tmp_path):
    receipts = [
        make_receipt(1, "1/5/2019", 100.0, 2, 10.0, city="Naypyitaw"),
        make_receipt(2, "3/8/2019", 20.0, 5, 5.0, city="Naypyitaw East"),
        make_receipt(
            3, "1/27/2019", 40.0, None, 25.0, product_line=' say "hi",\nthen '
        ),
        make_receipt(4, "12/30/2019", 80.0, 3, 12.5),
        make_receipt(0, "soon", 2e7, 1, 0.0),
    ]
    for rows in (receipts * 2, receipts):
        receipts_df = create_input_df(spark, "till_receipts", rows)
        report_name = report.publish_report(
            receipts_df, str(tmp_path), datetime.date(2022, 12, 19)
        ).name
    assert report_name == "output_December.csv"
    output_rows = []
    for part_path in sorted((tmp_path / report_name).glob("part-*.csv")):
        with part_path.open(newline="") as csv_file:
            output_rows += csv.DictReader(csv_file)
    assert list(output_rows[0]) == [
        display_name for _, _, display_name in report.REPORT_LAYOUT
    ]
    assert [
        (r["Date"], r["Cum. sales"], r["Cum. Quantity"], r["Week"]) for r in output_rows
    ] == [
        ("1/5/2019", "200.00", "2", "1"),
        ("1/27/2019", "", "", "4"),
        ("3/8/2019", "300.00", "7", "10"),
        ("12/30/2019", "540.00", "10", "1"),
        ("soon", "20000540.00", "11", ""),
    ]
    assert (output_rows[0]["City"], output_rows[2]["City"]) == (
        "Naypyidaw",
        "Naypyitaw East",
    )
    assert (output_rows[0]["Tax total"], output_rows[3]["Year"]) == ("220.50", "2019")
    assert output_rows[1]["Product line"] == receipts[2]["product_line"]


def test_missing_column_raises_before_writing_output(spark, tmp_path):
    receipts_df = create_input_df(spark, "till_receipts", [make_receipt(1)]).drop(
        "quantity"
    )
    for job in (report.publish_report, audits.quarantine_problems):
        with pytest.raises(ValueError, match="quantity"):
            job(receipts_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_republishing_month_preserves_other_partitions(spark, tmp_path):
    def publish(quantity, periods=None):
        rows = [
            make_receipt(month, f"{month}/5/2020", quantity=quantity)
            for month in (1, 2)
        ]
        report_df = report.build_report(create_input_df(spark, "till_receipts", rows))
        report.publish_months(report_df, str(tmp_path), periods)

    publish(1)
    publish(9, ["2020-02"])
    rows = collect_rows(
        report.read_report(spark, str(tmp_path), by_month=True), "row_no"
    )
    assert [(row["period"], row["quantity"]) for row in rows] == [
        ("2020-01", 1),
        ("2020-02", 9),
    ]


@pytest.mark.parametrize("periods", [None, ["2020-02", "undated"]])
def test_republishing_clears_stale_partitions(spark, tmp_path, periods):
    (tmp_path / "_notes.txt").write_text("not the job's")
    for date_text, selected_periods in (("no date", None), ("2/5/2020", periods)):
        receipts_df = create_input_df(
            spark, "till_receipts", [make_receipt(1), make_receipt(2, date_text)]
        )
        report.publish_months(
            report.build_report(receipts_df), str(tmp_path), selected_periods
        )
    rows = collect_rows(
        report.read_report(spark, str(tmp_path), by_month=True), "row_no"
    )
    assert [(row["row_no"], row["period"]) for row in rows] == [
        (1, "2020-01"),
        (2, "2020-02"),
    ]
    assert (tmp_path / "_notes.txt").exists()


def test_late_arriving_sale_recomputes_only_its_month_and_later_months(spark, tmp_path):
    def make_delivery(name, *rows):
        return Delivery(name, create_input_df(spark, "till_receipts", list(rows)))

    january_receipts = make_receipt(1, "1/5/2020"), make_receipt(
        2, "1/6/2020", quantity=None
    )
    first = make_delivery(
        "first", *january_receipts, make_receipt(3, "3/5/2020"), make_receipt(4, None)
    )
    late = make_delivery("late", make_receipt(5, "2/5/2020", quantity=10))
    upkeep.refresh_totals(spark, [first], str(tmp_path))
    january_dirs = StoredTable(spark, str(tmp_path)).live_folders(["2020-01"])
    rows = collect_rows(
        upkeep.refresh_totals(spark, [first, late, late], str(tmp_path)), "row_no"
    )
    assert StoredTable(spark, str(tmp_path)).live_folders(["2020-01"]) == january_dirs
    actual = [(row["row_no"], row["entry_id"], row["cum_quantity"]) for row in rows]
    assert actual == [(1, 1, 1), (2, 2, None), (3, 5, 11), (4, 3, 12), (5, 4, 13)]


def test_rows_with_null_invoice_id_are_quarantined(spark, tmp_path):
    receipts_df = create_input_df(
        spark, "till_receipts", [make_receipt(1), make_receipt(2, invoice_id=None)]
    )
    invoices_df = upkeep.merge_invoices(
        spark, [Delivery("one", receipts_df)] * 2, str(tmp_path)
    )
    quarantine_df = upkeep.open_invoice_table(spark, str(tmp_path)).set_aside()
    assert [
        [row["entry_id"] for row in collect_rows(df)]
        for df in (invoices_df, quarantine_df)
    ] == [[1], [2]]


def test_approx_quantiles_are_within_rank_error_bound(spark, tmp_path):
    sales = [
        make_receipt(n, price=n * 7919 % 100_003 / 100, product_line="hot")
        for n in range(150_000)
    ]
    sales += [make_receipt(n, quantity=n % 3 - 1) for n in range(50)]
    sales += [
        make_receipt(0, product_line=""),
        make_receipt(0, price=None, product_line="unpriced"),
    ]
    data_dir = write_tables(tmp_path, till_receipts=sales)
    amounts_sql = f"""
        SELECT product_line, list(customer_total ORDER BY customer_total) AS amounts
        FROM {expected.SALES} WHERE customer_total IS NOT NULL GROUP BY 1"""
    amounts_by_product_line = dict(
        zip(*run_sql(data_dir, amounts_sql).to_pydict().values())
    )
    rows = collect_rows(summaries.approx_sales_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(amounts_by_product_line)
    for row in rows:
        sorted_amounts = amounts_by_product_line[row["product_line"]]
        target_rank = len(sorted_amounts) * row["percentile"] / 100
        ranks = [
            n
            for n, amount in enumerate(sorted_amounts, 1)
            if amount == row["customer_total"]
        ]
        assert row["lines"] == len(sorted_amounts)
        assert (
            min(abs(rank - target_rank) for rank in ranks)
            <= len(sorted_amounts) / 1000 + 1
        )


def test_approx_distinct_invoices_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    sales = [
        make_receipt(n, f"{n % 2 + 1}/1/2020", city="Naypyitaw") for n in range(80_000)
    ]
    sales += [make_receipt(-1, None, invoice_id=""), make_receipt(-2, invoice_id=None)]

    def estimate_invoice_counts(subdir, rows):
        input_dir = write_tables(tmp_path / subdir, till_receipts=rows)
        counts_df = summaries.approx_distinct_invoices(spark, input_dir)
        return dict(counts_df.select(struct("city", "period"), "invoices").collect())

    approx_counts = estimate_invoice_counts("once", sales)
    exact_counts = {("Naypyidaw", month): 40_000 for month in ("2020-01", "2020-02")}
    exact_counts |= {
        ("Naypyidaw", "all"): 80_000,
        (None, "undated"): 1,
        (None, "all"): 1,
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)
    assert estimate_invoice_counts("twice", sales[::-1] + sales) == approx_counts
