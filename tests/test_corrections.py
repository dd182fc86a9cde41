"""Test monthly report corrections using synthetic uploads and the supplied receipts."""

import csv

import pytest

from tallyforge.plans.sales import corrections
from tallyforge.plans.sales.corrections import CorrectedReport, republish
from tallyforge.plans.sales.sql import CORRECTED_REPORT
from tallyforge.sources.deliveries import Delivery
from tests.support import assert_matches_sql, make_receipt, create_input_df

SPECIAL_CHARS_TEXT = ' a,"b"\r\nc '
UPLOADS = {
    "first": [
        make_receipt(
            1, "1/5/2020", quantity=1, city="Naypyitaw", payment=SPECIAL_CHARS_TEXT
        ),
        make_receipt(2, "2/5/2020", quantity=2),
        make_receipt(3, "3/5/2020", quantity=None, payment=""),
        make_receipt(4, "soon", quantity=8),
        make_receipt(5, "1/1/2020", invoice_id=None),
    ],
    "second": [
        make_receipt(6, "4/1/2020", quantity=16, invoice_id="invoice-2"),
        make_receipt(6, "4/1/2020", quantity=16, invoice_id="invoice-2"),
        make_receipt(7, "3/1/2020", quantity=32, invoice_id="invoice-4"),
    ],
}
EXPECTED_BALANCES = [
    ("2020-01", 1, 1, 1, 10.0),
    ("2020-03", 2, 7, 33, 330.0),
    ("2020-03", 3, 3, None, None),
    ("2020-04", 4, 6, 49, 490.0),
]


def make_deliveries(spark, *names):
    return [
        Delivery(name, create_input_df(spark, "till_receipts", UPLOADS[name]))
        for name in names
    ]


def collect_balances(report_df):
    balances_df = report_df.select(
        "period", "row_no", "entry_id", "cum_quantity", "cum_sales"
    )
    return sorted(balances_df.collect())


def test_corrections_remove_superseded_rows_without_rewriting_earlier_months(
    spark, tmp_path
):
    initial_balances = collect_balances(
        republish(spark, make_deliveries(spark, "first"), str(tmp_path), tax_pct=7)
    )
    assert [row.period for row in initial_balances] == [
        "2020-01",
        "2020-02",
        "2020-03",
        "undated",
    ]
    january_files = sorted(tmp_path.glob("report/period=2020-01/*.csv"))

    report = CorrectedReport(spark, str(tmp_path), tax_pct=7)
    report.apply(*make_deliveries(spark, "second"))
    assert collect_balances(report.read()) == EXPECTED_BALANCES
    assert sorted(tmp_path.glob("report/period=2020-01/*.csv")) == january_files
    first_row = report.read().filter("row_no = 1").first()
    assert (first_row.city, first_row.payment, first_row.customer_total) == (
        "Naypyidaw",
        SPECIAL_CHARS_TEXT,
        10.7,
    )
    (header_only_file,) = tmp_path.glob("report/period=2020-02/*.csv")
    (header,) = csv.reader(header_only_file.read_text().splitlines())
    assert header[:4] == ["row_no", "entry_id", "City", "Customer type"]
    assert [row.entry_id for row in report.invoices.set_aside().collect()] == [5]

    with pytest.raises(ValueError, match="other content"):
        report.apply(
            Delivery(
                "first", create_input_df(spark, "till_receipts", [make_receipt(9)])
            )
        )
    with pytest.raises(ValueError, match="tax rate"):
        CorrectedReport(spark, str(tmp_path), tax_pct=5)


def test_republish_tolerates_reordering_duplicates_and_publish_failure(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise ConnectionError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(corrections, "publish_months", fail_publish)
        republish(spark, make_deliveries(spark, "second"), str(tmp_path))
    report_df = republish(
        spark, make_deliveries(spark, "first", "second", "first"), str(tmp_path)
    )
    assert collect_balances(report_df) == EXPECTED_BALANCES


def test_empty_upload_produces_empty_report(spark, tmp_path):
    empty_delivery = Delivery("nothing", create_input_df(spark, "till_receipts", []))
    assert republish(spark, [empty_delivery], str(tmp_path)).isEmpty()


def test_corrected_report_matches_sql(spark, small_dir):
    report_df = corrections.sales_corrections_republish(spark, small_dir)
    one_cent_tolerances = dict.fromkeys(["cum_sales", "cum_profit"], 0.0101)
    assert_matches_sql(report_df, small_dir, CORRECTED_REPORT, one_cent_tolerances)
