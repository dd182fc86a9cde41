"""End-to-end CLI tests for the four workloads on CSV input and for the persisted tables."""

import csv
import itertools

import pyarrow.parquet as pq
import pytest

from tallyforge.cli import main
from tallyforge.plans.feeds.loading import FeedTable
from tallyforge.plans.sales.report import read_report
from tallyforge.plans.sales.upkeep import open_invoice_table
from tallyforge.sources.feeds import DIGITS, PATIENTS, RECEIPTS, TWEETS
from tallyforge.streaming.sales import read_measures
from tests.support import make_receipt, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def write_feed_csv(table_path, feed, output_dir):
    """Write a table as its feed's CSV file; return the path and the number of records."""
    records = [
        [
            v
            for f in feed.fields
            for v in (row[f.name] or [] if f.is_array else [row[f.name]])
        ]
        for row in pq.read_table(table_path).to_pylist()
    ]
    records = [record for record in records if len(record) == len(feed.headers)]
    with open(output_dir / "input.csv", "w", newline="") as file:
        csv.writer(file).writerows([feed.headers, *records])
    return file.name, len(records)


def count(path):
    return pq.read_table(path).num_rows


def test_sales_report_command(small_dir, tmp_path, capsys):
    path, num_records = write_feed_csv(
        f"{small_dir}/till_receipts.parquet", RECEIPTS, tmp_path
    )
    main(["sales-report", path, str(tmp_path), "--run-date", "2021-03-01"])
    assert capsys.readouterr().out == "output_March.csv\n"
    part_files, output_rows = sorted(tmp_path.glob("output_March.csv/part-*.csv")), []
    for part_file in part_files:
        with part_file.open(newline="") as file:
            output_rows += csv.DictReader(file)
    assert len(part_files) > 1 and len(output_rows) == num_records
    rows_with_quantity = [row for row in output_rows if row["Quantity"]]
    running_totals = itertools.accumulate(
        int(row["Quantity"]) for row in rows_with_quantity
    )
    assert [int(row["Cum. Quantity"]) for row in rows_with_quantity] == list(
        running_totals
    )


def test_risk_commands(small_dir, tmp_path, capsys):
    path, num_records = write_feed_csv(
        f"{small_dir}/patients.parquet", PATIENTS, tmp_path
    )
    grid_options = [
        "--logistic-grid",
        '{"max_iter": [2]}',
        "--forest-grid",
        '{"num_trees": [2, 3]}',
    ]
    main(["risk-report", path, f"{tmp_path}/report", "--seed", "7", *grid_options])
    assert "random_forest" in capsys.readouterr().out
    main(["risk-train", path, f"{tmp_path}/model"])
    main(["risk-score", path, str(tmp_path), "--model", f"{tmp_path}/model"])
    assert count(tmp_path / "scores") == num_records


def test_text_commands(small_dir, tmp_path):
    path, num_records = write_feed_csv(f"{small_dir}/tweets.parquet", TWEETS, tmp_path)
    main(["text-features", path, str(tmp_path)])
    assert count(tmp_path / "features") == num_records
    (tmp_path / "verbs.csv").write_text("word,base\nrun,\nran,run\n")
    options = [
        f"--lexicon={tmp_path}/verbs.csv",
        f"--vocabulary={small_dir}/subword_vocab.parquet",
    ]
    main(
        [
            "text-report",
            path,
            str(tmp_path),
            "--epochs",
            "2",
            "--max-length",
            "9",
            *options,
        ]
    )
    assert count(tmp_path / "history") == 2
    assert set(map(len, pq.read_table(tmp_path / "examples")["input_ids"])) == {9}


def test_image_classify_accepts_separate_unlabelled_file(sample_dir, tmp_path):
    labelled_path, _ = write_feed_csv(
        f"{sample_dir}/digit_images.parquet", DIGITS, tmp_path
    )
    unlabelled_path = tmp_path / "new.csv"
    unlabelled_path.write_text(
        ",".join(DIGITS.needed_headers) + ("\n0" + ",0" * 783) * 3
    )
    losses = []
    for name, options in (
        ("usual", []),
        ("still", ["--rotation=0", "--zoom=0", "--shift=0"]),
    ):
        output_dir = tmp_path / name
        options += [f"--unlabelled={unlabelled_path}", "--epochs=2"]
        main(["image-classify", labelled_path, str(output_dir), *options])
        assert count(output_dir / "scores/split=unlabelled") == 1 + 3
        losses.append(pq.read_table(output_dir / "history")["loss"][-1].as_py())
    assert losses[1] < losses[0]


def test_image_commands(small_dir, tmp_path):
    path, num_records = write_feed_csv(
        f"{small_dir}/digit_images.parquet", DIGITS, tmp_path
    )
    main(["image-report", path, str(tmp_path), "--epochs", "2"])
    assert (count(tmp_path / "history"), count(tmp_path / "weights")) == (2, 4)
    main(["image-score", path, str(tmp_path), "--model", str(tmp_path)])
    assert (
        num_records - count(tmp_path / "quarantine")
        <= count(tmp_path / "scores")
        <= num_records
    )


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("sales-report-from-records", "csv_lines", "output_*.csv"),
        ("sales-months", "till_receipts", "period=2020-01"),
        ("sales-check", "till_receipts", "quarantine"),
        ("risk-features", "patients", "features"),
        ("text-table", "tweets", "examples/split=validation"),
        ("text-classify", "tweets", "scores/split=unlabelled"),
        ("image-table", "digit_images", "examples/split=unlabelled"),
        ("image-classify --epochs 1", "digit_images", "scores/split=unlabelled"),
    ],
)
def test_commands_on_parquet_tables(small_dir, tmp_path, command, table, written):
    options = (
        [f"--vocabulary={small_dir}/subword_vocab.parquet"] if table == "tweets" else []
    )
    main([*command.split(), f"{small_dir}/{table}.parquet", str(tmp_path), *options])
    assert any(tmp_path.glob(f"{written}/part-*"))


def test_text_classify_accepts_separate_unlabelled_file(sample_dir, tmp_path):
    labelled_path, num_records = write_feed_csv(
        f"{sample_dir}/tweets.parquet", TWEETS, tmp_path
    )
    unlabelled_path = tmp_path / "new.csv"
    unlabelled_path.write_text(
        "text,id,keyword,location\nfire flood,1,,\ncat song,2,,\n"
    )
    vocab_option = f"--vocabulary={sample_dir}/subword_vocab.parquet"
    main(
        [
            "text-classify",
            labelled_path,
            str(tmp_path),
            f"--unlabelled={unlabelled_path}",
            vocab_option,
        ]
    )
    assert count(tmp_path / "scores") == num_records + 2
    main(
        [
            "text-score",
            str(unlabelled_path),
            f"{tmp_path}/later",
            "--model",
            str(tmp_path),
        ]
    )
    scores = pq.read_table(tmp_path / "later/scores").sort_by("tweet_id")
    assert scores["prediction"].to_pylist() == [1, 0]


def test_sales_report_applies_custom_tax_rate(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", till_receipts=[make_receipt(1, price=10.0, quantity=2)]
    )
    main(
        [
            "sales-report",
            input_dir,
            str(tmp_path),
            "--run-date",
            "2021-03-01",
            "--tax-pct",
            "7.5",
        ]
    )
    report_df = read_report(spark, f"{tmp_path}/output_March.csv", tax_type="double")
    row = report_df.first()
    assert (row.tax_pct, row.price_incl_tax, row.customer_total) == (7.5, 10.75, 21.5)


def test_merge_identifies_deliveries_by_path_and_content(spark, tmp_path, caplog):
    def merge(month, entry_id):
        input_dir = write_tables(
            tmp_path / month, till_receipts=[make_receipt(entry_id)]
        )
        main(
            [
                "merge",
                f"{input_dir}/till_receipts.parquet",
                f"{tmp_path}/out",
                "--table",
                "invoices",
            ]
        )

    for month, entry_id in (("2020-01", 1), ("2020-02", 2), ("2020-02", 2)):
        merge(month, entry_id)
    assert caplog.text.count("skipped") == 1
    with pytest.raises(
        ValueError, match="2020-02/till_receipts.parquet was delivered with other"
    ):
        merge("2020-02", 3)
    assert open_invoice_table(spark, f"{tmp_path}/out").read().count() == 2


def test_audit_and_load_handle_malformed_csv(spark, tmp_path):
    # Synthetic file with a deliberately unclosed quote.
    (tmp_path / "in.csv").write_text('id,keyword,location,text\n1,,,"open\n2,,,fine\n')
    for command in ("audit-records", "load-records", "load-records"):
        main(
            [command, f"{tmp_path}/in.csv", f"{tmp_path}/{command}", "--feed", "tweets"]
        )
    assert count(tmp_path / "audit-records/columns") == 4
    outcomes_df = FeedTable(spark, TWEETS, f"{tmp_path}/load-records").outcomes()
    assert sorted(outcomes_df.select("line_no", "status").collect()) == [
        (2, "malformed"),
        (3, "ok"),
    ]
    (tmp_path / "in.csv").write_text("id,keyword,location,text\n3,,,new\n")
    with pytest.raises(ValueError, match="other content"):
        main(
            [
                "load-records",
                f"{tmp_path}/in.csv",
                f"{tmp_path}/load-records",
                "--feed",
                "tweets",
            ]
        )


def test_evaluate_command(small_dir, tmp_path):
    main(["evaluate", f"{small_dir}/prediction_log.parquet", str(tmp_path)])
    assert 0 < count(tmp_path / "roc_auc") <= count(tmp_path / "metrics")


def test_merge_and_catch_up_deduplicate_receipts(spark, tmp_path):
    delivery_dir = write_tables(
        tmp_path / "inbox/2020-01", till_receipts=[make_receipt(1)] * 2
    )
    main(["merge", delivery_dir, f"{tmp_path}/merged", "--table", "invoices"])
    main(
        [
            "catch-up",
            f"{tmp_path}/inbox",
            f"{tmp_path}/streamed",
            "--job",
            "sales-measures",
        ]
    )
    assert open_invoice_table(spark, f"{tmp_path}/merged").read().count() == 1
    assert read_measures(spark, f"{tmp_path}/streamed").count() == 1
