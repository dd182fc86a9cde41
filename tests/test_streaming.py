"""Streaming jobs match batch results regardless of arrival order, batch boundaries or restarts."""

import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallyforge.plans.digits.classifiers import load_head
from tallyforge.plans.feeds.loading import FeedTable
from tallyforge.plans.tweets import heads
from tallyforge.sources.feeds import DIGITS
from tallyforge.sources.stored import StoredTable
from tallyforge.sources.tables import load_table
from tallyforge.streaming import sales, scoring
from tallyforge.streaming import sql as expected
from tallyforge.streaming.sinks import (
    catch_up,
    first_copies,
    maintain_totals,
    read_inbox,
    get_totals_table,
)
from tests.support import (
    assert_matches_sql,
    make_csv_lines,
    make_receipt,
    parametrize_sql_cases,
    collect_values,
    write_tables,
)

CUMULATIVE_SUM_TOLERANCES = dict.fromkeys(["cum_sales", "cum_profit"], 1e-6)


@parametrize_sql_cases(
    {
        sales.stream_receipt_files: expected.CITY_TOTALS,
        sales.stream_sales_measures: expected.SALES_MEASURES,
        sales.stream_sales_daily_totals: expected.DAILY_TOTALS,
        scoring.stream_risk_scores: expected.RISK_SCORES,
        scoring.stream_tweet_features: expected.TWEET_FEATURES,
        scoring.stream_keyword_alerts: expected.KEYWORD_ALERTS,
        scoring.stream_digit_scores: expected.DIGIT_SCORES,
        scoring.stream_model_metrics: expected.MODEL_METRICS,
    }
)
def test_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql, CUMULATIVE_SUM_TOLERANCES)


def test_duplicate_file_is_scored_once_and_bad_records_are_quarantined(
    spark, small_dir, tmp_path
):
    # Synthetic file with a valid image, an invalid image and a malformed line.
    records = (
        ",".join(DIGITS.needed_headers),
        "0" + ",0" * 783,
        "256" + ",0" * 783,
        "0,0",
    )
    head = load_head(load_table(spark, small_dir, "layer_weights"))
    for batch_name in ("first", "again"):
        write_tables(
            tmp_path / "inbox" / batch_name,
            csv_lines=make_csv_lines(1, "digits", *records),
        )
        lines_df = read_inbox(spark, f"{tmp_path}/inbox", "csv_lines")
        catch_up(spark, scoring.append_digit_scores(lines_df, head, str(tmp_path)))
    output_dfs = [
        StoredTable(spark, f"{tmp_path}/{name}").read()
        for name in ("scores", "unsound")
    ]
    output_dfs.append(FeedTable(spark, DIGITS, f"{tmp_path}/images").quarantine())
    assert [collect_values(df, "line_no") for df in output_dfs] == [[2], [3], [4]]


def crash_once(monkeypatch, spark, writer, after_storing):
    """Run a streaming job with a failure injected just before or after it commits its totals."""
    original_replace = StoredTable.replace

    def replace_with_failure(*args, **kwargs):
        if after_storing:
            original_replace(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "replace", replace_with_failure)
        catch_up(spark, writer)


@pytest.mark.parametrize("correction_first", [False, True])
def test_invoice_correction_updates_daily_totals_despite_crash(
    spark, tmp_path, monkeypatch, correction_first
):
    overrides = {
        "invoice_id": "invoice-1",
        "received_at": datetime.datetime(2020, 6, 1),
    }
    original = [make_receipt(1, "1/5/2020", 0.1, 3), make_receipt(2, None)]
    correction = [make_receipt(0, "1/9/2020", 5.0, 2, **overrides)] * 2
    first, second = (
        (correction, original) if correction_first else (original, correction)
    )
    write_tables(tmp_path / "inbox/1", till_receipts=first)
    receipts_df = read_inbox(spark, f"{tmp_path}/inbox", "till_receipts")
    writer = sales.keep_daily_totals(receipts_df, f"{tmp_path}/out")
    catch_up(spark, writer)
    write_tables(tmp_path / "inbox/2", till_receipts=second)
    crash_once(monkeypatch, spark, writer, after_storing=correction_first)
    catch_up(spark, writer)
    daily_totals_df = sales.read_daily_totals(spark, f"{tmp_path}/out").orderBy(
        "cum_quantity"
    )
    assert daily_totals_df.collect() == [
        (datetime.date(2020, 1, 9), 1, 2, 10.0, 2.0, 2, 10.0, 2.0),
        (None, 1, 1, 10.0, 2.0, 3, 20.0, 4.0),
    ]


@pytest.mark.parametrize("after_storing", [False, True])
def test_tweet_and_encoder_state_join_survives_crash(
    spark, tmp_path, monkeypatch, after_storing
):
    def write_batch(name, tweets, states):
        tweet_rows = [{"tweet_id": n, "keyword": "a%20b"} for n in tweets]
        write_tables(tmp_path / "tweets" / name, tweets=tweet_rows)
        state_rows = [
            {"tweet_id": n, "states": [[1.0 if n < 3 else -1.0]]} for n in states
        ]
        write_tables(tmp_path / "tweet_states" / name, tweet_states=state_rows)

    # With this layer, a state of 1 gives odds of 3 to 1 for a disaster, and -1 the reverse.
    head = {heads.KERNEL: np.array([[0, np.log(3)]]), heads.BIAS: np.zeros(2)}
    write_batch("1", tweets=[1, 3, 8], states=[2, 3, 9])
    streams = (
        read_inbox(spark, f"{tmp_path}/{name}", name)
        for name in ("tweets", "tweet_states")
    )
    writer = scoring.maintain_keyword_alerts(*streams, head, f"{tmp_path}/out")
    crash_once(monkeypatch, spark, writer, after_storing)
    write_batch("2", tweets=[2], states=[1, 3])
    catch_up(spark, writer)
    alerts = scoring.read_keyword_alerts(spark, f"{tmp_path}/out").collect()
    assert alerts == [("a b", 3, 2, pytest.approx((0.75 + 0.75 + 0.25) / 3))]


def test_outlier_price_is_retracted_without_precision_loss(spark, tmp_path):
    outlier = make_receipt(2, price=1e30)
    correction = make_receipt(3, price=0.2, invoice_id="invoice-2")
    for name, rows, total in (
        ("1", [make_receipt(1, price=0.1), outlier], 1e30),
        ("2", [correction], 0.3),
    ):
        write_tables(tmp_path / "inbox" / name, till_receipts=rows)
        receipts_df = read_inbox(spark, f"{tmp_path}/inbox", "till_receipts")
        catch_up(spark, sales.keep_daily_totals(receipts_df, str(tmp_path)))
        assert collect_values(
            sales.read_daily_totals(spark, str(tmp_path)), "cum_sales"
        ) == [total]


def test_batch_replay_is_idempotent_and_preserves_dedup_state(
    spark, tmp_path, monkeypatch
):
    write_tables(
        tmp_path / "inbox/1",
        till_receipts=[make_receipt(1)] * 30_000 + [make_receipt(2)],
    )
    receipts_df = read_inbox(spark, f"{tmp_path}/inbox", "till_receipts")
    deduped_df = first_copies(
        receipts_df.select("entry_id", "date_text", "quantity"), "entry_id"
    )
    writer = maintain_totals(
        deduped_df.drop("entry_id"), ["date_text"], f"{tmp_path}/out"
    )
    crash_once(monkeypatch, spark, writer, after_storing=True)
    write_tables(tmp_path / "inbox/2", till_receipts=[make_receipt(1), make_receipt(3)])
    catch_up(spark, writer)
    assert get_totals_table(spark, f"{tmp_path}/out").read().collect() == [
        ("1/5/2020", 3)
    ]
