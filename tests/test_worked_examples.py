"""Test jobs on small synthetic datasets against hand-calculated expected results."""

import datetime
import math

import pytest
from pytest import approx

from tallyforge.plans.evaluation import runs
from tallyforge.plans.risk import features, profile
from tallyforge.plans.sales import audits, summaries
from tallyforge.plans.tweets import encoding
from tallyforge.plans.tweets import features as tweet_features
from tallyforge.sources.feeds import PATIENTS, RECEIPTS
from tallyforge.streaming import sales as sales_streams
from tallyforge.streaming import scoring
from tests.support import make_csv_lines, make_receipt, collect_rows, write_tables


def values(df, *sort_columns):
    return [tuple(row.values()) for row in collect_rows(df, *sort_columns)]


@pytest.fixture(scope="module")
def patients_dir(tmp_path_factory):
    defaults = dict.fromkeys(features.CATEGORICAL_COLUMNS, "x") | {
        "hypertension": 0,
        "heart_disease": 1,
    }
    columns = ("patient_id", "gender", "age", "avg_glucose_level", "bmi", "stroke")
    rows = [
        (1, "m", 40, 125, 20, 1),
        (2, "m", 39.9, 125, 30, 0),
        (3, "f", 40, 125.1, 25, None),
        (4, "F", None, 90, 25, 7),
        (5, None, 60, 80, None, 0),
    ]
    new_records = [
        f"{prefix},0,1,x,x,x,100,22,x"
        for prefix in ("f,50", "other,50", "other,", "short")
    ]
    return write_tables(
        tmp_path_factory.mktemp("patients"),
        patients=[defaults | dict(zip(columns, row)) for row in rows],
        csv_lines=make_csv_lines(
            1, "patients", ",".join(PATIENTS.needed_headers), *new_records
        ),
        layer_weights=[
            {
                "tensor": "risk/kernel",
                "shape": [11],
                "weights": [0] * 5 + [math.log(4)] + [0] * 5,
            },
            {"tensor": "risk/bias", "shape": [1], "weights": [0]},
        ],
    )


def test_risk_flag_thresholds_are_inclusive(spark, patients_dir):
    assert values(
        profile.risk_flag_cohorts(spark, patients_dir), "age_band", "glucose_band"
    ) == [
        ("from_40", "over_125", 0, 1, 0, 0, None),
        ("from_40", "up_to_125", 1, 2, 2, 1, 0.5),
        ("under_40", "up_to_125", 0, 1, 1, 0, 0.0),
        ("unknown", "up_to_125", 0, 1, 0, 0, None),
    ]


def test_input_profile(spark, patients_dir):
    column_stats = {
        name: stats
        for name, *stats in values(profile.risk_input_profile(spark, patients_dir))
    }
    assert len(column_stats) == 11
    assert column_stats["bmi"] == [1, 4, 3, 20, 30, 25]
    assert column_stats["stroke"] == [1, 4, 3, 0, 7, 2]
    assert column_stats["gender"] == [1, 4, 3, None, None, None]


def test_indexes_count_incomplete_patients_and_break_ties_by_code_point(
    spark, patients_dir
):
    indexes_df = features.risk_category_indexes(spark, patients_dir).filter(
        "column_name = 'gender'"
    )
    expected = [("gender", "m", 2, 0), ("gender", "F", 1, 1), ("gender", "f", 1, 2)]
    assert values(indexes_df, "category_index") == expected
    assert values(features.risk_feature_table(spark, patients_dir), "patient_id") == [
        (1, 1, 0, 0, 0, 0, 0, [40, 0, 1, 125, 20, 1, 0, 0, 0, 0, 0], 1),
        (2, 0, 0, 0, 0, 0, 0, [39.9, 0, 1, 125, 30, 0, 0, 0, 0, 0, 0], 0),
        (3, 0, 2, 0, 0, 0, 0, [40, 0, 1, 125.1, 25, 0, 2, 0, 0, 0, 0], None),
    ]


def test_encode_new_patients(spark, patients_dir):
    assert values(
        features.risk_encode_new_patients(spark, patients_dir), "line_no"
    ) == [
        (1, 2, "ok", [50, 0, 1, 100, 22, 1, 2, 0, 0, 0, 0], None),
        (1, 3, "unseen", None, None),
        (1, 4, "incomplete", None, None),
    ]


def test_stream_risk_scores(spark, patients_dir):
    assert values(scoring.stream_risk_scores(spark, patients_dir), "patient_id") == [
        (1, 1, approx(0.8), 1),
        (2, 0, 0.5, 0),
        (3, 0, 0.5, 0),
        (4, 0, None, None),
        (5, 1, None, None),
    ]


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    stored_measures = {"total": 21.005, "tax_5pct": 1.5, "cogs": 16.0}
    rows = [
        make_receipt(
            1,
            "12/30/2019",
            10.0,
            2,
            city="Naypyitaw",
            branch="B",
            rating=4.0,
            **stored_measures,
        ),
        make_receipt(2, "1/2/2020", 20.0, 1, city="Naypyidaw", branch="B", total=19.0),
        make_receipt(
            3, "1/5/2020", None, 3, city="Naypyidaw", branch="B", rating=9.0, total=5.0
        ),
        make_receipt(4, "2/30/2020", 8.0, 1, branch="B"),
    ]
    records = [
        f"i,B,{city},,,,10,{quantity},,,{sale_date},,,,20,,"
        for city, quantity, sale_date in (
            ("Naypyitaw", 1, "1/5/2020"),
            ("Naypyidaw", 2, "1/9/2020"),
        )
    ]
    records += ["i,B,,,,,10,4,,,someday,,,,20,,", "i,B,,,,,ten,4,,,1/5/2020,,,,20,,"]
    lines = make_csv_lines(1, "receipts", ",".join(RECEIPTS.headers), *records)
    return write_tables(
        tmp_path_factory.mktemp("sales"), till_receipts=rows, csv_lines=lines
    )


def test_week_spanning_year_boundary_appears_in_both_years(spark, sales_dir):
    assert values(summaries.sales_weekly_summary(spark, sales_dir), "year") == [
        ("Naypyidaw", 2019, 1, 1, 2, 21, 20, 16, 4),
        ("Naypyidaw", 2020, 1, 2, 4, 21, 20, 16, 4),
    ]


def test_stale_total_audit(spark, sales_dir):
    assert values(audits.sales_stale_total_audit(spark, sales_dir), "measure") == [
        ("B", "cogs", 1, 0, 16, 16, 0),
        ("B", "gross_income", 0, 0, 0, 0, None),
        ("B", "tax_5pct", 1, 1, 1.5, 1, 0.5),
        ("B", "total", 2, 1, approx(40.005), 42, 2),
    ]


def test_cube_distinguishes_null_dimensions_from_totals(spark, sales_dir):
    cube = {
        row[:3]: row[5:]
        for row in values(summaries.sales_dashboard_cube(spark, sales_dir))
    }
    assert len(cube) == 4 * (3 + 3 + 2 + 1)
    assert cube[15, None, None] == (4, 7, 48, approx(9.6), 6.5)
    assert cube[11, None, "Naypyidaw"] == (3, 6, 40, 8, 6.5)
    assert cube[7, "2020-01", None] == (2, 4, 20, 4, 9)
    assert cube[0, None, None] == (1, 1, 8, approx(1.6), None)


def test_stream_sales_measures_and_receipt_files(spark, sales_dir):
    measures_df = sales_streams.stream_sales_measures(spark, sales_dir)
    valid_row, _, null_price_row, invalid_date_row = values(measures_df, "entry_id")
    date_fields = datetime.date(2019, 12, 30), 1, "December", 2019
    assert valid_row == (1, "Naypyidaw", *date_fields, 10.5, 21, 20, 2, 16, 4, 22.05)
    assert null_price_row[6:] == (None,) * 7 and invalid_date_row[2:7] == (
        None,
        None,
        None,
        None,
        8.4,
    )
    assert values(sales_streams.stream_receipt_files(spark, sales_dir), "period") == [
        ("2020-01", "Naypyidaw", 2, 3, 30, 6),
        ("undated", None, 1, 4, 40, 8),
    ]


@pytest.fixture(scope="module")
def tweets_dir(tmp_path_factory):
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "fire", "burn", "##s"]
    rows = [
        (1, "wild%20fire", "The #fires burning? @zed", 1),
        (2, "wild fire", None, 0),
        (3, None, "fire " * 30, 2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tweets"),
        tweets=[
            dict(zip(("tweet_id", "keyword", "text", "target"), row)) for row in rows
        ],
        stop_words=[{"word": "the"}],
        verb_lexicon=[{"word": "burn"}],
        subword_vocab=[
            {"token": token, "token_id": token_id}
            for token_id, token in enumerate(tokens)
        ],
    )


def test_keyword_profile(spark, tweets_dir):
    # The first tweet's text is cleaned to "fires burn zed".
    assert values(
        tweet_features.tweet_keyword_profile(spark, tweets_dir), "keyword"
    ) == [
        ("", 1, 0, None, 149, 30, 1, approx(149 / 30), 0, 0, 0, 0),
        ("wild fire", 2, 2, 0.5, 7, 1.5, 1.5, approx(14 / 3), 0.5, 0.5, 0.5, 0),
    ]


def test_truncation_report(spark, tweets_dir):
    assert values(encoding.tweet_truncation_report(spark, tweets_dir), "pieces") == [
        (0, 1, 0, 0, 23, approx(1 / 3)),
        (4, 1, 1, 0, 19, approx(2 / 3)),
        (30, 1, 0, 7, 0, 1),
    ]


def test_stream_tweet_features(spark, tweets_dir):
    first_tweet, empty_tweet, long_tweet = values(
        scoring.stream_tweet_features(spark, tweets_dir), "tweet_id"
    )
    assert first_tweet[:13] == (
        1,
        "wild fire",
        "",
        "fires burn zed",
        1,
        14,
        3,
        3,
        14 / 3,
        1,
        1,
        1,
        0,
    )
    assert first_tweet[13:] == ([2, 5, 7, 6, 1, 3] + [0] * 19, [1] * 6 + [0] * 19)
    assert (empty_tweet[13], long_tweet[13]) == (
        [2, 3] + [0] * 23,
        [2] + [5] * 23 + [3],
    )


def test_best_run_uses_latest_attempt_per_epoch(spark, tmp_path):
    attempts = [
        (1, 1, 0.99, 1),
        (1, 1, 0.5, 2),
        (2, 1, 0.6, 1),
        (2, 3, 0.8, 1),
        (2, 4, 0.8, 1),
    ]
    attempts += [(3, 1, 0.8, 1), (4, 1, math.nan, 1), (5, 1, None, 1)]
    epoch_log = [
        {"sweep_id": 9, "run_id": run_id, "epoch": epoch, "val_accuracy": accuracy}
        | {"logged_at": datetime.datetime(2020, 1, day)}
        for run_id, epoch, accuracy, day in attempts
    ]
    best_run_df = runs.history_best_run(
        spark, write_tables(tmp_path, epoch_log=epoch_log)
    )
    assert values(best_run_df) == [(9, 3, 2, 3, 0.8, None)]


def test_stream_model_metrics(spark, tmp_path):
    columns = ("prediction_id", "label", "prediction", "probability")
    rows = [(1, 1, 1, [0.5, 0.5])] * 2 + [
        (2, 0, 1, [0, 1]),
        (3, 1, 1, None),
        (4, None, 1, [0, 1]),
    ]
    defaults = {"model_name": "m", "scored_at": datetime.datetime(2021, 1, 2, 23, 59)}
    data_dir = write_tables(
        tmp_path, prediction_log=[defaults | dict(zip(columns, row)) for row in rows]
    )
    expected_loss = (math.log(2) - math.log(1e-7)) / 2
    expected = [
        ("m", datetime.date(2021, 1, 2), 3, approx(2 / 3), approx(expected_loss))
    ]
    assert values(scoring.stream_model_metrics(spark, data_dir)) == expected
