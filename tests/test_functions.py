"""Test column expressions against Python and NumPy references, using synthetic text."""

import csv
import datetime
import itertools
import math
import re
import string
import sys

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, size, struct, transform

from tallyforge.functions import csv_records, dates, money, scoring, text
from tallyforge.functions.lookup import dictionary
from tests.support import evaluate


def test_rounding_matches_numpy(spark):
    values = np.arange(-5_000, 15_000) / 1000
    assert (
        evaluate(spark, "double", values, money.round_scaled)
        == values.round(2).tolist()
    )


def test_money_format_has_two_decimal_places_and_no_exponent(spark):
    amounts = [0.5, -0.01, 12345678.9, 1e20, 1e40, None]
    expected = ["0.50", "-0.01", "12345678.90", f"{10**20}.00", f"{10**40}.00", None]
    assert evaluate(spark, "double", amounts, money.two_place_text) == expected


def test_parse_date_accepts_only_valid_month_first_dates(spark):
    valid = {
        "1/5/2020": (2020, 1, 5),
        "01/05/2020": (2020, 1, 5),
        "2/29/2020": (2020, 2, 29),
    }
    invalid = [
        "2/29/2021",
        "13/1/2020",
        "0/1/2020",
        "1/5/20",
        " 1/5/2020",
        "1/5/2020\n",
        "2020-01-05",
    ]
    invalid += ["001/5/2020", "١/٥/٢٠٢٠", "1/5/0000", "", None]
    expected = [datetime.date(*ymd) for ymd in valid.values()] + [None] * len(invalid)
    assert evaluate(spark, "string", [*valid, *invalid], dates.parse_date) == expected


def test_parse_date_supports_custom_pattern_and_strict_mode(spark):
    parsed = evaluate(
        spark, "string", ["5.1.2020", "x"], lambda c: dates.parse_date(c, "d.M.yyyy")
    )
    assert parsed == [datetime.date(2020, 1, 5), None]
    assert evaluate(
        spark, "string", [None], lambda c: dates.parse_date(c, strict=True)
    ) == [None]
    with pytest.raises(PySparkException, match="not a date: soon"):
        evaluate(spark, "string", ["soon"], lambda c: dates.parse_date(c, strict=True))


def test_calendar_columns_across_year_boundaries(spark):
    days = [datetime.date(2019, 12, 20) + datetime.timedelta(n) for n in range(400)]

    def extract_date_parts(date_col):
        return struct(
            *dates.calendar_columns(date_col).values(), dates.period(date_col)
        )

    actual = evaluate(spark, "date", days, extract_date_parts)
    assert actual == [
        (d.isocalendar().week, f"{d:%B}", d.year, f"{d:%Y-%m}") for d in days
    ]


def test_split_words_matches_python_str_split(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [f"{sep}a{sep * 2}b" for sep in [*whitespace, "​", "\x00", "﻿"]] + [
        "",
        "  ",
    ]
    assert evaluate(spark, "string", texts, text.split_words) == [
        t.split() for t in texts
    ]


def test_plain_words_strips_only_ascii_punctuation(spark):
    texts = [f"A{string.punctuation}B", "Don't — «ÉTÉ» 🔥!", "İ ΟΔΟΣ"]
    expected = [["ab"], ["dont", "—", "«été»", "🔥"], "İ ΟΔΟΣ".lower().split()]
    assert evaluate(spark, "string", texts, text.plain_words) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.decode_keyword,
            {"a%20b": "a b", "a%2Fb+c": "a%2Fb+c", "%2%200": "%2 0", None: None},
        ),
        (
            text.count_hashtags,
            {"a#b": 0, "#one#two": 1, "##a ＃é # b": 2, "#a #b": 2, "": 0},
        ),
        (text.count_mentions, {"x@y.example": 0, "@a,@b": 2, "＠a @é": 1, None: None}),
        (text.count_question_marks, {"why??": 2, "¿qué؟？": 3}),
        (text.count_urls, {"http://a xhttp HTTP https": 2, "httphttp": 1}),
        (text.count_chars, {"a 🔥": 3}),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, "string", cases, function) == list(cases.values())


def test_split_record_follows_csv_grammar_for_all_short_records(spark):
    field_pattern = r'("([^"]|"")*"|[^",\r\n]*)'
    records = [
        "".join(r) for n in range(1, 8) for r in itertools.product('a",\n', repeat=n)
    ]
    expected = [
        (
            next(csv.reader([record]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", record)
            else None
        )
        for record in records
    ]

    def parse_fields(line):
        return transform(csv_records.split_record(line), csv_records.field_text)

    assert evaluate(spark, "string", records, parse_fields) == expected


def test_long_quoted_record_does_not_overflow_stack(spark):
    record = ",".join(['"' + 'a""' * 50_000 + '"', *['"b"'] * 50_000])
    field_counts = evaluate(
        spark, "string", [record], lambda c: size(csv_records.split_record(c))
    )
    assert field_counts == [50_001]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("int", {"+7": 7, "-007": -7}, ["2147483648", "1.0", " 1", "1e2", "٣", ""]),
        ("bigint", {str(2**63 - 1): 2**63 - 1}, [str(2**63), "1L"]),
        (
            "double",
            {".5": 0.5, "5.": 5, "-1E+1": -10},
            ["1e999", "NaN", "inf", "1d", ".", "1 "],
        ),
    ],
)
def test_cast_field_returns_null_for_malformed_or_out_of_range_numbers(
    spark, kind, good, bad
):
    values = evaluate(
        spark, "string", [*good, *bad], lambda c: csv_records.cast_field(c, kind)
    )
    assert values == [*good.values(), *[None] * len(bad)]


def test_dictionary_lookup_returns_mapped_value_or_null(spark):
    entries = {f"é{n}": n for n in range(500)} | {"": -1, 'quote"\\\n': -2}
    actual = evaluate(
        spark, "string", [*entries, "absent", None], dictionary(entries, "int")
    )
    assert actual == [*entries.values(), None, None]


def test_softmax_is_numerically_stable_and_ties_resolve_to_lowest_class(spark):
    scores = [[0.0, math.log(3)], [1000.0, 1000.0], None]
    probabilities = evaluate(
        spark, "array<double>", scores, lambda c: scoring.softmax([c[0], c[1]])
    )
    assert probabilities == [pytest.approx([0.25, 0.75]), [0.5, 0.5], None]
    assert evaluate(spark, "array<double>", scores, scoring.best_class) == [1, 0, None]


def test_log_loss_clips_probabilities_and_is_null_for_nan_or_missing_values(spark):
    probabilities = [
        [0.5, 0.0],
        [0.5, math.inf],
        [0.5, math.nan],
        [0.5, None],
        [0.5],
        None,
    ]
    losses = evaluate(
        spark, "array<double>", probabilities, lambda c: scoring.log_loss(c, lit(1))
    )
    assert losses[:2] == pytest.approx([-math.log(1e-7), -math.log(1 - 1e-7)])
    assert losses[2:] == [None] * 4


def test_one_hot_returns_null_for_out_of_range_labels(spark):
    indicators = evaluate(
        spark, "int", [2, 3, -1, None], lambda c: scoring.one_hot(c, 3)
    )
    assert indicators == [[0.0, 0.0, 1.0], None, None, None]
