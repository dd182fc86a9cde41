"""Tests for CSV auditing and ingestion. The malformed files are synthetic."""

from tallyforge.operators.csv_lines import audit_files, parse_feed
from tallyforge.plans.feeds import loading
from tallyforge.plans.feeds import sql as expected
from tallyforge.sources.feeds import DIGITS, TWEETS
from tests.support import (
    assert_matches_sql,
    make_csv_lines,
    collect_rows,
    parametrize_sql_cases,
    create_input_df,
    write_tables,
)

HEADER = 'text,"id",keyword,location,id'
MALFORMED_FILES = [
    *make_csv_lines(
        1,
        "tweets",
        HEADER,
        '"a,""b""\n",7,"",NULL,x',
        "",
        HEADER,
        'a"b,1,,,',
        "a,1.5,,,",
    ),
    *make_csv_lines(2, "tweets", "id,text", "1,a", "1"),
    *make_csv_lines(3, "tweets", "", "1,a"),
    *make_csv_lines(4, "tweets", HEADER, "a,1,,,")[1:],
    *make_csv_lines(5, "other", "a,b"),
]


@parametrize_sql_cases(
    {
        loading.csv_delivery_audit: expected.DELIVERY_AUDIT,
        loading.csv_schema_inference: expected.INFERRED_TYPES,
        loading.receipt_csv_ingest: expected.LOADED_RECEIPTS,
        loading.patient_csv_ingest: expected.LOADED_PATIENTS,
        loading.tweet_csv_ingest: expected.LOADED_TWEETS,
        loading.digit_csv_ingest: expected.LOADED_DIGITS,
    }
)
def test_matches_sql(spark, data_dir, tmp_path, query, sql):
    for input_dir in (data_dir, write_tables(tmp_path, csv_lines=MALFORMED_FILES)):
        assert_matches_sql(query(spark, input_dir), input_dir, sql)


def test_audit_counts_each_line_once(spark):
    audit_df = audit_files(create_input_df(spark, "csv_lines", MALFORMED_FILES))
    assert sorted(audit_df.drop("feed").collect()) == [
        (1, 5, 0, 1, 1, 1, 2),
        (2, 2, 2, 0, 0, 1, 1),
        (3, 0, 4, 0, 0, 1, 0),
        (4, 0, 4, 0, 0, 1, 0),
        (5, 2, 0, 0, 0, 0, 0),
    ]


def test_parse_result_is_unchanged_when_headers_exceed_broadcast_threshold(
    spark, monkeypatch
):
    lines_df = create_input_df(spark, "csv_lines", MALFORMED_FILES)
    broadcast_rows = collect_rows(parse_feed(lines_df, TWEETS), "file_id", "line_no")
    monkeypatch.setattr("tallyforge.operators.sizing.BROADCAST_BYTES", 0)
    assert (
        collect_rows(parse_feed(lines_df, TWEETS), "file_id", "line_no")
        == broadcast_rows
    )


def test_load_is_idempotent_and_quarantine_preserves_raw_text(spark, tmp_path):
    new_file_lines = make_csv_lines(6, "tweets", HEADER, "b,8,,,")
    for lines in (MALFORMED_FILES, MALFORMED_FILES + new_file_lines):
        table = loading.FeedTable(spark, TWEETS, str(tmp_path))
        table.load(create_input_df(spark, "csv_lines", lines))
    assert sorted(table.accepted().collect()) == [
        (1, 2, 7, None, "NULL", 'a,"b"\n', None),
        (6, 2, 8, None, None, "b", None),
    ]
    assert sorted(table.quarantine().filter("file_id <= 2").collect()) == [
        (1, 3, "blank", ""),
        (1, 4, "header", HEADER),
        (1, 5, "malformed", 'a"b,1,,,'),
        (1, 6, "bad_number", "a,1.5,,,"),
        (2, 2, "missing_column", "1,a"),
        (2, 3, "malformed", "1"),
    ]


def test_pixel_columns_are_resolved_by_name_not_position(spark):
    def make_record(last_field):
        return ",".join([*map(str, range(783, 0, -1)), last_field])

    header = ",".join(reversed(DIGITS.needed_headers))
    last_fields = ['"0"', "", "-5", "2147483648", " 1", '"1"",2"']
    lines_df = create_input_df(
        spark,
        "csv_lines",
        make_csv_lines(1, "digits", header, *map(make_record, last_fields)),
    )
    rows = collect_rows(parse_feed(lines_df, DIGITS), "line_no")
    assert [row["status"] for row in rows] == ["ok"] * 3 + ["bad_number"] * 3
    assert [row["pixels"] for row in rows[:3]] == [
        [p, *range(1, 784)] for p in (0, None, -5)
    ]
