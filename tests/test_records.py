"""Test splitting raw CSV files into records against a sequential reference parser."""

import random
import re

import pytest

from tallyforge.cli import main
from tallyforge.plans.feeds.records import split_csv_records
from tests.support import with_split_size

FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",\r\n]*+'
RECORD_PATTERN = re.compile(rf"((?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*)\r?\n")


def parse_sequentially(text):
    """Return each record's number, first line, status and fields. `text` must end in a newline."""
    records = []
    start = 0
    line_no = 1
    header_width = None
    while start < len(text):
        match = RECORD_PATTERN.match(text, start)
        end = match.end() if match else text.index("\n", start) + 1
        raw_fields = (
            re.findall(rf"({FIELD_PATTERN}),", f"{match[1]},")
            if match and match[1]
            else []
        )
        fields = [
            f[1:-1].replace('""', '"') if f.startswith('"') else f for f in raw_fields
        ]
        header_width = header_width if records else len(fields)
        if match and not fields:
            parse_result = "blank", None
        else:
            parse_result = (
                ("ok", fields)
                if match and len(fields) == header_width
                else ("malformed", None)
            )
        records.append((len(records) + 1, line_no, *parse_result))
        start, line_no = end, line_no + text.count("\n", start, end)
    return records


def test_numbers_records_and_quarantines_malformed_records(spark, tmp_path):
    # Synthetic file with deliberately malformed records.
    (tmp_path / "in.csv").write_bytes(
        b'a,b\r\n1,"x\r\n""y"""\n\n2,"open\n3,\n4\n5,"z"\n'
    )
    main(["cut-records", f"{tmp_path}/in.csv", str(tmp_path)])
    records_df = spark.read.parquet(f"{tmp_path}/records").drop("file_path", "text")
    assert sorted(records_df.collect()) == [
        (1, 1, "ok", ["a", "b"]),
        (2, 2, "ok", ["1", 'x\r\n"y"']),
        (3, 4, "blank", None),
        (4, 5, "malformed", None),
        (5, 6, "ok", ["3", ""]),
        (6, 7, "malformed", None),
        (7, 8, "ok", ["5", "z"]),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("file_path")
    assert sorted(quarantine_df.collect()) == [(4, 5, '2,"open'), (6, 7, "4")]


@pytest.mark.parametrize("split_bytes", [17, 10**6])
def test_records_match_sequential_parser_for_any_split_size(
    spark, tmp_path, split_bytes
):
    # Randomly generated files, mostly malformed.
    rng = random.Random(1)
    tokens = ["\n", "\n", "\r\n", "\r", '"', '"', ',"', '"\n', ",", "é"]
    headers = ["a,b\n", "a\n", "\n", '"a\n', 'a,"b\nc"\n', ""]
    texts = [header + "".join(rng.choices(tokens, k=900)) + "\n" for header in headers]
    (tmp_path / "in").mkdir()
    for file_index, text in enumerate(texts):
        (tmp_path / f"in/{file_index}.csv").write_bytes(text.encode())
    records_df = split_csv_records(
        with_split_size(spark, split_bytes), [f"{tmp_path}/in"], str(tmp_path)
    )
    expected = [record for text in texts for record in parse_sequentially(text)]
    assert [row[1:] for row in sorted(records_df.collect())] == expected


def test_multiline_record_can_span_input_splits(spark, tmp_path):
    field = "x\n" * 150_000
    (tmp_path / "in.csv").write_text(f'a\n"{field}"\nb\n')
    records_df = split_csv_records(
        with_split_size(spark, 50_000), [f"{tmp_path}/in.csv"], str(tmp_path)
    )
    actual = sorted(records_df.select("first_line", "fields").collect())
    assert actual == [(1, ["a"]), (2, [field]), (150_003, ["b"])]
