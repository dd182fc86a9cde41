from pyspark.sql.functions import array_except, col, lit

from tallyforge.llm import fingerprints
from tallyforge.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    from_fingerprint,
    to_fingerprint,
    version,
)
from tallyforge.sources.scratch import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import get_physical_plan, collect_rows


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compute_versions(spark, pairs):
    df = create_small_dataframe(spark, pairs, "old string, new string")
    conflicting_columns = {
        name: lit("taken") for name in ("cell", "digests", "sketch", "count")
    }
    return df.withColumns(
        {**conflicting_columns, "a": version(df["old"]), "b": version(df["new"])}
    )


def test_reconciliation_recovers_exact_paragraph_diff(spark):
    pairs = [
        *((old, new) for old in EDGE_CASE_TEXTS[:7] for new in EDGE_CASE_TEXTS[:7]),
        *(
            (lines(range(n)), lines(range(n // 3, n + n // 2)))
            for n in (*range(40), 300, 5000)
        ),
        (lines([1, 2, 2, 3]), lines([3, 2, 1])),
        *[(lines(range(20_000)), lines(range(1, 20_000)))] * 2,
    ]
    left, right = col("a"), col("b")
    comparison_df = compute_versions(spark, pairs).select(
        "old",
        "new",
        fingerprints.reconcile_versions(left, right).alias("found"),
        fingerprints.jaccard_similarity(left, right).alias("likeness"),
        array_except(left["digests"], right["digests"]).alias("only_left"),
        array_except(right["digests"], left["digests"]).alias("only_right"),
    )
    assert "Python" not in get_physical_plan(comparison_df)
    for row in collect_rows(comparison_df):
        assert row["found"]["complete"]
        assert all(
            sorted(row["found"][side]) == sorted(row[side])
            for side in ("only_left", "only_right")
        )
        old, new = (
            set(filter(str.strip, (row[name] or "").split("\n")))
            for name in ("old", "new")
        )
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)


def test_stored_fingerprints_decode_small_diffs_and_flag_large_diffs_incomplete(spark):
    base_text = lines(range(3000))
    pairs = [
        (base_text, base_text),
        (base_text, lines(range(2, 3003))),
        (base_text, lines(range(2900))),
        (None, ""),
    ]
    fingerprints_df = compute_versions(spark, pairs).select(
        *(to_fingerprint(col(side)["sketch"]).alias(side) for side in "ab")
    )
    difference = fingerprints.subtract_sketches(
        *(from_fingerprint(col(side)) for side in "ab")
    )
    unchanged, small_edit, large_edit, empty = collect_rows(
        fingerprints_df.withColumn(
            "found", fingerprints.decode_sketch(difference, lit(DEFAULT_SKETCH_WIDTH))
        )
    )
    assert (
        unchanged["a"] == unchanged["b"] != small_edit["b"]
        and len(unchanged["a"]) < 2500
    )
    assert [len(small_edit["found"][side]) for side in ("only_left", "only_right")] == [
        2,
        3,
    ]
    assert small_edit["found"]["complete"] and not large_edit["found"]["complete"]
    assert empty["a"] == empty["b"] == "16" and empty["found"]["complete"]


def test_empty_input(spark):
    assert (
        compute_versions(spark, [])
        .select(fingerprints.jaccard_similarity(col("a"), col("b")))
        .collect()
        == []
    )
