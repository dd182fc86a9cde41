"""Tests for column utilities, size checks, category indexing and lemmatisation on synthetic rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import lit

from tallyforge.operators import columns, sizing
from tallyforge.operators.categories import CategoryEncoder, fit_category_indexes
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.operators.sizing import collect_if_small, join_lookup
from tallyforge.sources.scratch import create_small_dataframe
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_values,
)


@pytest.mark.parametrize(
    "operator", [columns.drop_columns, columns.select_columns, columns.drop_nulls]
)
def test_missing_column_raises(spark, operator):
    with pytest.raises(ValueError, match="missing input columns: idd"):
        operator(spark.range(1), ["idd"])


def test_dots_in_column_names_are_treated_literally(spark):
    df = create_small_dataframe(spark, [(2.675, 3)], "`Price incl. Tax` double, n int")
    rounded_df = columns.select_columns(
        columns.round_numeric(df), ["n", "Price incl. Tax"]
    )
    assert collect_rows(rounded_df) == [{"n": 3, "Price incl. Tax": 2.68}]


def test_null_feature_raises(spark):
    df = create_small_dataframe(spark, [(1, None)], "a int, b double")
    with pytest.raises(PySparkException, match="null in feature b"):
        columns.assemble_features(df, ["a", "b"]).collect()


def test_apply_scalar_passes_nulls_to_udf_and_uses_given_return_type(spark):
    df = create_small_dataframe(spark, [("ab",), (None,)], "word string")
    result_df = columns.apply_scalar(
        df, "word", lambda w: list(w or "?"), "array<string>", "cut"
    )
    assert collect_values(result_df, "cut") == [["a", "b"], ["?"]]


def test_collect_if_small_enforces_row_and_byte_limits(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None
    assert (
        collect_if_small(spark.range(1).select(lit("x" * 999).alias("text")), 5) is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_large_lookup_join_is_salted_and_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    df = spark.range(400).selectExpr(
        "id", "if(id < 300, greatest(id, 200), NULL) AS key"
    )
    lookup_df = spark.range(190, 250).selectExpr("id AS key", "-id AS value")
    salted_df = join_lookup(df, lookup_df, ["key"], ["id"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.toArrow(), df.join(lookup_df, "key", how).toArrow())


@pytest.mark.parametrize("few", [1000, 1], ids=["in the plan", "joined"])
def test_category_indexes_match_string_indexer(spark, few):
    values = ["b", "b", "a", "a", "c", "c", "c", "", "B", " a", "é", None]
    train_df = create_small_dataframe(spark, enumerate(values), "id long, kind string")
    indexer = StringIndexer(
        inputCol="kind", outputCol="index", handleInvalid="skip"
    ).fit(train_df)
    expected = {value: float(index) for index, value in enumerate(indexer.labels)}

    encoder = CategoryEncoder(fit_category_indexes(train_df, ["kind"], few), few)
    incoming_df = create_small_dataframe(
        spark, enumerate([*values, "unseen"]), "id long, kind string"
    )
    encoded = collect_rows(encoder.encode(incoming_df, {"kind": "index"}, ["id"]), "id")
    assert [row["index"] for row in encoded] == [*map(expected.get, values), None]


@pytest.mark.parametrize("inline_words", [1000, 0], ids=["in the plan", "joined"])
def test_text_cleaner_removes_stop_words_and_lemmatises(spark, inline_words):
    stop_words_df = create_small_dataframe(
        spark, zip("the the it is don't be ARE".split()), "word string"
    )
    verbs = [
        (verb, None)
        for verb in ("burn", "run", "hop", "hope", "try", "be", "saw", "see", "")
    ]
    inflections = [
        ("ran", "run"),
        ("was", "be"),
        ("is", "be"),
        ("saw", "see"),
        ("burns", "unlisted"),
    ]
    cleaner = TextCleaner(
        stop_words_df,
        create_small_dataframe(spark, verbs + inflections, "word string, base string"),
        inline_words,
    )
    cases = {
        "The forests are BURNING! #wildfire": "forests are burn wildfire",
        "Don't run, ran, ran": "dont run run run",
        "hoping tries was saw burns s ing": "hop try be saw burns s ing",
        "It is the...": "",
        None: "",
    }
    cleaned_df = cleaner.clean(
        create_small_dataframe(spark, enumerate(cases), "id long, text string"), "id"
    )
    assert [row["clean_text"] for row in collect_rows(cleaned_df, "id")] == list(
        cases.values()
    )
    lemmas_df = cleaner.resolve(
        create_small_dataframe(spark, zip(["is", "ran", "x"]), "word string")
    )
    assert [row["lemma"] for row in collect_rows(lemmas_df, "word")] == ["run", "x"]
