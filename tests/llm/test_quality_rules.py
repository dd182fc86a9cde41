import math

import pytest
from pyspark.sql.functions import col, lit

from tallyforge.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityRule,
    binomial_cdf,
    calibrate_cutoffs,
    with_statistics,
    apply_quality_rules,
)
from tallyforge.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    compute_quality_statistics,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, collect_values

SYMBOL_RULES = [QualityRule("symbols", "n_symbols", (50, 20, 10, 5))]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    unique_words = [f"w{number}" for number in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("a a a", "a a a a", "a b c x a b c", "x\n \nx\n \nx \nx", "#*$%&|<> @"),
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(" ".join(unique_words[:count] + unique_words[:15]) for count in (44, 45)),
        generate_prose(1, 150_000),
    ]
    rows = [*enumerate(texts), (None, "same"), (None, "same")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "base_failed", "words"
    )
    stats_df = with_statistics(docs_df)
    assert "Python" not in get_physical_plan(stats_df)
    actual = collect_rows(stats_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert compute_quality_statistics(row["text"]).items() <= row.items()


def test_binomial_cdf_matches_exact_formula(spark):
    cases = [(0, 0), (0, 300), (1, 10), (3, 500), (10, 10), (25, 2000)]
    df = create_small_dataframe(spark, cases, "k bigint, n bigint")
    expected = [
        sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert collect_values(df, binomial_cdf(col("k"), col("n"), 0.02)) == pytest.approx(
        expected
    )


def test_calibration_selects_best_statistically_valid_cutoff_per_stratum(spark):
    # (stratum, label, symbol count, document count). With no false rejections, a single test needs
    # 149 good documents, but a Bonferroni correction across five strata raises that to 228.
    groups = [
        *[("plain", 1, 0, 228), ("plain", 0, 15, 30), ("plain", None, 10, 1)],
        *[
            ("code", 1, 0, 900),
            ("code", 1, 15, 15),
            ("code", 0, 15, 90),
            ("code", 0, 30, 5),
        ],
        *[("rare", 1, 0, 227), ("rare", 0, 99, 30)],
        *[("clean", 1, 0, 900)],
        *[(None, 1, 0, 900), (None, 1, 7, 2), (None, 0, 7, 30), (None, 7, 7, 500)],
    ]
    records = [group[:3] for group in groups for _ in range(group[3])]
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    labelled_df = create_small_dataframe(
        spark, rows * 2, "doc_id long, lang string, quality int, n_symbols long"
    )
    default_stats = {name: lit(0) for name in STATISTIC_COLUMNS if name != "n_symbols"}
    stats_df = with_conflicting_columns(
        labelled_df, "kept", "broken_rules", "stratum", "label"
    )
    stats_df = stats_df.withColumns(
        {**default_stats, "base_failed": col("doc_id") == len(rows) - 1}
    )

    cutoffs_df = calibrate_cutoffs(stats_df, labelled_df, rules=SYMBOL_RULES)
    assert {row["stratum"]: row["cutoff"] for row in collect_rows(cutoffs_df)} == {
        '{"lang":"plain"}': 10,
        '{"lang":"code"}': 20,
        "{}": 5,
    }
    actual = collect_rows(apply_quality_rules(stats_df, cutoffs_df, rules=SYMBOL_RULES))
    assert len(actual) == 2 * len(rows)
    for row in actual:
        exceeds_cutoff = row["n_symbols"] > {"plain": 10, "code": 20, None: 5}.get(
            row["lang"], math.inf
        )
        assert row["broken_rules"] == ["symbols"] * exceeds_cutoff
        assert row["kept"] == (not exceeds_cutoff and not row["base_failed"])


@pytest.mark.parametrize("texts", [[], [None, "short", generate_prose(1, 80)]])
def test_only_base_rule_applies_without_labels(spark, texts):
    stats_df = with_statistics(
        documents(spark, enumerate(texts)).withColumn("lang", lit("en"))
    )
    result_df = apply_quality_rules(
        stats_df,
        calibrate_cutoffs(stats_df, create_small_dataframe(spark, [], LABELS_SCHEMA)),
    )
    assert [row["kept"] for row in collect_rows(result_df, "doc_id")] == [
        False,
        False,
        True,
    ][: len(texts)]
