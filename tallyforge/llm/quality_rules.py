"""Quality rules with cutoffs calibrated on labelled documents, using only DataFrame functions.

Each rule has a fixed list of candidate cutoffs, from loose to strict. In each stratum, a cutoff is
certified if an exact binomial test shows that its false rejection rate is below a given limit. The
significance level is divided among all rules and strata (Bonferroni correction). The tests for one
rule's cutoffs are nested, so they need no further correction. The guarantee then holds for all
certified cutoffs simultaneously, so it is safe to choose the one that best separates bad documents
from good ones.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyforge.functions.lookup import evaluate_once
from tallyforge.llm.labelled import get_consistent_labels
from tallyforge.operators.sizing import join_lookup
from tallyforge.sources.scratch import materialise

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MIN_WORDS = 50
_MAX_REPEATED_PERCENT = 50

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


class QualityRule(NamedTuple):
    """Rejects a document if ``measure``, a SQL expression on its statistics, exceeds the cutoff."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


QUALITY_RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", (2, 1, 0.5, 0.3, 0.2, 0.1, 0.05)
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0.9, 0.8, 0.7, 0.5, 0.3)
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0.45, 0.4, 0.3, 0.2)
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", (30, 20, 15, 12, 10, 9, 8)
    ),
    QualityRule(
        "short_words", "try_divide(n_words, word_chars)", (0.8, 0.6, 0.5, 0.4, 0.33)
    ),
)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``STATISTIC_COLUMNS`` and ``base_failed``, computed on the full text without a shuffle.

    Words are delimited by ASCII whitespace. Only lines containing a word are counted, and a word is
    repeated if it is part of a trigram that occurs more than once. The base rule fails if there are
    fewer than 50 words or more than half are repeated. A null or empty text has all-zero statistics
    and fails. Existing columns with these names are replaced; other columns and all rows are kept.
    """
    text = coalesce(col(text_col), lit(""))
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def compute_statistics(parts: Column) -> Column:
        counts = (
            size(parts["words"]),
            length(array_join(parts["words"], "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            regexp_count(text, lit(r"\p{Lu}")),
            size(parts["lines"]),
            size(parts["lines"]) - size(array_distinct(parts["lines"])),
            _repeated_words(parts["words"]),
        )
        return struct(
            *(
                n.cast("bigint").alias(name)
                for name, n in zip(STATISTIC_COLUMNS, counts)
            )
        )

    # Expand through a generator so that downstream filters do not recompute the statistics.
    stats = transform(
        array(struct(words.alias("words"), lines.alias("lines"))), compute_statistics
    )
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    doc_stats = docs.drop(*STATISTIC_COLUMNS).select("*", inline_outer(stats))
    return doc_stats.withColumn(
        "base_failed", (col("n_words") < _MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    doc_stats: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    label_col: str = "quality",
    id_col: str = "doc_id",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    max_false_rejection: float = 0.02,
    error_rate: float = 0.05,
) -> DataFrame:
    """Return the ``cutoff`` for each ``stratum`` and ``rule``, with the counts that certify it.

    ``doc_stats`` is the output of ``with_statistics``; label 1 means good. With probability at
    least ``1 - error_rate``, no rule rejects more than ``max_false_rejection`` of any stratum's
    good documents that pass the base rule, provided the labelled ones are an unbiased sample.

    A rule is omitted from a stratum if there are too few labels to certify it, or if it rejects no
    more bad documents than good ones. Ties go to the loosest cutoff. Null is treated as its own
    stratum. Null, unmatched and conflicting labels are ignored, and rows are deduplicated. Empty
    input returns no cutoffs.
    """
    measures = array(*(expr(rule.measure) for rule in rules)).alias("measures")
    passing_docs = doc_stats.filter(~col("base_failed"))
    doc_measures = passing_docs.select(
        col(id_col).alias("id"), _stratum_key(strata), measures
    )
    holdout = doc_measures.join(
        get_consistent_labels(labels, id_col, label_col), "id"
    ).distinct()

    cutoff_checks = array(
        *(
            struct(
                lit(rule.name).alias("rule"),
                lit(float(cutoff)).alias("cutoff"),
                (col("measures")[rule_index] > cutoff).alias("rejects"),
            )
            for rule_index, rule in enumerate(rules)
            for cutoff in rule.cutoffs
        )
    )
    is_good = col("label") == 1
    is_rejected = col("rejects")
    check_results = holdout.select("stratum", "label", inline(cutoff_checks))
    counts = check_results.groupBy("stratum", "rule", "cutoff").agg(
        count_if(is_good).alias("n_good"),
        count_if(is_good & is_rejected).alias("good_rejected"),
        count_if(~is_good & is_rejected).alias("bad_rejected"),
    )
    counts = materialise(counts, "rule-trials")

    corrected_alpha = error_rate / max(
        counts.select("stratum", "rule").distinct().count(), 1
    )
    gain = col("bad_rejected") - col("good_rejected")
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection)
    # Skip the test at or above the maximum rate: it cannot pass, and the CDF would be expensive.
    below_max_rate = col("good_rejected") < max_false_rejection * col("n_good")
    tested = counts.filter(gain > 0).withColumn(
        "p_value", when(below_max_rate, p_value)
    )
    rank_window = Window.partitionBy("stratum", "rule").orderBy(
        gain.desc(), desc("cutoff")
    )
    ranked = tested.filter(col("p_value") <= corrected_alpha).withColumn(
        "rank", row_number().over(rank_window)
    )
    return materialise(ranked.filter("rank = 1").drop("rank"), "rule-cutoffs")


def apply_quality_rules(
    doc_stats: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``broken_rules`` (failed rule names) and ``kept`` (the base rule and all others pass).

    A measure equal to its cutoff passes, and a stratum without cutoffs has no broken rules.
    Existing columns with these two names are replaced; other columns and all rows are kept.
    """
    # Reuse the two output column names for the join key and cutoffs to avoid name collisions.
    entries = collect_list(struct("rule", "cutoff")).alias("broken_rules")
    cutoffs_by_stratum = cutoffs.groupBy(col("stratum").alias("kept")).agg(entries)
    keyed_docs = doc_stats.withColumn("kept", _stratum_key(strata)).drop("broken_rules")
    joined = join_lookup(keyed_docs, cutoffs_by_stratum, ["kept"], STATISTIC_COLUMNS)
    cutoff_map = map_from_entries("broken_rules")
    checks = (
        when(expr(rule.measure) > cutoff_map[rule.name], rule.name) for rule in rules
    )
    checked_docs = joined.drop("kept").withColumn(
        "broken_rules", array_compact(array(*checks))
    )
    return checked_docs.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = log((trials - k + 1) / k) + math.log(
            probability / (1 - probability)
        )
        log_pmf = acc["term"] + log_ratio
        log_cdf = greatest(acc["total"], log_pmf) + log1p(
            exp(-F.abs(acc["total"] - log_pmf))
        )
        return struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = log1p(lit(-probability)) * trials
    success_counts = F.slice(sequence(lit(0), successes), 2, successes.cast("int"))
    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return aggregate(success_counts, initial, add_term, lambda acc: exp(acc["total"]))


def _stratum_key(strata: Sequence[str]) -> Column:
    return to_json(struct(*strata)).alias("stratum")


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. The key must be the items' primary sort key."""

    def select_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return evaluate_once(sort_array(items), select_adjacent_duplicates)


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, finding candidates by hash and verifying by text."""

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def resolve_trigram(tagged_hash: Column) -> Column:
        position = tagged_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("run"), position.alias("place")
        )

    positions = sequence(lit(0), size(words) - 3)
    tagged_hashes = transform(
        positions, lambda i: shiftleft(xxhash64(*get_trigram(i)), 32) + i
    )
    candidates = _find_duplicates_by_key(
        tagged_hashes, lambda tagged_hash: shiftright(tagged_hash, 32)
    )
    repeat_starts = _find_duplicates_by_key(
        transform(candidates, resolve_trigram), lambda item: item["run"]
    )["place"]
    covered_positions = flatten(
        transform(repeat_starts, lambda i: array(i, i + 1, i + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)
