"""Tests for tweet splits, batches, approximate counts and classifier quality on held-out tweets."""

import collections
import math

import numpy as np
import pytest

from tallyforge.plans.tweets import classifiers, encoding, features, heads, inputs
from tallyforge.plans.tweets import sql as expected
from tests.support import pairwise_auc, collect_rows, run_sql


@pytest.fixture(scope="module")
def splits(spark, sample_dir):
    rows = collect_rows(encoding.tweet_exact_split(spark, sample_dir))
    assert {(row["val_rows"], row["train_rows"] + row["val_rows"]) for row in rows} == {
        (sum(row["split"] == "validation" for row in rows), len(rows))
    }
    assert rows[0]["val_rows"] == math.ceil(len(rows) / 5)
    return {row["tweet_id"]: row["split"] for row in rows}


@pytest.fixture(scope="module")
def word_tools(spark, sample_dir):
    return inputs.load_cleaner(spark, sample_dir), inputs.load_vocabulary(
        spark, sample_dir
    )


def validation_accuracy(rows):
    probs = np.array([row["probability"] for row in rows])
    assert np.allclose(probs.sum(axis=1), 1)
    assert [row["prediction"] for row in rows] == probs.argmax(axis=1).tolist()
    return np.mean(
        [r["prediction"] == r["target"] for r in rows if r["split"] == "validation"]
    )


def test_approx_frequent_lemmas_are_within_error_bound(spark, sample_dir):
    exact_counts = collections.defaultdict(collections.Counter)
    for row in run_sql(sample_dir, expected.LEMMA_COUNTS).to_pylist():
        exact_counts[row["target"]][row["lemma"]] = row["occurrences"]
    approx_rows = collect_rows(features.approx_frequent_lemmas(spark, sample_dir))
    for target, counts in exact_counts.items():
        total_words, estimates = counts.total(), {
            r["lemma"]: r for r in approx_rows if r["target"] == target
        }
        assert {
            lemma for lemma, count in counts.items() if count >= total_words / 500
        } <= set(estimates)
        for lemma, row in estimates.items():
            assert row["total_words"] == total_words
            assert (
                abs(row["occurrences"] - counts[lemma])
                <= total_words / 1000
                <= counts[lemma]
            )


def test_training_table_uses_shared_split_and_encoding(spark, sample_dir, splits):
    encoded = run_sql(sample_dir, expected.FIXED_LENGTH_INPUTS).to_pylist()
    encoded_by_id = {row["tweet_id"]: row for row in encoded}
    rows = collect_rows(encoding.text_training_table(spark, sample_dir).drop("target"))
    assert {row["tweet_id"]: row.pop("split") for row in rows} == splits
    assert all(row == encoded_by_id[row["tweet_id"]] for row in rows)


def test_batches_use_tweets_from_matching_split(spark, sample_dir, splits):
    train_ids = {tweet_id for tweet_id, split in splits.items() if split == "train"}
    train_rows = collect_rows(
        encoding.tweet_training_batches(spark, sample_dir), "epoch", "batch_id", "slot"
    )
    assert [
        (row["epoch"], row["batch_id"], row["slot"], row["pass_no"])
        for row in train_rows
    ] == [
        (p // 3200 + 1, p % 3200 // 16, p % 16, p // len(train_ids) + 1)
        for p in range(32_000)
    ]
    assert len({(row["pass_no"], row["tweet_id"]) for row in train_rows}) == 32_000
    assert {row["tweet_id"] for row in train_rows} == train_ids
    assert encoding.tweet_epoch_orders(spark, sample_dir).count() == 10 * len(train_ids)
    val_rows = collect_rows(
        encoding.tweet_validation_batches(spark, sample_dir), "batch_id", "slot"
    )
    assert [row["tweet_id"] for row in val_rows] == sorted(splits.keys() - train_ids)


def test_text_model_generalises(spark, sample_dir, splits):
    (report,) = collect_rows(classifiers.text_model_report(spark, sample_dir))
    assert (report["train_rows"] + report["val_rows"], report["epochs"]) == (
        len(splits),
        10,
    )
    assert report["val_accuracy"] >= 0.72 and report["val_loss"] < 0.65


def test_every_tweet_is_classified(spark, sample_dir, splits):
    rows = collect_rows(classifiers.tweet_classifier_scores(spark, sample_dir))
    assert len(rows) == inputs.load_tweets(spark, sample_dir).count()
    assert all(
        row["split"] == splits.get(row["tweet_id"], "unlabelled") for row in rows
    )
    assert validation_accuracy(rows) >= 0.72


def test_statistics_only_model_meets_auc_threshold(spark, sample_dir):
    scores_df = classifiers.tweet_statistics_model(spark, sample_dir).filter(
        "split = 'validation'"
    )
    assert (
        pairwise_auc(*zip(*scores_df.select("probability", "target").collect())) >= 0.65
    )


def test_classification_head_learns_from_encoder_states(spark, sample_dir):
    rows = collect_rows(heads.tweet_head_fit(spark, sample_dir))
    assert len({row["tweet_id"] for row in rows}) == len(rows)
    assert sum(row["split"] == "validation" for row in rows) == math.ceil(len(rows) / 5)
    assert validation_accuracy(rows) >= 0.68


def test_saved_classifier_reproduces_scores(spark, sample_dir, word_tools, tmp_path):
    tweets_df = inputs.load_tweets(spark, sample_dir)
    before = classifiers.classify_tweets(tweets_df, *word_tools, str(tmp_path))
    after = classifiers.score_tweets(
        tweets_df.drop("target"), word_tools[0], str(tmp_path)
    )
    assert collect_rows(after, "tweet_id") == collect_rows(
        before.select(after.columns), "tweet_id"
    )
