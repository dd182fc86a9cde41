"""Test training on CSV deliveries and scoring new files with saved models, on synthetic data."""

import csv

import numpy as np
import pytest

from tallyforge.cli import main
from tallyforge.functions.images import AffineTransform, make_augmentation_range
from tallyforge.plans.risk.classifiers import build_model_report
from tallyforge.sources.feeds import TWEETS
from tests import made_up
from tests.support import collect_rows


def write_feed_csv(path, feed, rows, labelled=True):
    """Write rows as a feed's CSV file, ending with one deliberately malformed line."""
    fields = [field for field in feed.fields if labelled or not field.optional]
    records = [
        [v for f in fields for v in (row[f.name] if f.is_array else [row.get(f.name)])]
        for row in rows
    ]
    with open(path, "w", newline="") as file:
        header = [name for field in fields for name in field.headers]
        csv.writer(file).writerows([header, *records, ["broken"]])
    return str(path)


def stored(spark, path, *sort_cols):
    return collect_rows(spark.read.parquet(str(path)), *sort_cols)


def get_predictions(rows):
    return [(row["probability"], row["prediction"]) for row in rows]


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def test_saved_tweet_model_reproduces_scores_and_retraining_overwrites_it(
    spark, sample_dir, tmp_path
):
    labelled_rows = [
        row | {"tweet_id": 7}
        for row in made_up.generate_tweets(np.random.default_rng(0))[:201]
    ]
    texts = [
        "The burning FIRE!",
        "burn\nfire",
        "pizza song",
        "pizza song fire flood quake",
        None,
    ]
    unlabelled_path = write_feed_csv(
        tmp_path / "new.csv", TWEETS, [{"text": t} for t in texts], labelled=False
    )
    lookup_tables = {
        "vocabulary": "subword_vocab",
        "stop-words": "stop_words",
        "lexicon": "verb_lexicon",
    }
    options = [
        f"--{option}={sample_dir}/{table}.parquet"
        for option, table in lookup_tables.items()
    ]
    options += ["--unlabelled", unlabelled_path, "--epochs=2", "--max-length=4"]

    def train_and_score(rows):
        path = write_feed_csv(tmp_path / "known.csv", TWEETS, rows)
        main(["text-train-records", path, f"{tmp_path}/model", *options])
        return stored(spark, tmp_path / "model/scores", "line_no")

    scores = train_and_score(labelled_rows)
    assert [
        len(filter_by_split(scores, split)) for split in ("train", "validation")
    ] == [160, 41]
    predictions = get_predictions(filter_by_split(scores, "unlabelled"))
    assert [prediction for _, prediction in predictions[:4]] == [1, 1, 0, 0]
    assert predictions[0] == predictions[1] and predictions[2] == predictions[3]
    assert len(stored(spark, tmp_path / "model/rejected_lines")) == 2
    main(
        [
            "text-score-records",
            unlabelled_path,
            str(tmp_path),
            "--model",
            f"{tmp_path}/model",
        ]
    )
    assert get_predictions(stored(spark, tmp_path / "scores", "line_no")) == predictions

    flipped_scores = filter_by_split(
        train_and_score([row | {"target": 1 - row["target"]} for row in labelled_rows]),
        "unlabelled",
    )
    assert [row["prediction"] for row in flipped_scores[:4]] == [0, 0, 1, 1]
    assert (
        get_predictions(train_and_score([row | {"target": 1} for row in labelled_rows]))
        == [(None, None)] * 206
    )


@pytest.mark.parametrize(
    ("shifts", "pixels"),
    [({"width_shift": 0.25}, (2.8, 7)), ({"height_shift": 0}, (0, 2.8))],
)
def test_width_and_height_shifts_are_configured_independently(shifts, pixels):
    assert make_augmentation_range(**shifts) == AffineTransform(10, 0.1, 0.1, *pixels)
