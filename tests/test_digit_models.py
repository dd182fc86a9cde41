"""Check image splits, augmentation and batching by direct calculation, and test model accuracy."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, reverse

from tallyforge.functions.images import AffineTransform, make_augmentation_range
from tallyforge.plans.digits import classifiers, tables, warps
from tallyforge.sources.tables import load_table
from tests.support import collect_rows


@pytest.fixture(scope="module")
def pixels(spark, sample_dir):
    return dict(
        tables.load_images(spark, sample_dir).select("image_id", "pixels").collect()
    )


@pytest.fixture(scope="module")
def training_table(spark, sample_dir):
    return {
        row["image_id"]: row
        for row in collect_rows(tables.image_training_table(spark, sample_dir))
    }


def test_training_table_is_scaled_reshaped_and_split(training_table, pixels):
    labelled_rows = [row for row in training_table.values() if row["label"] is not None]
    assert sum(row["split"] == "validation" for row in labelled_rows) == math.ceil(
        len(labelled_rows) / 10
    )
    assert all(
        row["one_hot"] == np.eye(10)[row["label"]].tolist() for row in labelled_rows
    )
    for image_id, row in training_table.items():
        assert np.array_equal(
            row["image"], np.reshape(pixels[image_id], (28, 28, 1)) / 255
        )
        assert (
            (row["split"] == "unlabelled")
            == (row["label"] is None)
            == (row["one_hot"] is None)
        )


def test_augmented_images_match_sampled_transforms(
    spark, sample_dir, training_table, pixels
):
    rows = collect_rows(warps.digit_augment(spark, sample_dir))
    assert len(rows) == 2 * sum(
        row["label"] is not None for row in training_table.values()
    )
    r, c = np.indices((28, 28)).reshape(2, -1) - 13.5
    for row in rows:
        assert row["split"] == training_table[row["image_id"]]["split"]
        transform = AffineTransform(*(row[name] for name in AffineTransform._fields))
        assert (transform == AffineTransform()) == (row["split"] == "validation")
        coords = (
            transform.row_zoom * r
            + transform.row_shift
            + 1j * (transform.col_zoom * c + transform.col_shift)
        )
        coords *= np.exp(1j * math.radians(transform.angle))
        row_weights, col_weights = (
            np.maximum(
                1 - abs((13.5 + offsets).clip(0, 27)[:, None] - np.arange(28)), 0
            )
            for offsets in (coords.real, coords.imag)
        )
        expected = (
            (row_weights @ np.reshape(pixels[row["image_id"]], (28, 28))) * col_weights
        ).sum(axis=1)
        assert abs(expected / 255 - row["pixels"]).max() <= 5.01e-7


def test_epoch_batches_are_full_and_contain_only_training_images(
    spark, sample_dir, training_table
):
    train_labels = {
        key: row["label"]
        for key, row in training_table.items()
        if row["split"] == "train"
    }
    steps_per_epoch = len(train_labels) // 32
    rows = collect_rows(
        tables.digit_epoch_batches(spark, sample_dir), "epoch", "batch_id"
    )
    assert [
        (row["epoch"], row["batch_id"], row["steps_per_epoch"]) for row in rows
    ] == list(
        itertools.product(range(1, 101), range(steps_per_epoch), [steps_per_epoch])
    )
    assert all(
        row["labels"] == [train_labels[key] for key in row["image_ids"]] for row in rows
    )
    assert len(
        {(row["epoch"], key) for row in rows for key in row["image_ids"]}
    ) == 32 * len(rows)
    assert len({tuple(row["image_ids"]) for row in rows}) == len(rows)


def test_convnet_matches_reference_forward_pass(spark, sample_dir, pixels):
    weights = classifiers.load_convnet(load_table(spark, sample_dir, "layer_weights"))
    rows = collect_rows(classifiers.digit_convnet_scores(spark, sample_dir))
    assert len(rows) == tables.load_valid_images(spark, sample_dir).count()
    for row in rows:
        x = np.reshape(pixels[row["image_id"]], (28, 28, 1)) / 255
        for layer, output_size in enumerate([26, 24, 12, 10, 8, 4, 1], 1):
            w = {
                name.split("/")[2]: v
                for name, v in weights.items()
                if f"/{layer}/" in name
            }
            kernel_size, stride = len(w["kernel"]), 2 if layer in (3, 6) else 1
            x = np.pad(x, [(1, 2), (1, 2), (0, 0)]) if stride == 2 else x
            offsets = itertools.product(
                range(0, output_size * stride, stride), repeat=2
            )
            conv = [
                np.tensordot(
                    x[r : r + kernel_size, c : c + kernel_size], w["kernel"], 3
                )
                for r, c in offsets
            ]
            x = np.maximum(
                np.reshape(conv, (output_size, output_size, -1)) + w["bias"], 0
            )
            x = (
                w["gamma"] * (x - w["mean"]) / np.sqrt(w["variance"] + 0.001)
                + w["beta"]
            )
        exp_logits = np.exp(
            x.ravel() @ weights["convnet/dense/kernel"] + weights["convnet/dense/bias"]
        )
        assert np.allclose(
            row["probability"], exp_logits / exp_logits.sum(), rtol=1e-9, atol=0
        )
        assert row["prediction"] == exp_logits.argmax()


def test_classifier_generalises_and_scores_duplicate_images_identically(
    spark, sample_dir
):
    images_df = tables.load_images(spark, sample_dir).drop("label")
    rows = collect_rows(
        classifiers.digit_classifier_scores(spark, sample_dir).join(
            images_df, "image_id"
        )
    )
    assert {row["split"] for row in rows} == {"train", "validation", "unlabelled"}
    is_correct = [
        row["prediction"] == row["label"]
        for row in rows
        if row["split"] == "validation"
    ]
    assert np.mean(is_correct) >= 0.75
    probability_by_image = {tuple(row["pixels"]): row["probability"] for row in rows}
    assert all(
        row["probability"] == probability_by_image[tuple(row["pixels"])] for row in rows
    )


def test_augmentation_respects_custom_range(spark, sample_dir):
    images_df = tables.load_valid_images(spark, sample_dir).withColumn(
        "split", lit("train")
    )
    augmented_df = warps.augment_images(
        images_df, [1], spread=make_augmentation_range(rotation=40, zoom=0, shift=0.5)
    )
    deltas = (
        np.array(augmented_df.select(*AffineTransform._fields).collect())
        - AffineTransform()
    )
    assert abs(deltas).max(axis=0) == pytest.approx([39, 0, 0, 13.5, 13.5], rel=0.04)


def test_image_training_resumes_from_checkpoint_and_rejects_changed_pixels(
    spark, sample_dir, tmp_path
):
    def train_and_get_history(images_df, run_name, epochs):
        model = classifiers.train_image_model(
            images_df, f"{tmp_path}/{run_name}", epochs=epochs
        )
        return collect_rows(model.history)

    images_df = tables.load_images(spark, sample_dir, spread=False)
    uninterrupted_history = train_and_get_history(images_df, "unbroken", 3)
    assert train_and_get_history(images_df, "broken", 1) == uninterrupted_history[:1]
    assert train_and_get_history(images_df, "broken", 3) == uninterrupted_history
    with pytest.raises(ValueError, match="another network, seed or set of examples"):
        train_and_get_history(
            images_df.withColumn("pixels", reverse("pixels")), "broken", 3
        )


def test_image_model_report_covers_100_epochs(spark, sample_dir):
    (report,) = collect_rows(classifiers.image_model_report(spark, sample_dir))
    assert report["val_rows"] == math.ceil(
        (report["train_rows"] + report["val_rows"]) / 10
    )
    assert report["epochs"] == 100 and report["val_accuracy"] >= 0.75
