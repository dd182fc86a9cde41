"""Train and save a digit classifier from delivered CSV files, and use it to score files."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.functions.scoring import null_prediction
from tallyforge.models.epochs import train
from tallyforge.models.networks import Perceptron
from tallyforge.operators.sampling import TRAIN
from tallyforge.plans.digits.classifiers import (
    load_network,
    predict_with_network,
    score_images,
)
from tallyforge.plans.digits.tables import (
    EPOCHS,
    SEED,
    is_labelled,
    is_usable,
    validate_images,
    with_split,
)
from tallyforge.plans.feeds.loading import parse_and_quarantine, record_key
from tallyforge.sources.feeds import DIGITS
from tallyforge.sources.scratch import new_scratch_path, write_table
from tallyforge.sources.tables import load_table
from tallyforge.sources.tensors import store_tensors


def _parse_images(lines: DataFrame, output_dir: str) -> DataFrame:
    records = parse_and_quarantine(lines, DIGITS, f"{output_dir}/rejected_lines")
    return records.withColumn("image_id", record_key())


def _score_with_saved_model(
    images: DataFrame, model_dir: str, *extra_columns: str
) -> DataFrame:
    tensors = images.sparkSession.read.parquet(f"{model_dir}/weights")
    prediction = null_prediction()
    if not tensors.isEmpty():
        prediction = predict_with_network(
            col("pixels"), *load_network(tensors), block_rows=1
        )
    return score_images(
        images, prediction, "file_id", "line_no", "label", *extra_columns
    )


def train_and_predict(
    lines: DataFrame,
    output_dir: str,
    seed: int = SEED,
    epochs: int = EPOCHS,
    network: Perceptron = Perceptron(),
    target_accuracy: float | None = None,
) -> DataFrame:
    """Train on the labelled CSV records with augmentation, save the model, and score all images.

    Exactly 10% of the labelled images, rounded up, are held out for validation. Scores use the
    saved ``weights`` on the unaugmented images, and are null if the training set is empty. They are
    partitioned by split, so predictions for unlabelled images are in ``scores/split=unlabelled``.
    Unparseable lines go to ``rejected_lines``, and rows with invalid pixels or labels to
    ``quarantine``. A rerun resumes from the last completed epoch if nothing has changed, and
    otherwise retrains from scratch. Either way it overwrites the weights and the scores.
    """
    images = with_split(
        _parse_images(lines, output_dir), seed, f"{output_dir}/quarantine"
    )
    examples = images.filter(is_labelled()).selectExpr(
        "xxhash64(image_id) AS key",
        "label",
        "split",
        "CAST(pixels AS array<smallint>) AS inputs",
    )
    weights = {}
    if not examples.filter(col("split") == TRAIN).isEmpty():
        weights, _ = train(
            examples,
            network,
            epochs,
            seed,
            output_dir,
            target_accuracy,
            separate_runs=True,
            input_type=np.uint8,
        )
    store_tensors(lines.sparkSession, weights, f"{output_dir}/weights")
    scores = _score_with_saved_model(images, output_dir, "split")
    return write_table(scores, f"{output_dir}/scores", partition_by="split")


def score_lines(lines: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score CSV records with a saved model; write ``scores``, ``rejected_lines`` and ``quarantine``."""
    images = _parse_images(lines, output_dir)
    validate_images(images, f"{output_dir}/quarantine")
    return write_table(
        _score_with_saved_model(images.filter(is_usable()), model_dir),
        f"{output_dir}/scores",
    )


def image_predictions_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for 100 epochs and score every usable delivered image with the saved model."""
    lines = load_table(spark, data_dir, "csv_lines", spread_by=["file_id", "line_no"])
    return train_and_predict(lines, new_scratch_path(spark, "digit-predictions"))
