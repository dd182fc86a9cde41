"""Train digit classifiers on augmented images, and score with trained or pretrained weights."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, inline, lit

from tallyforge.functions.aggregates import fraction_where
from tallyforge.functions.images import MAX_PIXEL_VALUE, NUM_PIXELS, warp_pixels
from tallyforge.functions.lookup import array_literal
from tallyforge.functions.matrices import classify, apply_in_batches
from tallyforge.functions.scoring import log_loss
from tallyforge.models.convnet import Convnet
from tallyforge.models.epochs import TrainingResult, train
from tallyforge.models.networks import NUM_CLASSES, Perceptron
from tallyforge.operators.history import build_training_report
from tallyforge.plans.digits.tables import (
    EPOCHS,
    SEED,
    is_labelled,
    load_images,
    load_valid_images,
    with_split,
)
from tallyforge.plans.digits.warps import EXTREME_WARPS
from tallyforge.sources.scratch import new_scratch_path, write_table
from tallyforge.sources.tables import load_table
from tallyforge.sources.tensors import Weights, list_shapes, load_tensors, store_tensors

_HEAD_TENSORS = {
    "digit_head/kernel": (NUM_PIXELS, NUM_CLASSES),
    "digit_head/bias": (NUM_CLASSES,),
}

# Scores within this tolerance are tied, so summation order never affects the predicted class.
_TIE_TOLERANCE = 1e-9


def load_head(tensors: DataFrame) -> Weights:
    """Load the dense layer that maps pixels to digit classes from a tensor table."""
    return load_tensors(tensors, _HEAD_TENSORS)


def load_convnet(tensors: DataFrame) -> Weights:
    """Load the convolutional network's weights, raising an error if they are invalid."""
    weights = load_tensors(tensors, Convnet.tensor_shapes())
    for name, values in weights.items():
        if name.endswith("/variance") and (values < 0).any():
            raise ValueError(f"tensor {name} has negative values")
    return weights


def load_network(tensors: DataFrame) -> tuple[Perceptron | Convnet, Weights]:
    """Load the perceptron from a tensor table, falling back to the convolutional network."""
    if hidden_shape := list_shapes(tensors, "hidden/").get("hidden/bias"):
        network = Perceptron(hidden=hidden_shape[0])
        return network, load_tensors(tensors, network.tensor_shapes())
    return Convnet(), load_convnet(tensors)


def predict_with_head(
    pixels: Column, head: Weights, full_ink: float = MAX_PIXEL_VALUE
) -> Column:
    """Return a struct of the dense layer's ``probability`` and ``prediction`` for a valid image."""
    kernel, bias = (head[name] for name in _HEAD_TENSORS)

    def compute_scores(images: np.ndarray) -> np.ndarray:
        return apply_in_batches(
            lambda batch: (batch / full_ink) @ kernel + bias, 128, images
        )

    return classify(pixels, NUM_PIXELS, compute_scores, _TIE_TOLERANCE)


def predict_with_network(
    pixels: Column, network: Perceptron | Convnet, weights: Weights, block_rows: int = 8
) -> Column:
    """Compute a network's ``probability`` and ``prediction`` for a valid image, in float64.

    Rounding in a matrix product depends on a row's position in the batch. Setting ``block_rows``
    to 1 is slower, but gives identical images identical scores.
    """
    weights_f64 = {name: values.astype(np.float64) for name, values in weights.items()}

    def compute_scores(images: np.ndarray) -> np.ndarray:
        return apply_in_batches(
            lambda batch: network.scores(weights_f64, batch / MAX_PIXEL_VALUE),
            block_rows,
            images,
        )

    return classify(pixels, NUM_PIXELS, compute_scores)


def score_images(images: DataFrame, model_output: Column, *columns: str) -> DataFrame:
    """Select ``columns``, then the ``probability`` and ``prediction`` from ``model_output``."""
    return images.select(*columns, model_output.alias("answer")).select(
        *columns, "answer.*"
    )


def _fit_network(
    images: DataFrame,
    network: Perceptron,
    epochs: int,
    seed: int,
    output_dir: str,
    target_accuracy: float | None,
) -> TrainingResult:
    examples = images.filter(is_labelled()).selectExpr(
        "image_id AS key", "label", "split", "CAST(pixels AS array<smallint>) AS inputs"
    )
    trained = train(
        examples,
        network,
        epochs,
        seed,
        output_dir,
        target_accuracy,
        input_type=np.uint8,
    )
    store_tensors(images.sparkSession, trained.weights, f"{output_dir}/weights")
    return trained


def train_image_model(
    images: DataFrame,
    output_dir: str,
    seed: int = SEED,
    epochs: int = EPOCHS,
    network: Perceptron = Perceptron(),
    target_accuracy: float | None = None,
) -> TrainingResult:
    """Train a network on a new augmentation of each training image per epoch.

    Writes the ``quarantine``, per-epoch checkpoints and the final ``weights`` to ``output_dir``.
    Rerunning with the same directory resumes from the last completed epoch.
    """
    valid_images = with_split(images, seed, f"{output_dir}/quarantine")
    return _fit_network(
        valid_images, network, epochs, seed, output_dir, target_accuracy
    )


def classify_digits(
    images: DataFrame,
    output_dir: str,
    seed: int = SEED,
    epochs: int = EPOCHS,
    network: Perceptron = Perceptron(),
    target_accuracy: float | None = None,
) -> DataFrame:
    """Train as ``train_image_model`` does, then score all valid images without augmentation.

    The output is partitioned by split, so scores for new images are in ``scores/split=unlabelled``.
    """
    valid_images = with_split(images, seed, f"{output_dir}/quarantine")
    trained = _fit_network(
        valid_images, network, epochs, seed, output_dir, target_accuracy
    )
    model_output = predict_with_network(
        col("pixels"), network, trained.weights, block_rows=1
    )
    scores = score_images(valid_images, model_output, "image_id", "label", "split")
    return write_table(scores, f"{output_dir}/scores", partition_by="split")


def evaluate_on_warped_images(images: DataFrame, head: Weights) -> DataFrame:
    """Compute a dense layer's accuracy and loss per warp type, including an unwarped baseline.

    The images must be valid and labelled.
    """
    pixels = col("pixels")
    extremes = [
        {"warp": kind, "settings": warp}
        for kind, warps in EXTREME_WARPS.items()
        for warp in warps
    ]
    variants = inline(
        array_literal(extremes, "array<struct<warp:string,settings:array<double>>>")
    )
    # Nesting runs the warp and the layer in one Python call, so warped pixels never reach the JVM.
    warped_output = predict_with_head(
        warp_pixels(pixels, col("settings")), head, full_ink=1
    )
    warped_scores = score_images(
        images.select("*", variants), warped_output, "warp", "label"
    )
    unwarped = images.withColumn("warp", lit("none"))
    return (
        score_images(unwarped, predict_with_head(pixels, head), "warp", "label")
        .union(warped_scores)
        .groupBy("warp")
        .agg(
            count("*").alias("examples"),
            fraction_where(col("prediction") == col("label")).alias("accuracy"),
            avg(log_loss(col("probability"), col("label"))).alias("cross_entropy"),
        )
    )


def digit_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the digit network for 100 epochs and return its loss and accuracy per epoch."""
    output_dir = new_scratch_path(spark, "digit-model")
    return train_image_model(
        load_images(spark, data_dir, spread=False), output_dir
    ).history


def image_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the digit network's best accuracy and loss over 100 epochs."""
    return build_training_report(digit_training_history(spark, data_dir))


def digit_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digit probabilities for every valid image, including unlabelled ones."""
    images = load_images(spark, data_dir, spread=False)
    return classify_digits(images, new_scratch_path(spark, "digit-scores"))


def digit_convnet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every valid image with the pretrained convolutional network."""
    weights = load_convnet(load_table(spark, data_dir, "layer_weights"))
    model_output = predict_with_network(col("pixels"), Convnet(), weights)
    return score_images(load_valid_images(spark, data_dir), model_output, "image_id")


def digit_head_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every valid image with the pretrained dense layer."""
    model_output = predict_with_head(
        col("pixels"), load_head(load_table(spark, data_dir, "layer_weights"))
    )
    images = load_valid_images(spark, data_dir, spread=False)
    return score_images(images, model_output, "image_id", "label")


def digit_warp_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained dense layer's robustness to each type of training warp."""
    head = load_head(load_table(spark, data_dir, "layer_weights"))
    return evaluate_on_warped_images(
        load_valid_images(spark, data_dir).filter(is_labelled()), head
    )
