"""Validate images and build training tables and batches from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, isnull, lit, when

from tallyforge.functions.images import (
    count_invalid_pixels,
    is_valid_image,
    image_validation_error,
    reshape_image,
    scale_pixels,
)
from tallyforge.functions.scoring import one_hot
from tallyforge.models.networks import NUM_CLASSES
from tallyforge.operators.columns import select_columns
from tallyforge.operators.sampling import (
    TRAIN,
    UNLABELLED,
    assign_batches,
    epoch_shuffle,
    exact_split,
    pack_batches,
)
from tallyforge.sources.scratch import materialise, new_scratch_path, write_table
from tallyforge.sources.tables import load_table

SEED = 2
VALIDATION_FRACTION = 0.1
EPOCHS, BATCH_SIZE = 100, 32
_USABLE_STATUSES = ("ok", UNLABELLED)


def load_images(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Load ``digit_images``, by default repartitioned across all cores even if it is small."""
    return load_table(spark, data_dir, "digit_images", ["image_id"] if spread else [])


def load_valid_images(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Load the images that have 784 pixels in the range 0 to 255, regardless of label."""
    return load_images(spark, data_dir, spread).filter(is_valid_image(col("pixels")))


def is_labelled() -> Column:
    """Return whether ``label`` is a digit."""
    return col("label").between(0, NUM_CLASSES - 1)


def is_usable() -> Column:
    """Return whether an image is valid and its label is either a digit or null."""
    return (is_labelled() | isnull("label")) & is_valid_image(col("pixels"))


def validate_images(images: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Return each image's ``status``, ``pixel_count`` and ``bad_pixels``; quarantine rejected rows.

    The pixels are scanned once. The results are materialised so that splits and batches can be
    derived from them without rescanning the pixels.
    """
    pixels = col("pixels")
    label_status = when(isnull("label"), UNLABELLED).when(is_labelled(), "ok")
    checks = {
        "status": coalesce(
            image_validation_error(pixels), label_status, lit("bad_label")
        ),
        "pixel_count": array_size(pixels),
        "bad_pixels": count_invalid_pixels(pixels),
    }
    is_rejected = ~col("status").isin(*_USABLE_STATUSES)
    validated = select_columns(images, ["image_id", "label", "pixels"]).withColumns(
        checks
    )
    results = materialise(
        validated.withColumn("pixels", when(is_rejected, pixels)), "verdicts"
    )
    if quarantine_path:
        write_table(results.filter(is_rejected), quarantine_path)
    return results.drop("pixels")


def with_split(
    images: DataFrame, seed: int = SEED, quarantine_path: str | None = None
) -> DataFrame:
    """Return the valid images whose label is a digit or null, with a ``split`` column.

    Exactly 10% of the labelled images, rounded up, are assigned to the validation split.
    """
    labelled = validate_images(images, quarantine_path).filter(col("status") == "ok")
    split = exact_split(labelled, "image_id", VALIDATION_FRACTION, seed).split
    usable = images.filter(is_usable())
    return usable.withColumn("split", when(is_labelled(), split).otherwise(UNLABELLED))


def publish_training_table(
    images: DataFrame, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Write and return ``examples``: scaled 28x28x1 images with one-hot labels, partitioned by split.

    Rows with invalid pixels or labels go to ``quarantine``. A rerun overwrites both tables.
    """
    usable = with_split(images, seed, f"{output_dir}/quarantine")
    # The partitioned write needs this sort. It is cheaper before reshaping makes rows 8x wider.
    examples = usable.sortWithinPartitions("split").select(
        "image_id",
        "label",
        "split",
        reshape_image(scale_pixels(col("pixels"))).alias("image"),
        one_hot(col("label"), NUM_CLASSES).alias("one_hot"),
    )
    return write_table(examples, f"{output_dir}/examples", partition_by="split")


def build_epoch_batches(
    images: DataFrame,
    seed: int = SEED,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the image ids and labels of each epoch's batches, dropping any final partial batch."""
    labelled = validate_images(images).filter(col("status") == "ok")
    train_count, _, split = exact_split(labelled, "image_id", VALIDATION_FRACTION, seed)
    steps_per_epoch = train_count // batch_size
    return (
        labelled.filter(split == TRAIN)
        .select("image_id", "label")
        .transform(epoch_shuffle, "image_id", epochs, seed)
        .transform(assign_batches, batch_size, steps_per_epoch)
        .transform(
            pack_batches, ["epoch", "batch_id"], image_ids="image_id", labels="label"
        )
        .withColumn("steps_per_epoch", lit(steps_per_epoch).cast("bigint"))
        .select("epoch", "batch_id", "steps_per_epoch", "image_ids", "labels")
    )


def digit_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's validation status, which gives the reason for any rejection."""
    images = load_images(spark, data_dir, spread=False)
    return validate_images(images, new_scratch_path(spark, "image-quarantine")).drop(
        "label"
    )


def image_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable images, scaled and reshaped for training, with one-hot labels and a split."""
    return publish_training_table(
        load_images(spark, data_dir), new_scratch_path(spark, "images")
    )


def digit_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the training images into batches of 32, reshuffled for each of 100 epochs."""
    return build_epoch_batches(load_images(spark, data_dir))


def scaled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each valid image's pixels to the range 0 to 1."""
    scaled = scale_pixels(col("pixels")).alias("pixels")
    return load_valid_images(spark, data_dir).select("image_id", scaled)


def reshaped_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each valid image to 28 rows of 28 pixels with one channel."""
    image = reshape_image(col("pixels")).alias("image")
    return load_valid_images(spark, data_dir).select("image_id", image)


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each image's label; the encoding is null unless the label is a digit."""
    encoded = one_hot(col("label"), NUM_CLASSES).alias("one_hot")
    return load_images(spark, data_dir, spread=False).select(
        "image_id", "label", encoded
    )
