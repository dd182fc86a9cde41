"""Image augmentation by rotation, zoom and shift: random training transforms and their extremes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit, when

from tallyforge.functions.images import (
    DEFAULT_AUGMENTATION_RANGE,
    AffineTransform,
    random_transform,
    warp_pixels,
)
from tallyforge.functions.lookup import array_literal
from tallyforge.operators.sampling import TRAIN
from tallyforge.plans.digits.tables import (
    SEED,
    is_labelled,
    load_images,
    load_valid_images,
    with_split,
)

# Transforms at the limits of the training augmentation range, by type.
EXTREME_WARPS = {
    "rotate": (AffineTransform(angle=-10.0), AffineTransform(angle=10.0)),
    "zoom": (
        AffineTransform(row_zoom=0.9, col_zoom=1.1),
        AffineTransform(row_zoom=1.1, col_zoom=0.9),
    ),
    "shift": (
        AffineTransform(row_shift=2.8, col_shift=-2.8),
        AffineTransform(row_shift=-2.8, col_shift=2.8),
    ),
}


def _apply_warp(images: DataFrame, warp: Column) -> DataFrame:
    """Replace ``pixels`` with the warped pixels, and add the five warp parameters as columns."""
    param_columns = {
        name: get("_warp", index) for index, name in enumerate(AffineTransform._fields)
    }
    warped = {"pixels": warp_pixels(col("pixels"), col("_warp"))}
    return (
        images.withColumn("_warp", warp)
        .withColumns(param_columns | warped)
        .drop("_warp")
    )


def warp_images(images: DataFrame, warps: Sequence[AffineTransform]) -> DataFrame:
    """Return one scaled variant per valid image and warp."""
    return _apply_warp(
        images, explode(array_literal(list(warps), "array<array<double>>"))
    )


def augment_images(
    images: DataFrame,
    epochs: Sequence[int],
    seed: int = SEED,
    spread: AffineTransform = DEFAULT_AUGMENTATION_RANGE,
) -> DataFrame:
    """Augment valid images according to their ``split``, returning one row per image and epoch.

    Training images get a new random transform per epoch, sampled within ``spread``. Other images
    are only scaled.
    """
    random_warp = random_transform(col("image_id"), col("epoch"), seed, spread)
    warp = when(col("split") == TRAIN, random_warp).otherwise(
        lit(list(AffineTransform()))
    )
    return _apply_warp(images.withColumn("epoch", explode(lit(list(epochs)))), warp)


def _build_extreme_variants(
    spark: SparkSession, data_dir: str, warp_type: str, *param_columns: Column | str
) -> DataFrame:
    variants = warp_images(load_valid_images(spark, data_dir), EXTREME_WARPS[warp_type])
    return variants.select("image_id", *param_columns, "label", "pixels")


def digit_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate every valid image by 10 degrees in each direction."""
    return _build_extreme_variants(spark, data_dir, "rotate", col("angle").cast("int"))


def digit_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretch every valid image by 10% along one axis and shrink it along the other."""
    return _build_extreme_variants(spark, data_dir, "zoom", "row_zoom", "col_zoom")


def digit_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift every valid image both ways along a diagonal by 10% of its side length."""
    return _build_extreme_variants(spark, data_dir, "shift", "row_shift", "col_shift")


def digit_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled images as augmented for the first two training epochs."""
    labelled = with_split(load_images(spark, data_dir).filter(is_labelled()))
    variants = augment_images(labelled, epochs=[1, 2])
    return variants.select(
        "image_id", "epoch", "label", "split", *AffineTransform._fields, "pixels"
    )
