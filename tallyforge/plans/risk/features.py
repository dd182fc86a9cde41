"""Build the eleven stroke model features from patient records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, isnull, when

from tallyforge.operators.categories import CategoryEncoder, fit_category_indexes
from tallyforge.operators.columns import (
    assemble_features,
    drop_nulls,
    select_features_and_label,
    require_columns,
)
from tallyforge.operators.sampling import random_split
from tallyforge.plans.feeds.loading import load_feed
from tallyforge.sources.feeds import PATIENTS
from tallyforge.sources.scratch import new_scratch_path, write_table
from tallyforge.sources.tables import load_table

SEED = 42
TEST_FRACTION = 0.2
MIN_AGE, MAX_GLUCOSE = 40, 125

NUMERIC_COLUMNS = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi")

# Maps each categorical column to its index column.
CATEGORICAL_COLUMNS = {
    "gender": "gender_vec",
    "ever_married": "married_vec",
    "work_type": "work_vec",
    "residence_type": "residence_vec",
    "smoking_status": "smoking_vec",
}
INPUT_COLUMNS = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
FEATURE_COLUMNS = (*NUMERIC_COLUMNS, "high_risk", *CATEGORICAL_COLUMNS.values())


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``patients`` table."""
    return load_table(spark, data_dir, "patients")


def high_risk_flag(
    min_age: float = MIN_AGE, max_glucose: float = MAX_GLUCOSE
) -> Column:
    """Return 1 if age >= ``min_age`` and glucose <= ``max_glucose``, else 0 (including for nulls).

    The glucose condition may look inverted. See ``risk_flag_cohorts`` for observed stroke rates.
    """
    is_high_risk = (col("age") >= min_age) & (col("avg_glucose_level") <= max_glucose)
    return when(is_high_risk, 1).otherwise(0)


def _any_null(columns: Sequence[str]) -> Column:
    return greatest(*map(isnull, columns))


def encode_patients(
    patients: DataFrame, encoder: CategoryEncoder, key: Sequence[str] = ("patient_id",)
) -> DataFrame:
    """Add ``high_risk``, the five category indexes, ``status`` and, for ``ok`` rows, ``features``.

    A record is ``incomplete`` if an input is null, and ``unseen`` if a category has no index.
    """
    status = (
        when(_any_null(INPUT_COLUMNS), "incomplete")
        .when(_any_null(list(CATEGORICAL_COLUMNS.values())), "unseen")
        .otherwise("ok")
    )
    return (
        encoder.encode(
            require_columns(patients, INPUT_COLUMNS), CATEGORICAL_COLUMNS, key
        )
        .withColumns({"high_risk": high_risk_flag(), "status": status})
        .withColumn("features", when(col("status") == "ok", array(*FEATURE_COLUMNS)))
    )


def store_indexes(patients: DataFrame, indexes_dir: str) -> DataFrame:
    """Fit the category indexes on all patients, including incomplete ones; save and return them."""
    indexes = fit_category_indexes(
        patients, list(CATEGORICAL_COLUMNS)
    ).withColumnRenamed("rows", "patients")
    return write_table(indexes, f"{indexes_dir}/category_indexes")


def load_encoder(spark: SparkSession, indexes_dir: str) -> CategoryEncoder:
    """Load an encoder from the indexes that ``store_indexes`` saved in ``indexes_dir``."""
    return CategoryEncoder(spark.read.parquet(f"{indexes_dir}/category_indexes"))


def publish_features(patients: DataFrame, output_dir: str) -> DataFrame:
    """Write ``category_indexes``, ``features`` and the ``incomplete`` patients; return features."""
    require_columns(patients, ["patient_id", *INPUT_COLUMNS, "stroke"])
    encoder = CategoryEncoder(store_indexes(patients, output_dir))
    write_table(patients.filter(_any_null(INPUT_COLUMNS)), f"{output_dir}/incomplete")
    features = encode_patients(drop_nulls(patients, INPUT_COLUMNS), encoder).select(
        "patient_id", "high_risk", *CATEGORICAL_COLUMNS.values(), "features", "stroke"
    )
    return write_table(features, f"{output_dir}/features")


def encode_new_patients(
    records: DataFrame, indexes_dir: str, output_dir: str
) -> DataFrame:
    """Encode parsed CSV records with saved indexes, writing failed records to ``quarantine``."""
    key = ["file_id", "line_no"]
    encoded = encode_patients(
        records, load_encoder(records.sparkSession, indexes_dir), key
    )
    rejected = encoded.filter(col("status") != "ok").select(*records.columns, "status")
    write_table(rejected, f"{output_dir}/quarantine")
    return encoded.select(*key, "status", "features", "stroke")


def publish_split(patients: DataFrame, output_dir: str, seed: int = SEED) -> DataFrame:
    """Write each patient to ``sets/split=train`` or ``sets/split=test``; return both splits."""
    splits = random_split(patients, "patient_id", TEST_FRACTION, seed)
    return write_table(splits, f"{output_dir}/sets", partition_by="split")


def risk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table, with one row per complete patient record."""
    return publish_features(
        load_patients(spark, data_dir), new_scratch_path(spark, "risk-features")
    )


def risk_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the frequency-ordered indexes of the five categorical columns."""
    return store_indexes(
        load_patients(spark, data_dir), new_scratch_path(spark, "risk-indexes")
    )


def risk_encode_new_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming patients with category indexes fitted on the ``patients`` table."""
    output_dir = new_scratch_path(spark, "new-patients")
    store_indexes(load_patients(spark, data_dir), output_dir)
    return encode_new_patients(
        load_feed(spark, data_dir, PATIENTS).accepted(), output_dir, output_dir
    )


def risk_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's train/test split assignment."""
    splits = publish_split(
        load_patients(spark, data_dir), new_scratch_path(spark, "risk-split")
    )
    return splits.select("patient_id", "stroke", "split")


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's age, glucose level and high-risk flag."""
    flag = high_risk_flag().alias("high_risk")
    return load_patients(spark, data_dir).select(
        "patient_id", "age", "avg_glucose_level", flag
    )


def _with_category_indexes(patients: DataFrame) -> DataFrame:
    encoder = CategoryEncoder(fit_category_indexes(patients, list(CATEGORICAL_COLUMNS)))
    return encoder.encode(patients, CATEGORICAL_COLUMNS, ["patient_id"])


def patient_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's five category indexes; a null category gets a null index."""
    return _with_category_indexes(load_patients(spark, data_dir)).select(
        "patient_id", *CATEGORICAL_COLUMNS.values()
    )


def patient_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector of each complete patient record, without writing any output."""
    flagged = _with_category_indexes(load_patients(spark, data_dir)).withColumn(
        "high_risk", high_risk_flag()
    )
    return assemble_features(
        drop_nulls(flagged, INPUT_COLUMNS), FEATURE_COLUMNS
    ).select("patient_id", "features")


def patient_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and an array of the five numeric inputs for patients who have all five."""
    measurements = load_patients(spark, data_dir).select(
        "patient_id", *NUMERIC_COLUMNS, "stroke"
    )
    return select_features_and_label(
        drop_nulls(measurements, NUMERIC_COLUMNS), "patient_id", "stroke"
    )
