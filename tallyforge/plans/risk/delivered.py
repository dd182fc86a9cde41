"""Score the patients in incoming CSV files with the saved, tuned stroke models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.plans.feeds.loading import parse_and_quarantine
from tallyforge.plans.risk.classifiers import (
    TUNED_MODELS,
    load_best_models,
    store_tuned_models,
    with_model_scores,
)
from tallyforge.plans.risk.features import encode_new_patients, load_patients
from tallyforge.sources.feeds import PATIENTS
from tallyforge.sources.scratch import new_scratch_path, write_table
from tallyforge.sources.tables import load_table

_SCORE_COLUMNS = "file_id line_no model status stroke probability prediction".split()


def score_lines(lines: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Write and return ``scores``, one row per parsed record and tuned model, without retraining.

    Malformed lines go to ``rejected_lines``. Incomplete records and those with an unseen category
    go to ``quarantine`` and get null scores. A rerun overwrites all three tables.
    """
    records = parse_and_quarantine(lines, PATIENTS, f"{output_dir}/rejected_lines")
    encoded = encode_new_patients(records, model_dir, output_dir)
    best_models = load_best_models(lines.sparkSession, model_dir)
    logistic_scores, forest_scores = (
        with_model_scores(encoded, best_models.get(name)).withColumn("model", lit(name))
        for name in TUNED_MODELS
    )
    return write_table(
        logistic_scores.unionByName(forest_scores).select(_SCORE_COLUMNS),
        f"{output_dir}/scores",
    )


def risk_tuned_delivery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save both models on the ``patients`` table, then score the incoming patients."""
    model_dir = new_scratch_path(spark, "tuned-stroke-models")
    store_tuned_models(load_patients(spark, data_dir), model_dir)
    return score_lines(load_table(spark, data_dir, "csv_lines"), model_dir, model_dir)
