"""Compute evaluation metrics for each model from its logged predictions.

Rows with the same prediction id are exact duplicates. Each job first projects the few values it
needs, then deduplicates on those with ``distinct``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators import metrics
from tallyforge.operators.columns import select_columns
from tallyforge.sources.scratch import write_table
from tallyforge.sources.tables import load_table

_MODEL_KEY = ["model_name"]
_PREDICTION_COLUMNS = ["prediction_id", *_MODEL_KEY, "label"]


def count_logged_outcomes(log: DataFrame) -> DataFrame:
    """Count predictions per model, label and predicted class."""
    predictions = select_columns(log, [*_PREDICTION_COLUMNS, "prediction"])
    return metrics.count_outcomes(predictions.distinct(), _MODEL_KEY)


def compute_logged_losses(log: DataFrame) -> DataFrame:
    """Compute the loss of each prediction."""
    losses = metrics.with_loss(
        select_columns(log, [*_PREDICTION_COLUMNS, "probability"])
    )
    return losses.drop("label", "probability").distinct()


def extract_logged_scores(log: DataFrame) -> DataFrame:
    """Return the score and positive-class flag of every valid binary prediction."""
    return metrics.build_score_label_pairs(
        select_columns(log, [*_PREDICTION_COLUMNS, "probability"])
    ).distinct()


def publish_evaluation(log: DataFrame, output_dir: str) -> None:
    """Write ``confusion_matrix``, ``metrics``, ``cross_entropy``, ``roc_curve`` and ``roc_auc``."""
    matrix = metrics.confusion_matrix(count_logged_outcomes(log), _MODEL_KEY)
    matrix = write_table(matrix, f"{output_dir}/confusion_matrix")
    write_table(metrics.weighted_metrics(matrix, _MODEL_KEY), f"{output_dir}/metrics")
    write_table(
        metrics.cross_entropy(compute_logged_losses(log), _MODEL_KEY),
        f"{output_dir}/cross_entropy",
    )
    write_table(
        metrics.roc_curve(extract_logged_scores(log), _MODEL_KEY),
        f"{output_dir}/roc_curve",
    )
    write_table(
        metrics.roc_auc(extract_logged_scores(log), _MODEL_KEY), f"{output_dir}/roc_auc"
    )


def _load_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prediction_log")


def eval_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per model, true class and predicted class."""
    return metrics.confusion_matrix(
        count_logged_outcomes(_load_prediction_log(spark, data_dir)), _MODEL_KEY
    )


def eval_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted precision and weighted F1 for each model."""
    return metrics.weighted_metrics(
        count_logged_outcomes(_load_prediction_log(spark, data_dir)), _MODEL_KEY
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of correct predictions for each model."""
    return eval_weighted_metrics(spark, data_dir).select(*_MODEL_KEY, "accuracy")


def model_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, weighted by class support."""
    return eval_weighted_metrics(spark, data_dir).select(
        *_MODEL_KEY, "weighted_precision"
    )


def model_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted F1, the metric used for hyperparameter tuning."""
    return eval_weighted_metrics(spark, data_dir).select(*_MODEL_KEY, "weighted_f1")


def eval_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy of each model's class probabilities."""
    return metrics.cross_entropy(
        compute_logged_losses(_load_prediction_log(spark, data_dir)), _MODEL_KEY
    )


def roc_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and labels used to build the ROC curves."""
    return extract_logged_scores(_load_prediction_log(spark, data_dir))


def eval_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each binary classifier."""
    return metrics.roc_curve(roc_inputs(spark, data_dir), _MODEL_KEY)


def eval_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each binary classifier."""
    return metrics.roc_auc(roc_inputs(spark, data_dir), _MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary classifier's ROC AUC to within 0.002 from a fixed-size sketch."""
    return metrics.approx_roc_auc(roc_inputs(spark, data_dir), _MODEL_KEY)
