"""Summaries of training histories: tables of loss and accuracy with one row per epoch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnan, struct

from tallyforge.functions.aggregates import nan_to_null
from tallyforge.operators.columns import round_numeric

_BEST_METRIC_AGGS = {
    "accuracy": F.max,
    "val_accuracy": F.max,
    "loss": F.min,
    "val_loss": F.min,
}


def aggregate_best_metrics(
    history: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the number of ``epochs``, the highest accuracies and the lowest losses, ignoring NaN.

    Each metric is aggregated independently, so the four may come from different epochs.
    """
    return history.groupBy(*group_by).agg(
        count_distinct("epoch").cast("int").alias("epochs"),
        *(
            agg_fn(nan_to_null(col(name))).alias(name)
            for name, agg_fn in _BEST_METRIC_AGGS.items()
        ),
    )


def build_training_report(history: DataFrame) -> DataFrame:
    """Summarise a finished run in one row: dataset sizes and best metrics, to four decimals."""
    return round_numeric(aggregate_best_metrics(history, ["train_rows", "val_rows"]), 4)


def select_best_runs(history: DataFrame) -> DataFrame:
    """Return the candidate run count and the epoch with the best ``val_accuracy`` per ``sweep_id``.

    Ties are broken by lowest ``run_id``, then lowest ``epoch``.
    """
    accuracy = col("val_accuracy")
    sort_key = struct(
        (-accuracy).alias("rank"), "run_id", "epoch", "val_accuracy", "val_loss"
    )
    return (
        history.filter(accuracy.isNotNull() & ~isnan(accuracy))
        .groupBy("sweep_id")
        .agg(
            count_distinct("run_id").alias("candidates"),
            F.min(sort_key).alias("winner"),
        )
        .select("sweep_id", "candidates", "winner.*")
        .drop("rank")
    )
