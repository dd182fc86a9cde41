"""Classifier metrics over tables of predictions, for any number of models at once.

``by`` names the non-null columns that identify a model. Predictions are pre-aggregated before the
shuffle, so skew across models or classes is not a problem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
    stack,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from tallyforge.functions.aggregates import total, sum_columns
from tallyforge.functions.lookup import array_literal
from tallyforge.functions.scoring import best_class, log_loss
from tallyforge.operators.ordered import running_totals
from tallyforge.operators.sizing import join_lookup
from tallyforge.sources.scratch import materialise


def count_outcomes(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``examples`` per model, ``label`` and ``prediction``, skipping nulls in either."""
    valid_rows = predictions.filter(isnotnull("label") & isnotnull("prediction"))
    return valid_rows.groupBy(*by, "label", "prediction").agg(
        count("*").alias("examples")
    )


def confusion_matrix(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each count as a fraction of its label's total and of its prediction's total.

    On the diagonal, where label equals prediction, these are the class's recall and precision.
    """
    examples = col("examples")
    return outcomes.withColumns(
        {
            f"share_of_{axis}": examples
            / F.sum(examples).over(Window.partitionBy(*by, axis))
            for axis in ("label", "prediction")
        }
    )


def weighted_metrics(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``accuracy``, ``weighted_precision`` and ``weighted_f1`` from ``count_outcomes``.

    Classes are weighted by support. A class that is never predicted has precision 0.
    """
    examples = col("examples")
    zero = lit(0).cast("bigint")
    correct = when(col("label") == col("prediction"), examples).otherwise(zero)
    unpivoted = stack(
        lit(2), "label", examples, zero, correct, "prediction", zero, examples, zero
    ).alias("class", "labelled", "predicted", "correct")
    class_counts = (
        outcomes.select(*by, unpivoted)
        .groupBy(*by, "class")
        .agg(*sum_columns("labelled", "predicted", "correct"))
    )
    labelled = col("labelled")
    predicted = col("predicted")
    correct = col("correct")

    def weighted_mean(metric: Column) -> Column:
        return total(labelled * metric) / F.sum(labelled)

    return class_counts.groupBy(*by).agg(
        F.sum(labelled).alias("examples"),
        (F.sum(correct) / F.sum(labelled)).alias("accuracy"),
        weighted_mean(try_divide(correct, predicted)).alias("weighted_precision"),
        weighted_mean(2 * correct / (labelled + predicted)).alias("weighted_f1"),
    )


def with_loss(predictions: DataFrame) -> DataFrame:
    """Add the log ``loss``, which is null where ``probability`` has no valid entry for ``label``.

    The label is a class index or a one-hot array.
    """
    label = col("label")
    if isinstance(predictions.schema["label"].dataType, ArrayType):
        label = best_class(label)
    return predictions.withColumn("loss", log_loss(col("probability"), label))


def cross_entropy(losses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each model's mean loss from ``with_loss``, and count the skipped null losses."""
    return losses.groupBy(*by).agg(
        count("loss").alias("examples"),
        count_if(isnull("loss")).alias("skipped"),
        avg("loss").alias("cross_entropy"),
    )


def build_score_label_pairs(predictions: DataFrame) -> DataFrame:
    """Return the valid binary predictions, with a ``score`` and a ``positive`` flag.

    The score is the probability of class 0, which is treated as the positive class. Using class 1
    for both would give the same ROC AUC.
    """
    score = get("probability", 0)
    is_binary = col("label").isin(0, 1) & (size("probability") == 2)
    valid_rows = predictions.filter(is_binary & (F.abs(score) < float("inf")))
    pairs = valid_rows.withColumns({"score": score, "positive": col("label") == 0})
    return pairs.drop("label", "probability")


def _count_labels_by_score(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    is_positive = col("positive")
    return pairs.groupBy(*by, "score").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )


def _with_cumulative_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add true positives (``hits``) and false positives (``alarms``) at or above each score."""
    terms = {"hits": col("positives"), "alarms": col("negatives")}
    return running_totals(
        scores.withColumn("depth", -col("score")), ["depth"], terms, by
    )


def _auc_expr() -> Column:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(col("negatives") * (col("hits") - col("positives") / 2))
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(concordant_pairs, total_pairs).alias("roc_auc")


def roc_curve(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tpr`` and ``fpr`` at every distinct score of each model, without binning."""
    scores = materialise(_count_labels_by_score(pairs, by), "scores")
    totals = scores.groupBy(*by).agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    return join_lookup(
        _with_cumulative_counts(scores, by), totals, by, spread_by=["score"]
    ).select(
        *scores.columns,
        try_divide("hits", "all_positives").alias("tpr"),
        try_divide("alarms", "all_negatives").alias("fpr"),
    )


def roc_auc(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each model's exact ROC AUC, which is null if only one class is present."""
    scores = materialise(_count_labels_by_score(pairs, by), "scores")
    return (
        _with_cumulative_counts(scores, by)
        .groupBy(*by)
        .agg(*sum_columns("positives", "negatives"), _auc_expr())
    )


def approx_roc_auc(
    pairs: DataFrame, by: Sequence[str], points: int = 1000
) -> DataFrame:
    """Approximate the ROC AUC from ``points`` evenly spaced quantiles of each class's scores.

    Quantiles adapt to clustered or tied scores. The error in each class's distribution is at most
    0.6 / ``points``, and the error in the AUC is at most the sum of the two.
    """
    quantile_levels = array_literal(
        [(i + 0.5) / points for i in range(points)], "array<double>"
    )
    class_quantiles = pairs.groupBy(*by, "positive").agg(
        count("*").alias("examples"),
        percentile_approx("score", quantile_levels, 10 * points).alias("quantiles"),
    )
    model_window = Window.partitionBy(*by)
    is_positive = col("positive")
    totals = {
        name: F.sum(when(in_class, col("examples")).otherwise(0)).over(model_window)
        for name, in_class in (
            ("all_positives", is_positive),
            ("all_negatives", ~is_positive),
        )
    }
    approx_pairs = class_quantiles.withColumns(totals).withColumn(
        "score", explode("quantiles")
    )
    return (
        _count_labels_by_score(approx_pairs, [*by, *totals])
        .withColumn(
            "hits", F.sum("positives").over(model_window.orderBy(desc("score")))
        )
        .groupBy(*by, *totals)
        .agg(_auc_expr())
        .toDF(*by, "positives", "negatives", "roc_auc")
    )
