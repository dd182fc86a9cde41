"""Column expressions for label encoding, linear scoring, activations and loss."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    exp,
    get,
    greatest,
    isnan,
    least,
    lit,
    log,
    when,
)

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-7


def one_hot(label: Column, num_classes: int) -> Column:
    """One-hot encode a label, returning null if it is not a valid class index."""
    indicators = array(*((label == k).cast("double") for k in range(num_classes)))
    return when(label.between(0, num_classes - 1), indicators)


def linear_score(vector: Column, weights: Sequence[float], bias: float) -> Column:
    """Compute ``dot(vector, weights) + bias`` for a short vector, or null if a value is missing.

    The sum is unrolled so Spark can generate code for it; higher-order functions are interpreted.
    """
    terms = (get(vector, i) * float(weight) for i, weight in enumerate(weights))
    return sum(terms, lit(0.0)) + float(bias)


def sigmoid(score: Column) -> Column:
    """Convert a score to the probability of class 1."""
    return 1 / (1 + exp(-score))


def softmax(scores: Sequence[Column]) -> Column:
    """Convert class scores to an array of probabilities with a numerically stable softmax."""
    max_score = greatest(*scores)
    exp_scores = [exp(score - max_score) for score in scores]
    exp_sum = sum(exp_scores[1:], exp_scores[0])
    return when(
        max_score.isNotNull(), array(*(value / exp_sum for value in exp_scores))
    )


def best_class(scores: Column) -> Column:
    """Return the zero-based argmax of an array, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def null_prediction() -> Column:
    """Return a null ``probability``/``prediction`` struct for a model with no training data."""
    return lit(None).cast("struct<probability:array<double>,prediction:int>")


def log_loss(probabilities: Column, label: Column) -> Column:
    """Return ``-ln`` of the clipped true-class probability, or null if it is missing or NaN."""
    prob = get(probabilities, label)
    clipped = least(
        greatest(prob, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )
    return when(prob.isNotNull() & ~isnan(prob), -log(clipped))
