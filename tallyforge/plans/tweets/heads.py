"""A dense softmax classification head over token embeddings from an external text encoder."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, forall, get, isnotnull, size, when

from tallyforge.functions.scoring import best_class, linear_score, softmax
from tallyforge.plans.tweets.classifiers import fit_logistic_regression
from tallyforge.plans.tweets.inputs import SEED, is_labelled, load_tweets, with_split
from tallyforge.sources.scratch import materialise, new_scratch_path
from tallyforge.sources.tables import load_table
from tallyforge.sources.tensors import Weights, load_tensors, store_tensors

HIDDEN_SIZE = 16
KERNEL = "tweet_head/kernel"
BIAS = "tweet_head/bias"


def load_head(
    tensors: DataFrame, width: int = HIDDEN_SIZE, num_classes: int = 3
) -> Weights:
    """Load the classification head's kernel and bias from a tensor table."""
    return load_tensors(tensors, {KERNEL: (width, num_classes), BIAS: (num_classes,)})


def extract_cls_embeddings(states: DataFrame, width: int = HIDDEN_SIZE) -> DataFrame:
    """Return ``tweet_id`` and the first ([CLS]) token's embedding as ``features``.

    The embedding represents the whole text. It is null unless it has exactly ``width`` elements,
    all non-null.
    """
    vector = get("states", 0)
    is_valid = (size(vector) == width) & forall(vector, lambda value: value.isNotNull())
    return states.select(
        "tweet_id", when(is_valid, vector.cast("array<double>")).alias("features")
    )


def apply_head(vectors: DataFrame, head: Weights) -> DataFrame:
    """Replace ``features`` with the head's ``probability`` and ``prediction``; nulls propagate."""
    logits = {
        f"score_{k}": linear_score(col("features"), weights, bias)
        for k, (weights, bias) in enumerate(zip(head[KERNEL].T, head[BIAS]))
    }
    output_cols = {
        "probability": softmax([col(name) for name in logits]),
        "prediction": best_class(array(*logits)),
    }
    return (
        vectors.withColumns(logits).withColumns(output_cols).drop("features", *logits)
    )


def fit_head(
    states: DataFrame, tweets: DataFrame, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit a binary head on the training split, save it as ``weights`` and return its predictions.

    A two-class softmax is equivalent to logistic regression with the logit split symmetrically
    between the classes.
    """
    embeddings = extract_cls_embeddings(states).filter(isnotnull("features")).distinct()
    labels = tweets.filter(is_labelled()).select("tweet_id", "target")
    examples = with_split(
        materialise(labels.join(embeddings, "tweet_id"), "first-vectors"), seed
    )
    model = fit_logistic_regression(examples, reg_param=0.001)
    scales = np.array([-0.5, 0.5])
    head = {
        KERNEL: np.outer(model.coefficients.toArray(), scales),
        BIAS: model.intercept * scales,
    }
    store_tensors(states.sparkSession, head, f"{output_dir}/weights")
    return apply_head(examples, head)


def tweet_head_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tweet's hidden states with the supplied head and deduplicate the results."""
    head = load_head(load_table(spark, data_dir, "layer_weights"))
    return apply_head(
        extract_cls_embeddings(load_table(spark, data_dir, "tweet_states")), head
    ).distinct()


def tweet_head_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a head and return predictions for the labelled tweets that have hidden states."""
    states = load_table(spark, data_dir, "tweet_states")
    tweets = load_tweets(spark, data_dir, spread=False)
    return fit_head(states, tweets, new_scratch_path(spark, "tweet-head"))
