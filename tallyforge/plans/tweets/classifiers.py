"""Binary text classifiers for detecting disaster tweets."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tallyforge.functions.subwords import MAX_LENGTH
from tallyforge.models.epochs import TrainingResult, train
from tallyforge.models.examples import cached_examples, score_table
from tallyforge.models.logistic import fit_logistic
from tallyforge.models.networks import BagOfTokensClassifier
from tallyforge.operators.columns import assemble_features
from tallyforge.operators.history import build_training_report
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.operators.sampling import TRAIN
from tallyforge.plans.tweets.encoding import EPOCHS, encode, write_training_table
from tallyforge.plans.tweets.features import STATISTICS, with_features
from tallyforge.plans.tweets.inputs import (
    SEED,
    is_labelled,
    load_cleaner,
    load_tweets,
    load_vocabulary,
    with_split,
)
from tallyforge.sources.scratch import materialise, new_scratch_path, write_table
from tallyforge.sources.vocabulary import Vocabulary


def train_text_model(
    tweets: DataFrame,
    cleaner: TextCleaner,
    vocabulary: Vocabulary,
    output_dir: str,
    seed: int = SEED,
    epochs: int = EPOCHS,
    max_length: int = MAX_LENGTH,
) -> TrainingResult:
    """Train a bag-of-tokens classifier on the labelled tweets.

    Tweets are cleaned, split and encoded to ``max_length`` tokens. The examples, vocabulary and
    per-epoch checkpoints are written to ``output_dir``. Rerunning with the same directory resumes
    from the last completed epoch.
    """
    encoded_df = write_training_table(
        tweets, cleaner, vocabulary, output_dir, seed, max_length
    )
    examples_df = encoded_df.selectExpr(
        "tweet_id AS key", "target AS label", "split", "input_ids AS inputs"
    )
    return train(
        examples_df,
        BagOfTokensClassifier.of(vocabulary, width=max_length),
        epochs,
        seed,
        output_dir,
    )


def classify_tweets(
    tweets: DataFrame,
    cleaner: TextCleaner,
    vocabulary: Vocabulary,
    output_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Fit a logistic regression on token presence in the training split and score every tweet.

    Texts are not truncated. The model is saved with its vocabulary. Scores are partitioned by
    split, so predictions for new tweets are in ``scores/split=unlabelled``.
    """
    encoded_df = encode(
        cleaner.clean(with_split(tweets, seed), "tweet_id"), "clean_text", vocabulary
    )
    tokenized_df = materialise(
        encoded_df.select("tweet_id", "target", "split", "piece_ids"), "pieces"
    )
    features_df = _with_token_presence_features(tokenized_df, vocabulary)
    model = fit_logistic_regression(features_df, reg_param=0.05, elastic_net=0.2)
    model.write().overwrite().save(f"{output_dir}/model")
    vocabulary.save(f"{output_dir}/vocabulary")
    scores_df = score_table(features_df, model).drop("raw_prediction")
    return write_table(scores_df, f"{output_dir}/scores", partition_by="split")


def score_tweets(tweets: DataFrame, cleaner: TextCleaner, model_dir: str) -> DataFrame:
    """Score tweets with a model saved by ``classify_tweets``; pass the cleaner used in training."""
    vocabulary = Vocabulary.load(tweets.sparkSession, f"{model_dir}/vocabulary")
    encoded_df = encode(cleaner.clean(tweets, "tweet_id"), "clean_text", vocabulary)
    features_df = _with_token_presence_features(
        encoded_df.select("tweet_id", "piece_ids"), vocabulary
    )
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    return score_table(features_df, model).drop("raw_prediction")


def _with_token_presence_features(
    tokenized_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Replace ``piece_ids`` with ``features``, a binary vector of token presence."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(i) for i in sorted(vocabulary.ids.values())],
        "piece_ids",
        "features",
        binary=True,
    )
    string_ids_df = tokenized_df.withColumn(
        "piece_ids", col("piece_ids").cast("array<string>")
    )
    return vectorizer.transform(string_ids_df).drop("piece_ids")


def fit_logistic_regression(
    tweets: DataFrame, reg_param: float, elastic_net: float = 0.0
):
    """Fit a logistic regression on the ``train`` split to predict ``target`` from ``features``."""
    train_df = tweets.filter(col("split") == TRAIN).withColumnRenamed("target", "label")
    with cached_examples(train_df, "tweet_id") as examples:
        return fit_logistic(examples, reg_param, elastic_net, max_iter=100, tol=1e-4)


def tweet_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the text model for ten epochs and return its loss and accuracy per epoch."""
    return train_text_model(
        load_tweets(spark, data_dir),
        load_cleaner(spark, data_dir),
        load_vocabulary(spark, data_dir),
        new_scratch_path(spark, "text-model"),
    ).history


def text_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the text model's best accuracy and loss over ten epochs."""
    return build_training_report(tweet_training_history(spark, data_dir))


def tweet_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the disaster probability of every tweet, including unlabelled ones."""
    return classify_tweets(
        load_tweets(spark, data_dir),
        load_cleaner(spark, data_dir),
        load_vocabulary(spark, data_dir),
        new_scratch_path(spark, "tweet-scores"),
    )


def tweet_statistics_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled tweets using only the eight statistics, to assess their predictive power."""
    labelled_df = with_split(load_tweets(spark, data_dir).filter(is_labelled()))
    statistics_df = with_features(labelled_df, load_cleaner(spark, data_dir)).fillna(
        {"word_length": 0}
    )
    features_df = assemble_features(statistics_df, STATISTICS)
    features_df = materialise(
        features_df.select("tweet_id", "target", "split", "features"), "statistics"
    )
    scores_df = score_table(
        features_df, fit_logistic_regression(features_df, reg_param=0.001)
    )
    return scores_df.drop("raw_prediction").withColumn(
        "probability", get("probability", 1)
    )
