"""Input table loaders and the train/validation split shared by all tweet jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyforge.operators.lemmas import TextCleaner
from tallyforge.operators.sampling import UNLABELLED, ExactSplit, exact_split
from tallyforge.sources.tables import load_table
from tallyforge.sources.vocabulary import Vocabulary

SEED = 52
VALIDATION_FRACTION = 0.2


def load_tweets(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Load the ``tweets`` table, by default partitioned across all cores even if it is small."""
    return load_table(spark, data_dir, "tweets", ["tweet_id"] if spread else [])


def load_cleaner(spark: SparkSession, data_dir: str) -> TextCleaner:
    """Build a ``TextCleaner`` from the ``stop_words`` and ``verb_lexicon`` tables."""
    stop_words = load_table(spark, data_dir, "stop_words")
    return TextCleaner(stop_words, load_table(spark, data_dir, "verb_lexicon"))


def load_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load and validate the ``subword_vocab`` table."""
    return Vocabulary(load_table(spark, data_dir, "subword_vocab"))


def is_labelled() -> Column:
    """Return whether ``target`` is a valid label: 1 (disaster) or 0 (non-disaster)."""
    return col("target").isin(0, 1)


def split_labelled(
    tweets: DataFrame, seed: int = SEED, key: str = "tweet_id"
) -> ExactSplit:
    """Hold out exactly 20% of the labelled tweets, rounded up, for validation."""
    return exact_split(tweets.filter(is_labelled()), key, VALIDATION_FRACTION, seed)


def with_split(tweets: DataFrame, seed: int = SEED, key: str = "tweet_id") -> DataFrame:
    """Add a ``split`` column: ``train``, ``validation`` or ``unlabelled``."""
    split = when(is_labelled(), split_labelled(tweets, seed, key).split).otherwise(
        UNLABELLED
    )
    return tweets.withColumn("split", split)
