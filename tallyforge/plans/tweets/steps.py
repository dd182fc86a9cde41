"""Standalone queries for inspecting the output of each tweet preprocessing step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.functions import text
from tallyforge.operators.columns import cast_to_string, fill_nulls
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.plans.tweets.encoding import ENCODED_COLUMNS, encoded_tweets
from tallyforge.plans.tweets.features import with_features
from tallyforge.plans.tweets.inputs import load_cleaner, load_tweets
from tallyforge.sources.tables import load_table


def _select_from_raw(
    spark: SparkSession, data_dir: str, alias: str, expr: Column
) -> DataFrame:
    return filled_tweets(spark, data_dir).select("tweet_id", expr.alias(alias))


def _select_statistic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    features = with_features(
        load_tweets(spark, data_dir), load_cleaner(spark, data_dir)
    )
    return features.select("tweet_id", name)


def _apply_cleaner(
    spark: SparkSession, data_dir: str, cleaner: TextCleaner
) -> DataFrame:
    tweets = filled_tweets(spark, data_dir)
    words = text.plain_words(col("text"))
    return cleaner.rewrite(tweets, "tweet_id", words, "words").select(
        "tweet_id", "words"
    )


def filled_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tweets and replace null keywords, locations and texts with empty strings."""
    return fill_nulls(load_tweets(spark, data_dir, spread=False))


def tweets_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each tweet's text and label to non-null strings."""
    tweets = load_tweets(spark, data_dir, spread=False).select(
        "tweet_id", "text", "target"
    )
    return cast_to_string(tweets, ["text", "target"])


def decoded_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode URL-encoded spaces in each tweet's keyword."""
    return _select_from_raw(
        spark, data_dir, "keyword", text.decode_keyword(col("keyword"))
    )


def texts_without_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip ASCII punctuation from each tweet."""
    return _select_from_raw(
        spark, data_dir, "text", text.strip_punctuation(col("text"))
    )


def lowercase_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tweet to lowercase."""
    return _select_from_raw(spark, data_dir, "text", text.lowercase(col("text")))


def raw_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tweet on whitespace."""
    return _select_from_raw(spark, data_dir, "words", text.split_words(col("text")))


def words_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's normalised words with stop words removed."""
    stop_words = load_table(spark, data_dir, "stop_words")
    return _apply_cleaner(spark, data_dir, TextCleaner(stop_words=stop_words))


def words_as_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's normalised words, including stop words, with verbs lemmatised."""
    lexicon = load_table(spark, data_dir, "verb_lexicon")
    return _apply_cleaner(spark, data_dir, TextCleaner(lexicon=lexicon))


def char_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters in each cleaned tweet."""
    return _select_statistic(spark, data_dir, "chars")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each cleaned tweet."""
    return _select_statistic(spark, data_dir, "words")


def unique_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words in each cleaned tweet."""
    return _select_statistic(spark, data_dir, "unique_words")


def word_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of characters per word in each cleaned tweet."""
    return _select_statistic(spark, data_dir, "word_length")


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs in each cleaned tweet."""
    return _select_statistic(spark, data_dir, "url")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hashtags in each raw tweet."""
    return _select_from_raw(
        spark, data_dir, "hashtag", text.count_hashtags(col("text"))
    )


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions in each raw tweet."""
    return _select_from_raw(
        spark, data_dir, "mention", text.count_mentions(col("text"))
    )


def question_mark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the question marks in each raw tweet."""
    return _select_from_raw(
        spark, data_dir, "question", text.count_question_marks(col("text"))
    )


def cleaned_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned tweet as WordPiece IDs, without truncation."""
    return encoded_tweets(spark, data_dir).select("tweet_id", "piece_ids")


def fixed_length_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fixed-length encoder input arrays for each cleaned tweet."""
    return encoded_tweets(spark, data_dir).select("tweet_id", *ENCODED_COLUMNS)
