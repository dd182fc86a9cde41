"""Tweet text cleaning and extraction of eight text statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    lit,
    stack,
    when,
)

from tallyforge.functions import text
from tallyforge.operators.columns import (
    apply_scalar,
    drop_nulls,
    fill_nulls,
    require_columns,
)
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.operators.sizing import sketch_merge_salt
from tallyforge.plans.tweets.inputs import is_labelled, load_cleaner, load_tweets
from tallyforge.sources.csv_files import read_written_csv, write_csv
from tallyforge.sources.feeds import TWEETS
from tallyforge.sources.scratch import new_scratch_path, write_table
from tallyforge.sources.tables import SCHEMAS, load_table

STATISTICS = "chars words unique_words word_length hashtag mention question url".split()
FEATURE_COLUMNS = [
    "tweet_id",
    "keyword",
    "location",
    "clean_text",
    "target",
    *STATISTICS,
]
_TEXT_COLUMNS = {"raw": "text", "clean": "clean_text"}


def with_features(
    tweets: DataFrame, cleaner: TextCleaner, count_on: str = "raw"
) -> DataFrame:
    """Fill null strings, decode the keyword, and add ``clean_text`` and the ``STATISTICS`` columns.

    Cleaning strips ``#``, ``@`` and ``?``, so hashtags, mentions and question marks are counted on
    the raw text unless ``count_on`` is ``clean``. The other five statistics use the cleaned text.
    """
    cleaned = cleaner.clean(
        fill_nulls(require_columns(tweets, TWEETS.columns)), "tweet_id"
    )
    clean_text = col("clean_text")
    clean_words = col("clean_words")
    char_count = text.count_chars(clean_text)
    word_count = text.count_words(clean_words)
    return cleaned.withColumns(
        {
            "keyword": text.decode_keyword(col("keyword")),
            "chars": char_count,
            "words": word_count,
            "unique_words": text.count_unique_words(clean_words),
            "word_length": text.avg_word_length(char_count, word_count),
        }
        | text.entity_counts(col(_TEXT_COLUMNS[count_on]))
        | {"url": text.count_urls(clean_text)}
    )


def write_features(
    tweets: DataFrame, stop_words: DataFrame, lexicon: DataFrame | None, output_dir: str
) -> DataFrame:
    """Overwrite and return the ``features`` table for labelled and unlabelled tweets."""
    features = with_features(tweets, TextCleaner(stop_words, lexicon))
    return write_table(features.select(FEATURE_COLUMNS), f"{output_dir}/features")


def export_csv(tweets: DataFrame, output_dir: str) -> DataFrame:
    """Write tweets as CSV, overwriting any existing output, and read them back."""
    write_csv(tweets.select(TWEETS.columns), output_dir)
    return read_written_csv(tweets.sparkSession, output_dir, SCHEMAS["tweets"])


def text_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with each tweet's cleaned text and statistics."""
    return write_features(
        load_tweets(spark, data_dir),
        load_table(spark, data_dir, "stop_words"),
        load_table(spark, data_dir, "verb_lexicon"),
        new_scratch_path(spark, "tweet-features"),
    )


def cleaned_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tweets, fill null strings, and add ``clean_words`` and ``clean_text``."""
    return load_cleaner(spark, data_dir).clean(
        fill_nulls(load_tweets(spark, data_dir)), "tweet_id"
    )


def tweet_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each tweet, remove punctuation and stop words, and lemmatise verbs."""
    return cleaned_tweets(spark, data_dir).select("tweet_id", "clean_text")


def tweet_verb_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemma and occurrence count of each distinct word, excluding stop words."""
    word = explode(text.plain_words(col("text"))).alias("word")
    words = load_tweets(spark, data_dir).select(word)
    counts = words.groupBy("word").agg(count("*").alias("occurrences"))
    return (
        load_cleaner(spark, data_dir)
        .resolve(counts)
        .select("word", "lemma", "occurrences")
    )


def tweet_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags, mentions, question marks and URLs per tweet, before and after cleaning."""
    stacked = stack(lit(2), lit("raw"), "text", lit("clean"), "clean_text")
    texts = cleaned_tweets(spark, data_dir).select(
        "tweet_id", stacked.alias("counted_on", "text")
    )
    return texts.withColumns(text.entity_counts(col("text"))).drop("text")


def tweet_keyword_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet counts, disaster rate and mean text statistics by search keyword."""
    features = with_features(
        load_tweets(spark, data_dir), load_cleaner(spark, data_dir)
    )
    return features.groupBy("keyword").agg(
        count("*").alias("tweets"),
        count_if(is_labelled()).alias("labelled"),
        avg(when(is_labelled(), col("target"))).alias("disaster_share"),
        *(avg(name).alias(f"mean_{name}") for name in STATISTICS),
    )


def find_frequent_lemmas(
    words: DataFrame, group_col: str, support: float = 1 / 500
) -> DataFrame:
    """Find lemmas with a relative frequency of at least ``support`` in each group.

    Counts come from merged top-k sketches, whose frequency error is below ``support / 4``.
    Filtering at ``0.75 * support`` therefore gives no false negatives and excludes every lemma
    below ``support / 2``.
    """
    max_tracked = int(20 / support)
    k = int(2 / support)
    sketch = expr(f"approx_top_k_accumulate(lemma, {max_tracked})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    groups = (
        words.select(group_col, sketch_merge_salt(), "lemma")
        .groupBy(group_col, "lane")
        .agg(count("*").alias("words"), sketch.alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("words").alias("total_words"), top_k.alias("top"))
    )
    estimates = groups.select(
        group_col, inline("top").alias("lemma", "occurrences"), "total_words"
    )
    return estimates.filter(col("occurrences") >= col("total_words") * support * 0.75)


def approx_frequent_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent lemmas in cleaned disaster and non-disaster tweets."""
    labelled = cleaned_tweets(spark, data_dir).filter(is_labelled())
    # explode_outer avoids an inferred empty-array filter, which would clean each text twice.
    words = labelled.select("target", explode_outer("clean_words").alias("lemma"))
    return find_frequent_lemmas(words.filter(isnotnull("lemma")), "target")


def tweet_drop_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tweets with a null location and fill the remaining null strings."""
    return fill_nulls(
        drop_nulls(load_tweets(spark, data_dir, spread=False), ["location"])
    )


def tweet_apply_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each tweet's keyword and count its distinct words using scalar Python functions."""

    def decode_keyword(keyword: str | None) -> str | None:
        return keyword and keyword.replace("%20", " ")

    def count_unique_words(message: str | None) -> int:
        return len(set(message.split())) if message else 0

    return (
        load_tweets(spark, data_dir, spread=False)
        .transform(apply_scalar, "keyword", decode_keyword, "string")
        .transform(
            apply_scalar, "text", count_unique_words, "int", output="unique_words"
        )
        .select("tweet_id", "keyword", "unique_words")
    )


def tweet_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tweets after a CSV round trip."""
    tweets = load_tweets(spark, data_dir, spread=False)
    return export_csv(tweets, new_scratch_path(spark, "tweet-export"))
