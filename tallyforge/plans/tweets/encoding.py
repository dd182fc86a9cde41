"""Encode tweets as token IDs and build the training table, batches and truncation report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    size,
)

from tallyforge.functions.subwords import MAX_LENGTH, build_model_inputs, piece_ids
from tallyforge.functions.text import decode_keyword, join_with_separator
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.operators.sampling import (
    TRAIN,
    VALIDATION,
    assign_batches,
    repeat_and_shuffle,
    epoch_shuffle,
    pack_batches,
    add_row_index,
)
from tallyforge.plans.tweets.features import cleaned_tweets
from tallyforge.plans.tweets.inputs import (
    SEED,
    is_labelled,
    load_cleaner,
    load_tweets,
    load_vocabulary,
    split_labelled,
    with_split,
)
from tallyforge.sources.scratch import new_scratch_path, write_table
from tallyforge.sources.vocabulary import UNK, Vocabulary

EPOCHS, STEPS_PER_EPOCH, BATCH_SIZE = 10, 200, 16
ENCODED_COLUMNS = ("input_ids", "token_type_ids", "attention_mask")


def encode(
    df: DataFrame, text_col: str, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize ``text_col`` into untruncated ``piece_ids`` and fixed-length ``ENCODED_COLUMNS``."""
    tokenized_df = df.withColumn("piece_ids", piece_ids(col(text_col), vocabulary))
    return tokenized_df.withColumns(
        build_model_inputs(col("piece_ids"), vocabulary, max_length)
    )


def write_training_table(
    tweets: DataFrame,
    cleaner: TextCleaner,
    vocabulary: Vocabulary,
    output_dir: str,
    seed: int = SEED,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Save the vocabulary, then write and return encoded labelled tweets partitioned by split."""
    labelled_df = with_split(tweets.filter(is_labelled()), seed)
    encoded_df = encode(
        cleaner.clean(labelled_df, "tweet_id"), "clean_text", vocabulary, max_length
    )
    vocabulary.save(f"{output_dir}/vocabulary")
    examples_df = encoded_df.select("tweet_id", "target", "split", *ENCODED_COLUMNS)
    return write_table(examples_df, f"{output_dir}/examples", partition_by="split")


def _load_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    labelled_df = with_split(
        load_tweets(spark, data_dir, spread=False).filter(is_labelled())
    )
    return labelled_df.filter(col("split") == split).select("tweet_id", "target")


def text_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the labelled tweets as fixed-length token arrays with a train/validation split."""
    return write_training_table(
        load_tweets(spark, data_dir),
        load_cleaner(spark, data_dir),
        load_vocabulary(spark, data_dir),
        new_scratch_path(spark, "tweet-examples"),
    )


def saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary saved with the training table, with token counts from that table."""
    output_dir = new_scratch_path(spark, "tweet-examples")
    cleaner = load_cleaner(spark, data_dir)
    vocabulary = load_vocabulary(spark, data_dir)
    examples_df = write_training_table(
        load_tweets(spark, data_dir), cleaner, vocabulary, output_dir
    )
    token_counts_df = (
        examples_df.select(explode("input_ids").alias("token_id"))
        .groupBy("token_id")
        .count()
    )
    tokens_df = Vocabulary.load(spark, f"{output_dir}/vocabulary").table.join(
        token_counts_df, "token_id", "left"
    )
    return tokens_df.select(
        "token", "token_id", coalesce("count", lit(0)).alias("occurrences")
    )


def tweet_subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each tweet's raw text as subword IDs, without truncation."""
    encoded_df = encode(
        load_tweets(spark, data_dir), "text", load_vocabulary(spark, data_dir)
    )
    return encoded_df.select("tweet_id", "piece_ids", size("piece_ids").alias("pieces"))


def encoded_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cleaned text of every tweet, including unlabelled ones."""
    return encode(
        cleaned_tweets(spark, data_dir), "clean_text", load_vocabulary(spark, data_dir)
    )


def keyword_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each tweet's keyword, the separator and its cleaned text into ``inputs``."""
    input_text = join_with_separator(decode_keyword(col("keyword")), col("clean_text"))
    return cleaned_tweets(spark, data_dir).select(
        "tweet_id", input_text.alias("inputs")
    )


def tweet_keyword_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each tweet's keyword and cleaned text as one fixed-length sequence."""
    encoded_df = encode(
        keyword_and_text(spark, data_dir), "inputs", load_vocabulary(spark, data_dir)
    )
    return encoded_df.select("tweet_id", "inputs", *ENCODED_COLUMNS)


def tweet_truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated, padding and unknown token counts by sequence length."""
    vocabulary = load_vocabulary(spark, data_dir)
    encoded_df = encode(cleaned_tweets(spark, data_dir), "clean_text", vocabulary)
    known_ids = array_remove("piece_ids", lit(vocabulary.ids[UNK]).cast("bigint"))
    length_counts_df = encoded_df.groupBy(size("piece_ids").alias("pieces")).agg(
        count("*").alias("tweets"),
        F.sum(size("piece_ids") - size(known_ids)).alias("unknown_pieces"),
    )
    tweet_count = col("tweets")
    excess_tokens = col("pieces") - (MAX_LENGTH - 2)
    # This window stays small: one row per distinct length, and k lengths need k * k / 2 tokens.
    running_window = Window.orderBy("pieces")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return length_counts_df.withColumns(
        {
            "cut_pieces": tweet_count * greatest(excess_tokens, lit(0)),
            "padding": tweet_count * greatest(-excess_tokens, lit(0)),
            "share_up_to": F.sum(tweet_count).over(running_window)
            / F.sum(tweet_count).over(full_window),
        }
    )


def tweet_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled tweet's train/validation assignment and the size of each split."""
    labelled_df = load_tweets(spark, data_dir, spread=False).filter(is_labelled())
    train_count, val_count, split_expr = split_labelled(labelled_df)
    return labelled_df.select(
        "tweet_id",
        "target",
        split_expr.alias("split"),
        lit(train_count).cast("bigint").alias("train_rows"),
        lit(val_count).cast("bigint").alias("val_rows"),
    )


def tweet_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat and reshuffle the training tweets to fill ten epochs of 200 batches of 16."""
    num_samples = EPOCHS * STEPS_PER_EPOCH * BATCH_SIZE
    samples_df = repeat_and_shuffle(
        _load_split(spark, data_dir, TRAIN), "tweet_id", num_samples, SEED
    )
    global_step = col("batch_id")
    return assign_batches(samples_df, BATCH_SIZE).select(
        (floor(global_step / STEPS_PER_EPOCH) + 1).cast("int").alias("epoch"),
        (global_step % STEPS_PER_EPOCH).cast("int").alias("batch_id"),
        "slot",
        "pass_no",
        "tweet_id",
        "target",
    )


def tweet_epoch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training tweet's position in each of ten epochs, reshuffling every epoch."""
    return epoch_shuffle(_load_split(spark, data_dir, TRAIN), "tweet_id", EPOCHS, SEED)


def tweet_validation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each validation tweet a batch and slot in ID order; the last batch may be partial."""
    indexed_df = add_row_index(_load_split(spark, data_dir, VALIDATION), ["tweet_id"])
    return assign_batches(indexed_df, BATCH_SIZE)


def tweet_ordered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack encoded labelled tweets into batches of 16 in ID order; the last may be partial."""
    labelled_df = load_tweets(spark, data_dir, spread=False).filter(is_labelled())
    batched_df = assign_batches(add_row_index(labelled_df, ["tweet_id"]), BATCH_SIZE)
    cleaned_df = load_cleaner(spark, data_dir).clean(batched_df, "tweet_id")
    array_cols = {
        "tweet_ids": "tweet_id",
        "targets": "target",
        "input_ids": "input_ids",
        "attention_masks": "attention_mask",
    }
    return (
        encode(cleaned_df, "clean_text", load_vocabulary(spark, data_dir))
        .transform(pack_batches, ["batch_id"], **array_cols)
        .select("batch_id", size("tweet_ids").alias("batch_size"), *array_cols)
    )
