"""Streaming preprocessing and scoring of patients, tweets and images, plus model monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from tallyforge.functions.images import is_valid_image, image_validation_error
from tallyforge.functions.text import decode_keyword
from tallyforge.operators.categories import CategoryEncoder
from tallyforge.operators.columns import drop_nulls, fill_nulls
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.operators.metrics import with_loss
from tallyforge.operators.versions import append_new_records
from tallyforge.plans.digits import classifiers as digit_classifiers
from tallyforge.plans.feeds.loading import FeedTable
from tallyforge.plans.risk.classifiers import RISK_TENSORS, with_stroke_scores
from tallyforge.plans.risk.features import encode_patients, load_patients, store_indexes
from tallyforge.plans.tweets import heads as tweet_heads
from tallyforge.plans.tweets.encoding import encode
from tallyforge.plans.tweets.features import FEATURE_COLUMNS, with_features
from tallyforge.plans.tweets.inputs import load_cleaner, load_tweets, load_vocabulary
from tallyforge.sources.deliveries import Delivery
from tallyforge.sources.feeds import DIGITS
from tallyforge.sources.scratch import new_scratch_path
from tallyforge.sources.stored import StoredTable
from tallyforge.sources.tables import load_table
from tallyforge.sources.tensors import Weights, load_tensors
from tallyforge.sources.vocabulary import Vocabulary
from tallyforge.streaming.backfill import Backfill, run_backfill
from tallyforge.streaming.sinks import (
    merge_totals,
    append_each_batch,
    first_copies,
    for_each_delivery,
    maintain_totals,
    get_totals_table,
)

# A stroke score must exceed zero by more than floating-point error to predict class 1.
_EPSILON = 1e-9


def append_risk_scores(
    patients: DataFrame, encoder: CategoryEncoder, weights: Weights, output_dir: str
) -> DataStreamWriter:
    """Append each patient's high-risk flag and stroke score (null if incomplete) to ``scores``."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored = with_stroke_scores(encode_patients(batch_df, encoder), weights)
        prediction = (col("score") > _EPSILON).cast("int").alias("prediction")
        return scored.select("patient_id", "high_risk", "probability", prediction)

    return append_each_batch(patients, output_dir, "scores", score_batch)


def append_tweet_features(
    tweets: DataFrame, cleaner: TextCleaner, vocabulary: Vocabulary, output_dir: str
) -> DataStreamWriter:
    """Append each tweet's text statistics and token encoding to the ``features`` table.

    Each micro-batch reuses the batch jobs' transformations, regardless of lexicon size.
    """

    def extract_features(batch_df: DataFrame) -> DataFrame:
        encoded = encode(with_features(batch_df, cleaner), "clean_text", vocabulary)
        return encoded.select(*FEATURE_COLUMNS, "input_ids", "attention_mask")

    return append_each_batch(tweets, output_dir, "features", extract_features)


def append_digit_scores(
    lines: DataFrame, head: Weights, output_dir: str
) -> DataStreamWriter:
    """Load each pixel CSV file once and append its images' predicted classes to ``scores``.

    Malformed lines are quarantined in ``images``, and invalid images are written to ``unsound``.
    All records from a file must arrive in the same micro-batch.
    """
    spark = lines.sparkSession

    def process_batch(delivery: Delivery) -> None:
        loaded = FeedTable(spark, DIGITS, f"{output_dir}/images").load(
            delivery.rows, delivery.name
        )
        images = loaded.accepted(delivery.name)
        pixels = col("pixels")
        invalid_df = images.filter(~is_valid_image(pixels)).withColumn(
            "status", image_validation_error(pixels)
        )
        StoredTable(spark, f"{output_dir}/unsound").append(delivery.name, invalid_df)

        prediction = digit_classifiers.predict_with_head(pixels, head)
        scores = digit_classifiers.score_images(
            images.filter(is_valid_image(pixels)),
            prediction,
            "file_id",
            "line_no",
            "label",
        )
        result = scores.withColumn("confidence", get("probability", "prediction"))
        StoredTable(spark, f"{output_dir}/scores").append(
            delivery.name, result.drop("probability")
        )

    return for_each_delivery(
        lines.filter(col("feed") == DIGITS.name), output_dir, process_batch
    )


def maintain_keyword_alerts(
    tweets: DataFrame, hidden_states: DataFrame, head: Weights, output_dir: str
) -> DataStreamWriter:
    """Count predicted disasters per keyword. Tweets and hidden states may arrive in either order.

    Scoring runs before the join, so the state store holds two numbers per tweet instead of vectors.
    """
    keyword = decode_keyword(col("keyword")).alias("keyword")
    predictions = (
        tweet_heads.extract_cls_embeddings(
            hidden_states, width=len(head[tweet_heads.KERNEL])
        )
        .filter(isnotnull("features"))
        .transform(tweet_heads.apply_head, head)
        .select(
            "tweet_id",
            (col("prediction") == 1).cast("int").alias("alerts"),
            get("probability", 1).alias("probability"),
        )
        .transform(first_copies, "tweet_id")
    )
    joined = (
        fill_nulls(tweets).select("tweet_id", keyword).join(predictions, "tweet_id")
    )
    deltas = joined.select("keyword", lit(1).alias("tweets"), "alerts", "probability")
    return maintain_totals(deltas, ["keyword"], output_dir)


def read_keyword_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts from ``maintain_keyword_alerts`` and add the mean disaster probability."""
    mean = (col("probability") / col("tweets")).alias("mean_probability")
    return (
        get_totals_table(spark, output_dir)
        .read()
        .select("keyword", "tweets", "alerts", mean)
    )


def keep_model_metrics(predictions: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain correct counts and loss sums by model and event date, including late predictions.

    Predictions are deduplicated into ``judged``, and only newly inserted rows are aggregated.
    """
    spark = predictions.sparkSession

    def process_batch(delivery: Delivery) -> None:
        evaluated_table = StoredTable(spark, f"{output_dir}/judged")
        append_new_records(evaluated_table, delivery, "prediction_id", "scored_at")
        deltas = evaluated_table.read(delivery=delivery.name).select(
            "model_name",
            col("scored_at").cast("date").alias("scored_on"),
            lit(1).alias("examples"),
            col("correct").cast("int").alias("hits"),
            isnotnull("loss").cast("int").alias("losses"),
            "loss",
        )
        table = get_totals_table(spark, output_dir)
        table.replace(
            delivery.name, merge_totals(table, deltas, ["model_name", "scored_on"])
        )

    is_correct = (col("prediction") == col("label")).alias("correct")
    losses = with_loss(drop_nulls(predictions, ["label", "prediction"]))
    projected = losses.select(
        "prediction_id", "model_name", "scored_at", is_correct, "loss"
    )
    return for_each_delivery(projected, output_dir, process_batch)


def read_model_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute daily accuracy and cross-entropy from the totals of ``keep_model_metrics``."""
    totals = get_totals_table(spark, output_dir).read()
    return totals.select(
        "model_name",
        "scored_on",
        "examples",
        (col("hits") / col("examples")).alias("accuracy"),
        try_divide("loss", "losses").alias("cross_entropy"),
    )


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and score the patient stream with the supplied model and fixed category indexes."""
    archive_df = load_patients(spark, data_dir)
    output_dir = new_scratch_path(spark, "risk-scores")
    encoder = CategoryEncoder(store_indexes(archive_df, output_dir))
    weights = load_tensors(load_table(spark, data_dir, "layer_weights"), RISK_TENSORS)
    patients = Backfill.by_key(archive_df, "patients", "patient_id")
    run_backfill(
        spark,
        append_risk_scores(patients.stream, encoder, weights, output_dir),
        patients,
    )
    return StoredTable(spark, f"{output_dir}/scores").read()


def stream_tweet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tweet stream and return cleaned text, statistics and token encodings."""
    tweets = Backfill.by_key(load_tweets(spark, data_dir), "tweets", "tweet_id")
    cleaner = load_cleaner(spark, data_dir)
    vocabulary = load_vocabulary(spark, data_dir)
    output_dir = new_scratch_path(spark, "tweet-features")
    run_backfill(
        spark,
        append_tweet_features(tweets.stream, cleaner, vocabulary, output_dir),
        tweets,
    )
    return StoredTable(spark, f"{output_dir}/features").read()


def stream_digit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pixel CSV stream and return the predicted class of each valid image."""
    archive_df = load_table(spark, data_dir, "csv_lines").filter(
        col("feed") == DIGITS.name
    )
    lines = Backfill.by_key(archive_df, "csv_lines", "file_id")
    head = digit_classifiers.load_head(load_table(spark, data_dir, "layer_weights"))
    output_dir = new_scratch_path(spark, "digit-scores")
    run_backfill(spark, append_digit_scores(lines.stream, head, output_dir), lines)
    return StoredTable(spark, f"{output_dir}/scores").read()


def stream_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tweet and hidden state streams and return predicted disasters per keyword."""
    tweets, hidden_states = (
        Backfill.by_key(load_table(spark, data_dir, table), table, "tweet_id")
        for table in ("tweets", "tweet_states")
    )
    head = tweet_heads.load_head(load_table(spark, data_dir, "layer_weights"))
    output_dir = new_scratch_path(spark, "keyword-alerts")
    writer = maintain_keyword_alerts(
        tweets.stream, hidden_states.stream, head, output_dir
    )
    run_backfill(spark, writer, tweets, hidden_states)
    return read_keyword_alerts(spark, output_dir)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the prediction log stream and return each model's daily accuracy and loss."""
    archive_df = load_table(spark, data_dir, "prediction_log")
    predictions = Backfill.by_time(archive_df, "prediction_log", "scored_at")
    output_dir = new_scratch_path(spark, "model-metrics")
    run_backfill(spark, keep_model_metrics(predictions.stream, output_dir), predictions)
    return read_model_metrics(spark, output_dir)
