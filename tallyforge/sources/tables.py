"""The input tables and their schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.files import size_in_bytes

SCHEMAS = {
    "till_receipts": """
        entry_id bigint, invoice_id string, branch string, city string, customer_type string,
        gender string, product_line string, unit_price double, quantity bigint, tax_5pct double,
        total double, date_text string, sale_time string, payment string, cogs double,
        gross_margin_pct double, gross_income double, rating double, received_at timestamp_ntz""",
    "csv_lines": "file_id bigint, line_no bigint, feed string, line_text string",
    "patients": """
        patient_id bigint, gender string, age double, hypertension int, heart_disease int,
        ever_married string, work_type string, residence_type string, avg_glucose_level double,
        bmi double, smoking_status string, stroke int""",
    "tweets": "tweet_id bigint, keyword string, location string, text string, target int",
    "tweet_states": "tweet_id bigint, states array<array<float>>",
    "digit_images": "image_id bigint, label int, pixels array<int>",
    "prediction_log": """
        prediction_id bigint, model_name string, label int, prediction int,
        probability array<double>, scored_at timestamp_ntz""",
    "epoch_log": """
        run_id bigint, sweep_id bigint, task string, epoch int, loss double, accuracy double,
        val_loss double, val_accuracy double, logged_at timestamp_ntz""",
    "stop_words": "word string",
    "verb_lexicon": "word string, base string",
    "subword_vocab": "token string, token_id bigint",
    "layer_weights": "tensor string, shape array<int>, weights array<double>",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Compute-heavy jobs can pass ``spread_by`` to repartition by those columns when the table is too
    small to give every core an input split. Larger tables are returned without a shuffle.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if spread_by and size_in_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism, *spread_by)
    return df
