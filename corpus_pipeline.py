"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` table. All stages but the last preserve their input columns, regardless of name.
Every stage accepts an empty DataFrame and processes texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyforge.llm import quality_rules
from tallyforge.llm.near_dedup import drop_near_duplicates
from tallyforge.llm.queries import TOXIC_FROM, pack_for_training
from tallyforge.llm.shingles import MinHashSimilarity
from tallyforge.llm.suffix_dedup import remove_duplicate_text, mark_duplicate_spans
from tallyforge.llm.toxicity import train_toxicity
from tallyforge.operators.sizing import join_lookup
from tallyforge.session import build_session
from tallyforge.sources.scratch import materialise
from tallyforge.sources.tables import load_table


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input from being overwritten."""
    return docs.select(*columns, struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or a rule calibrated on the labels.

    Null and empty texts fail the base rule. Duplicate rows get the same result, and a null
    language is treated as a separate stratum.
    """
    rows = _select_with_row_struct(docs, "doc_id", "lang", "text")
    labels = load_table(spark, sf_dir, "labels")
    labelled = join_lookup(
        rows, labels.select("doc_id").distinct(), ["doc_id"], ["text"], "inner"
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        quality_rules.with_statistics(labelled), labels
    )
    evaluated = quality_rules.apply_quality_rules(
        quality_rules.with_statistics(rows), cutoffs
    )
    return evaluated.filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled subset and drop documents scoring 0.7 or higher.

    Identical texts get the same result, and a null text is scored as an empty string.
    """
    model = train_toxicity(docs, load_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts with no words are all kept, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, MinHashSimilarity(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and update ``n_chars``.

    Documents left empty by the removal are dropped. Null and empty texts pass through unchanged,
    and rows with the same id are not deduplicated against each other.
    """
    other_cols = [
        name for name in docs.columns if name not in ("doc_id", "text", "n_chars")
    ]
    rows = docs.select(
        "doc_id", "text", "n_chars", struct("doc_id", *other_cols).alias("row")
    )
    text = col("text")
    has_duplicates = size("repeats") > 0
    deduped = mark_duplicate_spans(rows, min_bytes=50).withColumn(
        "text", remove_duplicate_text(text, col("repeats"))
    )
    n_chars = when(has_duplicates, length(text)).otherwise(col("n_chars"))
    updated_cols = {"text": text, "n_chars": n_chars}
    columns = (
        updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return deduped.filter(~has_duplicates | (text != "")).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence; null text yields only the EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the ``documents`` table, materialising each stage's output."""
    docs = load_table(spark, sf_dir, "documents", spread_by=["doc_id"])
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
