"""LLM data queries over a directory with the ``documents``, ``labels`` and ``pages`` tables.

Texts and token ids are reported as digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tallyforge.llm import quality_rules
from tallyforge.llm.html_text import extract_main_text
from tallyforge.llm.labelled import assign_fold
from tallyforge.llm.near_dedup import find_near_duplicates
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.quality_model import train_quality
from tallyforge.llm.sentence_pieces import SentencePieceTokenizer
from tallyforge.llm.shingles import MinHashSimilarity
from tallyforge.llm.suffix_dedup import remove_duplicate_bytes, mark_duplicate_spans
from tallyforge.llm.token_files import read_token_files, write_token_files
from tallyforge.llm.tokenizing import get_tokenizer_path
from tallyforge.llm.toxicity import train_toxicity
from tallyforge.sources.scratch import materialise, new_scratch_path
from tallyforge.sources.tables import load_table

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread_by=["doc_id"])


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return assign_fold(col("doc_id"), num_folds).eqNullSafe(fold)


def _classify_documents(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = _documents(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    model = train_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _classify_documents(docs, held_out, model.score("text"), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of the labels from training."""
    docs = _documents(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    model = train_quality(docs, load_table(spark, data_dir, "labels").filter(~held_out))
    return _classify_documents(docs, held_out, model.score("text"), GOOD_FROM)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and apply the rules calibrated for its language."""
    docs = _documents(spark, data_dir).select("doc_id", "lang", "text")
    stats_df = materialise(
        quality_rules.with_statistics(docs).drop("text"), "statistics"
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        stats_df, load_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_quality_rules(stats_df, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    marked_df = mark_duplicate_spans(_documents(spark, data_dir), min_bytes=50)
    text, spans = col("text"), col("repeats")
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return marked_df.select(
        "doc_id",
        coalesce(octet_length(text), lit(0)).cast("bigint").alias("n_bytes"),
        n_removed.cast("bigint").alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(remove_duplicate_bytes(text, spans), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    similarity = MinHashSimilarity(shingle_words=3, percent=85)
    return find_near_duplicates(_documents(spark, data_dir), similarity).drop(
        "text_hash"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = load_table(spark, data_dir, "pages", spread_by=["page_id"])
    texts_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    tokenizer = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        load_table(spark, data_dir, "documents"), token_dir, tokenizer, end_id=2
    )
    tokens_df = read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and their decoded text."""
    tokenizer = SentencePieceTokenizer(spark, get_tokenizer_path("piece_bpe_32k.model"))
    df = _documents(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    )
    return df.select(
        "doc_id",
        expr("length(trip.ids) div 4").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level tokens and return segment positions."""
    tokenizer = get_tokenizer_path("byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=0, capacity=2048, keep_ids=False)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per document segment."""
    return pack_for_training(_documents(spark, data_dir))
