"""Label cleaning and size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, struct, xxhash64

from tallyforge.llm.tasks import sanitize_text
from tallyforge.sources.scratch import create_small_dataframe


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a document to a fold using the CRC-32 of its id string, modulo ``num_folds``."""
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def get_consistent_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``id``, ignoring other values and ids with conflicting labels."""
    raw_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    by_id = raw_labels.filter("id IS NOT NULL AND label IN (0, 1)").groupBy("id")
    label_ranges = by_id.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and total text bytes to sample per label."""

    documents: int
    text_bytes: int


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[pa.Array, np.ndarray]:
    """Collect a deduplicated sample of untruncated texts and their labels to the driver.

    Sampling is by id hash, so the result does not depend on partitioning. Only the sampled ids are
    broadcast. Text sizes are computed first, and only texts that fit the byte limit are collected.
    """
    valid_labels = get_consistent_labels(labels, id_col, label_col).withColumn(
        "draw", xxhash64("id")
    )
    negatives, positives = (
        valid_labels.filter(col("label") == label)
        .orderBy("draw", "id")
        .limit(limits.documents)
        for label in (0, 1)
    )
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    candidates = texts.join(broadcast(negatives.union(positives)), "id")
    metadata = struct(
        xxhash64("text").alias("hash"), octet_length("text").alias("size")
    )
    candidate_metadata = candidates.groupBy("draw", "id", "label").agg(
        F.min(metadata).alias("facts")
    )

    selected = {}
    remaining_bytes = [limits.text_bytes] * 2
    for id_hash, _, label, (text_hash, size) in sorted(candidate_metadata.collect()):
        if size <= remaining_bytes[label] and (text_hash, label) not in selected:
            selected[text_hash, label] = (id_hash, text_hash, label)
            remaining_bytes[label] -= size
    if not selected:
        return pa.array([], pa.string()), np.zeros(0, int)

    sample_keys = create_small_dataframe(
        docs.sparkSession, selected.values(), "draw long, hash long, label int"
    )
    hashed_texts = texts.withColumns({"draw": xxhash64("id"), "hash": xxhash64("text")})
    sample = hashed_texts.join(broadcast(sample_keys), ["draw", "hash"]).select(
        "draw", "label", "text"
    )
    sample = pa.concat_batches(sample.distinct().toArrow().to_batches()).sort_by("draw")
    # Arrow's memory pool would otherwise retain the memory of the two intermediate copies.
    pa.default_memory_pool().release_unused()
    return sample["text"], sample["label"].to_numpy()
