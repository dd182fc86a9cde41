"""Exact substring deduplication across documents, using a distributed suffix sort.

1. Sort a sample of the suffixes to find range bounds that split them into evenly sized buckets.
2. Shuffle the suffixes (see ``suffixes``) to their buckets in compressed blocks.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes.

Each range bound is itself a suffix of the corpus, the last in its bucket. It is copied to the next
bucket so that duplicates are detected across the boundary. Bounds include the document id, so a
passage shared by millions of documents is split across buckets instead of causing skew.

Comparisons use bytes, never hashes, so the result is exact. Buckets are processed in a few passes
(``sweeps``), each releasing its shuffle files; more passes need less disk but more input scans.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyforge.functions.lookup import evaluate_once
from tallyforge.llm.arrays import Ragged
from tallyforge.llm.suffixes import FULL_KEY_RANGE, SuffixEncoder, get_prefix_keys
from tallyforge.llm.tasks import materialize
from tallyforge.operators.ordered import add_row_numbers

_SAMPLES_PER_BUCKET = 32
_MAX_BUCKETS_PER_PASS = 1 << 19
_MAX_TASKS = 1 << 16
_COMPRESSION_THRESHOLD_RECORDS = 16
_MIN_BUCKET_BYTES = 1 << 16
_RECORDS_PER_BATCH = 1 << 17
_MAX_DOC_ID = (1 << 63) - 1
_BLOCK_SCHEMA = "bucket int, unpacked bigint, data binary"
_SPAN_SCHEMA = "document bigint, variant bigint, start int, stop int"


def mark_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 2 << 20,
    sweeps: int = 3,
) -> DataFrame:
    """Add a ``repeats`` column of maximal duplicate spans, as 0-based (start, stop) UTF-8 offsets.

    A byte is a duplicate if it lies in a ``min_bytes`` substring that also occurs in a document
    with a smaller id. Apply the result with ``remove_duplicate_bytes`` or
    ``remove_duplicate_text``. Each bucket holds the suffixes of about ``bucket_bytes`` of text,
    and its task needs roughly 30 times that in memory.

    Null, empty and short texts have no duplicate spans, and long texts are never truncated. Rows
    that share an id are not deduplicated against each other, and each gets its own result. Null
    ids sort last. Empty input gives empty output. All columns are preserved, except that an
    existing ``repeats`` is replaced. ``docs`` is scanned several times and must be deterministic.
    """
    doc_id = coalesce(col(id_col).cast("bigint"), lit(_MAX_DOC_ID))
    data = _to_utf8_bytes(col(text_col))
    total_bytes, has_duplicate_ids = docs.agg(
        F.sum(length(data)), count("*") > count_distinct(doc_id)
    ).first()
    # Suffixes only need a text hash to identify their source row when ids are not unique.
    variant = xxhash64(data) if has_duplicate_ids else lit(0).cast("bigint")
    df = docs.select(
        doc_id.alias("document"), variant.alias("variant"), data.alias("text")
    )

    spans_df = _find_duplicate_spans(
        df, SuffixEncoder(min_bytes), total_bytes or 0, bucket_bytes, sweeps
    )
    endpoints = struct(
        *(sort_array(collect_list(c)).alias(c) for c in ("start", "stop"))
    )
    join_keys = (
        {"document": doc_id, "variant": variant}
        if has_duplicate_ids
        else {"document": doc_id}
    )
    merged_df = spans_df.groupBy(*join_keys).agg(
        evaluate_once(endpoints, _merge_spans).alias("runs")
    )
    # Store the join keys in the output column temporarily to avoid column name collisions.
    keyed_df = docs.withColumn(
        "repeats", struct(*(key.alias(name) for name, key in join_keys.items()))
    )
    marked_df = keyed_df.join(
        merged_df,
        [keyed_df["repeats"][name] == merged_df[name] for name in join_keys],
        "left",
    )
    marked_df = marked_df.withColumn("repeats", coalesce(merged_df["runs"], array()))
    return marked_df.drop(*(merged_df[name] for name in merged_df.columns))


def remove_duplicate_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes outside the duplicate spans. This may split a multi-byte character."""
    return _remove_spans(text, spans, whole_characters=False).cast("binary")


def remove_duplicate_text(text: Column, spans: Column) -> Column:
    """Remove the duplicate spans from a text, including any partially covered characters."""
    deduplicated = _remove_spans(text, spans, whole_characters=True)
    return when(F.size(spans) > 0, deduplicated).otherwise(text)


def _to_utf8_bytes(text: Column) -> Column:
    return coalesce(text.cast("binary"), lit(b""))


def _find_duplicate_spans(
    df: DataFrame,
    encoder: SuffixEncoder,
    total_bytes: int,
    bucket_bytes: int,
    sweeps: int,
) -> DataFrame:
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bytes = min(
        bucket_bytes, max(total_bytes // (num_tasks * sweeps), _MIN_BUCKET_BYTES)
    )
    bounds_df = _sample_range_bounds(
        df, encoder, max(bucket_bytes // _SAMPLES_PER_BUCKET, 1)
    )
    num_buckets = bounds_df.count() + 1
    buckets_per_pass = min(-(-num_buckets // sweeps), _MAX_BUCKETS_PER_PASS)
    spans_df = None
    for start in range(0, num_buckets, buckets_per_pass):
        # Range bound n is the last suffix of bucket n - 1.
        pass_bounds_df = bounds_df.filter(
            col("number").between(start, start + buckets_per_pass)
        )
        bounds = b"".join(
            pass_bounds_df.toArrow().sort_by("number")["record"].to_pylist()
        )
        pass_spans_df = materialize(
            _find_spans_in_buckets(df, encoder, bounds, start == 0, buckets_per_pass),
            "repeats",
        )
        spans_df = pass_spans_df if spans_df is None else spans_df.union(pass_spans_df)
    return spans_df


def _iter_record_batches(
    encoder: SuffixEncoder,
    batches: Iterable[pa.RecordBatch],
    key_range: tuple[bytes, bytes] = FULL_KEY_RANGE,
) -> Iterator[np.ndarray]:
    """Yield suffix records in batches sized to limit memory use while still compressing well."""
    buffer = []
    for batch in batches:
        row_keys = batch["document"].to_numpy(), batch["variant"].to_numpy()
        for records in encoder.of_texts(
            Ragged.from_binary(batch["text"]), *row_keys, key_range
        ):
            buffer.append(records)
            if sum(map(len, buffer)) >= _RECORDS_PER_BATCH:
                output_batch, buffer = np.concatenate(buffer), []
                yield output_batch
    if buffer:
        yield np.concatenate(buffer)


def _sample_range_bounds(
    df: DataFrame, encoder: SuffixEncoder, stride: int
) -> DataFrame:
    """Sample every ``stride``-th window and return evenly spaced range bounds, numbered from 1."""

    def encode_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_record_batches(encoder, batches):
            packed = Ragged(
                records.ravel(), np.arange(len(records) + 1) * encoder.record_size
            )
            yield pa.record_batch({"record": packed.to_binary()})

    first_pos = pmod(F.hash("document", "variant"), lit(stride)) + 1
    last_pos = length("text") - encoder.length + 1
    windows = transform(
        when(first_pos <= last_pos, sequence(first_pos, last_pos, lit(stride))),
        lambda pos: substring("text", pos, encoder.length),
    )
    sample_df = df.select("document", "variant", explode(windows).alias("text"))
    sample_df = materialize(
        sample_df.mapInArrow(encode_records, "record binary"), "suffix-sample"
    )
    bounds_df = add_row_numbers(sample_df, ["record"], "rank").filter(
        col("rank") % _SAMPLES_PER_BUCKET == 0
    )
    bound_number = expr(f"rank div {_SAMPLES_PER_BUCKET}").alias("number")
    return materialize(bounds_df.select(bound_number, "record"), "splitters")


def _find_spans_in_buckets(
    df: DataFrame,
    encoder: SuffixEncoder,
    bounds: bytes,
    is_first_pass: bool,
    num_buckets: int,
) -> DataFrame:
    """Find the duplicate spans in consecutive buckets, given their outer and inner range bounds."""
    bound_records = np.frombuffer(bounds, np.uint8).reshape(-1, encoder.record_size)
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(bound_records)
    bucket_range = range(num_buckets) if is_first_pass else range(1, num_buckets + 1)
    low = FULL_KEY_RANGE[0] if is_first_pass else bound_records[0].tobytes()
    high = (
        FULL_KEY_RANGE[1]
        if len(bound_records) in bucket_range
        else bound_records[-1].tobytes()
    )

    def partition_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bound_keys = get_prefix_keys(broadcast_bounds.value, encoder.sort_size).copy()
        bound_prefixes = get_prefix_keys(
            broadcast_bounds.value, encoder.lead_size
        ).copy()
        for records in _iter_record_batches(encoder, batches, (low, high)):
            # Records sharing a bound's prefix may land in different buckets, so expand them to
            # single windows. They include frequent passages, so deduplicate before the shuffle.
            on_boundary = _isin_sorted(
                get_prefix_keys(records, encoder.lead_size), bound_prefixes
            )
            originals, record_dups = encoder.split_repeats(records[on_boundary])
            windows, window_dups = encoder.split_repeats(
                encoder.single_windows(originals)
            )
            records = np.concatenate([records[~on_boundary], windows])
            bucket_ids = np.searchsorted(
                bound_keys, get_prefix_keys(records, encoder.sort_size)
            )
            yield _serialize_blocks(records, bucket_ids, bucket_range)
            if len(duplicates := np.concatenate([record_dups, window_dups])):
                # Negative buckets skip comparison; the id is only a salt to spread the load.
                salt = -1 - zlib.crc32(duplicates) // 2
                yield _serialize_blocks(
                    duplicates, np.full(len(duplicates), salt), range(salt, 0)
                )

    def find_bucket_spans(blocks: pa.Table) -> pa.Table:
        bucket_id = blocks["bucket"][0].as_py()
        lower_bound = broadcast_bounds.value[: max(bucket_id, 0)][-1:]
        records = np.concatenate([lower_bound.ravel(), *_deserialize_blocks(blocks)])
        records = records.reshape(-1, encoder.record_size)
        return pa.table(
            encoder.spans(records if bucket_id < 0 else encoder.repeats(records))
        )

    blocks_df = df.mapInArrow(partition_records, _BLOCK_SCHEMA).repartitionById(
        min(num_buckets, _MAX_TASKS), "bucket"
    )
    return blocks_df.groupBy("bucket").applyInArrow(find_bucket_spans, _SPAN_SCHEMA)


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _serialize_blocks(
    records: np.ndarray, bucket_ids: np.ndarray, bucket_range: range
) -> pa.RecordBatch:
    """Pack records into one block per bucket in ``bucket_range``; compress unless they are tiny."""
    order = np.argsort(bucket_ids)
    order = order[
        slice(
            *np.searchsorted(bucket_ids[order], [bucket_range.start, bucket_range.stop])
        )
    ]
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = np.append(starts, len(order)) * records.shape[1]
    blocks = Ragged(records.take(order, axis=0).ravel(), offsets)
    if len(order) <= _COMPRESSION_THRESHOLD_RECORDS * blocks.count:
        sizes = pa.nulls(blocks.count, pa.int64())
        payloads = blocks.to_binary()
    else:
        codec, sizes = pa.Codec("zstd", 1), blocks.lengths
        payloads = [codec.compress(block, asbytes=True) for block in blocks.rows()]
    columns = {
        "bucket": unique_buckets.astype(np.int32),
        "unpacked": sizes,
        "data": payloads,
    }
    return pa.record_batch(columns)


def _deserialize_blocks(blocks: pa.Table) -> Iterator[np.ndarray]:
    uncompressed = blocks.filter(blocks["unpacked"].is_null())
    compressed = blocks.drop_null()
    yield Ragged.from_binary(uncompressed["data"].combine_chunks()).values
    codec = pa.Codec("zstd")
    for size, data in zip(compressed["unpacked"].to_pylist(), compressed["data"]):
        yield np.frombuffer(codec.decompress(data.as_buffer(), size), np.uint8)


def _merge_spans(ends: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and stops are sorted independently, so a gap is a start greater than the previous stop.
    """
    starts, stops = ends["start"], ends["stop"]
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_stops,
        lambda a, b: struct(a.alias("start"), b.alias("stop")),
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def concat_gaps(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, direction: int) -> Column:
            def is_continuation(pos: Column) -> Column:
                return substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

            steps = array_repeat(lit(direction), 3)
            return aggregate(
                steps,
                offset,
                lambda pos, step: pos + step * is_continuation(pos).cast("int"),
            )

        def extract_gap(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = align_to_char_boundary(start, 1)
                stop = align_to_char_boundary(stop, -1)
            return substring(data, start + 1, stop - start).cast("string")

        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(data))
        return array_join(zip_with(starts, stops, extract_gap), "")

    return evaluate_once(_to_utf8_bytes(text), concat_gaps)
