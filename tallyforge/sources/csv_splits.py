"""Splittable record reader for CSV files of any size, with support for multiline quoted fields.

A task that starts in the middle of a file cannot know whether it starts inside quotes, so the
files are read in two passes, split by split and without a shuffle. The first pass summarises each
split for both possible initial quote states. The driver uses these summaries to resolve each
split's actual state and first record number. The second pass concatenates lines into records.
Only records that cross a split boundary need to be merged afterwards.

A line with an unclosed quote starts a multiline record only if the CSV is well-formed through the
end of that record, regardless of its length. Otherwise the line is a single malformed record and
parsing resumes on the next line, so an unclosed quote does not corrupt other records. Lines end in
LF or CRLF.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    left,
    length,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyforge.functions.csv_records import (
    CLOSES,
    OPENS,
    PASSES,
    classify_line_quoting,
)
from tallyforge.session import default_settings
from tallyforge.sources.files import qualify_path
from tallyforge.sources.scratch import materialise

# A compressed file is a single split, but is still processed in chunks of 2 ** 20 lines.
_CHUNK_BITS = 20
_CHUNK_SUMMARY_SCHEMA = """file_path string, block bigint, piece bigint, lines bigint, closes boolean,
    records array<bigint>, open_lines array<bigint>"""
_RECORD_PARTS_SCHEMA = """file_path string, file_no bigint, line_no bigint, first_line bigint, part bigint,
    line_text binary"""


class _ChunkReadPlan(NamedTuple):
    """A chunk's position in the input and whether a record crosses its start or end boundary."""

    runs_in: bool
    runs_out: bool
    file_no: int
    piece_no: int
    records_before: int
    lines_before: int


def split_into_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Materialise each record's ``file_path``, ``file_no``, ``line_no`` and ``line_text``.

    Records are numbered from 1. Files are numbered from 0, ordered by ``paths`` and then by name.
    ``first_line`` is the physical line on which a record starts. None of these numbers depends on
    how the files are split.
    """
    # Both passes need the same splits, even if executors are added or removed between them.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": parallelism}):
        return _read_in_two_passes(spark, paths)


def _read_in_two_passes(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines = spark.read.text(list(paths), lineSep="\n").select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block"),
        shiftright(monotonically_increasing_id(), _CHUNK_BITS).alias("piece"),
        classify_line_quoting(col("value")).alias("role"),
        col("value").cast("binary").alias("line"),
    )
    summaries = (
        lines.drop("line")
        .mapInArrow(_summarise_chunks, _CHUNK_SUMMARY_SCHEMA)
        .collect()
    )
    read_plans = _plan_chunk_reads(
        summaries, [qualify_path(spark, path) for path in paths]
    )
    broadcast_plans = spark.sparkContext.broadcast(
        {key: tuple(plan) for key, plan in read_plans}
    )

    def assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunk in _iter_chunks(batches):
            yield _assemble_chunk_records(
                chunk, key[0], _ChunkReadPlan(*broadcast_plans.value[key])
            )

    parts = materialise(
        lines.mapInArrow(assemble_records, _RECORD_PARTS_SCHEMA), "records"
    )
    parts = parts.withColumn("line_text", col("line_text").cast("string"))
    sorted_parts = sort_array(collect_list(struct("part", "line_text")))["line_text"]
    grouped_parts = parts.filter("part IS NOT NULL").groupBy(
        "file_path", "file_no", "line_no"
    )
    first_line = F.min("first_line").alias("first_line")
    merged = grouped_parts.agg(
        first_line, array_join(sorted_parts, "\n").alias("line_text")
    )
    records = parts.filter("part IS NULL").drop("part")
    if any(plan.runs_out for _, plan in read_plans):
        records = records.union(materialise(merged, "crossing-records"))
    text = col("line_text")
    return records.withColumn(
        "line_text",
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
    """Group a partition's lines into chunks, keyed by ``(file_path, block, piece)``."""
    key_cols = ["file_path", "block", "piece"]

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key_cols
            ]
            starts = [
                0,
                *(np.flatnonzero(np.any(list(map(np.asarray, changes)), axis=0)) + 1),
            ]
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                key = tuple(batch[name][start].as_py() for name in key_cols)
                yield key, batch[start:stop].drop_columns(key_cols)

    for key, group in itertools.groupby(iter_slices(), key=lambda item: item[0]):
        yield key, pa.Table.from_batches(rows for _, rows in group)


def _pair_quotes(
    roles: np.ndarray, starts_in_quotes: bool
) -> tuple[np.ndarray, int | None]:
    """Match lines that open a quoted field with the lines that close it.

    Return a mask of the continuation lines of records that end in this chunk, and the number of
    lines after a trailing unclosed quote (``None`` if no quote is left open).
    """
    roles = np.append(OPENS if starts_in_quotes else CLOSES, roles)
    quote_indices = np.flatnonzero(roles != PASSES)
    opens, closes = (roles[quote_indices] & role > 0 for role in (OPENS, CLOSES))
    paired = opens[:-1] & closes[1:]
    # A line that could either close or open only closes, so keep every other consecutive pair.
    positions = np.arange(len(paired))
    paired &= (
        positions - np.maximum.accumulate(np.where(paired, -1, positions))
    ) % 2 == 1
    deltas = np.zeros(len(roles), np.int8)
    deltas[quote_indices[:-1][paired]], deltas[quote_indices[1:][paired]] = 1, -1
    unclosed = opens[-1] and not paired[-1:].any()
    return np.cumsum(deltas[:-1]) > 0, (
        int(len(roles) - 1 - quote_indices[-1]) if unclosed else None
    )


def _summarise_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_path, block, chunk_id), chunk in _iter_chunks(batches):
        roles = chunk["role"].to_numpy()
        # Whether the chunk would close an earlier open quote; null if the quote spans the chunk.
        closes = (roles[roles != PASSES][:1] & CLOSES > 0).tolist() or [None]
        pairings = [
            _pair_quotes(roles, starts_in_quotes) for starts_in_quotes in (False, True)
        ]
        yield pa.record_batch(
            {
                "file_path": [file_path],
                "block": [block],
                "piece": [chunk_id],
                "lines": [len(roles)],
                "closes": pa.array(closes, pa.bool_()),
                "records": [
                    [int((~is_continuation).sum()) for is_continuation, _ in pairings]
                ],
                "open_lines": pa.array(
                    [[count for _, count in pairings]], pa.list_(pa.int64())
                ),
            }
        )


def _plan_chunk_reads(
    summaries: list[Row], roots: Sequence[str]
) -> list[tuple[tuple, _ChunkReadPlan]]:
    def sort_key(summary: Row) -> tuple:
        path = f"{unquote(summary.file_path)}/"
        return [not path.startswith(f"{root}/") for root in roots], *summary[:3]

    read_plans = []
    files = itertools.groupby(
        sorted(summaries, key=sort_key), key=lambda row: row.file_path
    )
    for file_no, (_, group) in enumerate(files):
        chunks = list(group)
        # For each chunk, whether a later chunk would close a quote that it leaves open.
        closed_later = [False]
        for summary in chunks[:0:-1]:
            closed_later.append(
                closed_later[-1] if summary.closes is None else summary.closes
            )
        starts_in_quotes = False
        record_offset = 0
        line_offset = 0
        for chunk_no, (summary, is_closed) in enumerate(
            zip(chunks, reversed(closed_later))
        ):
            open_lines = summary.open_lines[starts_in_quotes]
            ends_in_quotes = open_lines is not None and is_closed
            plan = _ChunkReadPlan(
                starts_in_quotes,
                ends_in_quotes,
                file_no,
                chunk_no,
                record_offset,
                line_offset,
            )
            read_plans.append((summary[:3], plan))
            line_offset += summary.lines
            record_offset += summary.records[starts_in_quotes] - (
                open_lines if ends_in_quotes else 0
            )
            starts_in_quotes = ends_in_quotes
    return read_plans


def _assemble_chunk_records(
    chunk: pa.Table, file_path: str, plan: _ChunkReadPlan
) -> pa.RecordBatch:
    """Assemble a chunk's lines into records. Partial records get the chunk number as ``part``."""
    is_continuation, open_lines = _pair_quotes(chunk["role"].to_numpy(), plan.runs_in)
    if plan.runs_out:
        is_continuation[len(is_continuation) - open_lines :] = True
    is_continuation[0] = False
    offsets = np.flatnonzero(np.append(~is_continuation, True))
    num_records = len(offsets) - 1
    is_complete = np.ones(num_records, bool)
    is_complete[0] &= not plan.runs_in
    is_complete[-1] &= not plan.runs_out
    lines = pa.ListArray.from_arrays(offsets, chunk["line"].combine_chunks())
    return pa.record_batch(
        {
            "file_path": pa.repeat(file_path, num_records),
            "file_no": np.full(num_records, plan.file_no),
            "line_no": np.arange(num_records)
            + plan.records_before
            + (not plan.runs_in),
            "first_line": offsets[:-1] + plan.lines_before + 1,
            "part": pa.array(np.full(num_records, plan.piece_no), mask=is_complete),
            "line_text": pc.binary_join(lines, b"\n"),
        }
    )
