"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Only the histogram of piece lengths, at most ``capacity`` rows, is collected to the driver. The plan
built from it (see ``packing_plan``) is a table of slots, and each piece is joined to its slot by
its rank among pieces of the same length.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from tallyforge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tallyforge.llm.packing_plan import SequenceBatch, plan_sequences
from tallyforge.llm.tasks import chunks, materialize, sanitize_text
from tallyforge.llm.tokenizing import load_encoder
from tallyforge.operators.ordered import add_row_numbers
from tallyforge.sources.scratch import create_small_dataframe

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_SCHEMA = """length bigint, first_rank bigint, last_rank bigint, copies bigint,
    first_sequence bigint, first_offset bigint"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
    large_share: float = 1 / 3,
    groups: int = 256,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and assign each piece a sequence and an offset.

    The result has one row per piece: ``doc_id``, ``piece``, its ``start`` in the document,
    ``length``, ``ids_crc32``, ``ids`` (little-endian unsigned 32-bit, only with ``keep_ids``),
    ``sequence_id`` and ``offset``. Lengths above ``large_share`` of the capacity are rounded up
    within ``groups`` groups; more groups waste less space but take longer to plan.

    A document longer than ``capacity`` is split into full-length pieces, except that the first may
    be shorter. A null or empty text yields a piece containing only ``end_id``. Duplicate rows and
    rows with a null id are packed normally; pieces of equal length are assigned slots in id order.
    Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    pieces = materialize(
        _tokenize_and_split(texts, tokenizer_file, end_id, capacity, keep_ids), "pieces"
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    plan = plan_sequences(length_counts, capacity, large_share, groups)
    # Small enough to broadcast: a few batches per length, and one slot per length in a batch.
    slots = broadcast(
        create_small_dataframe(docs.sparkSession, _iter_slots(plan), _SLOT_SCHEMA)
    )

    ranked = add_row_numbers(
        pieces, ["doc_id", "piece", "ids_crc32"], "rank", ["length"]
    )
    assignments = ranked.join(slots, "length").filter(
        expr("rank BETWEEN first_rank AND last_rank")
    )
    return assignments.select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    texts: DataFrame, tokenizer_file: str, end_id: int, capacity: int, keep_ids: bool
) -> DataFrame:
    get_encoder = load_encoder(texts.sparkSession, tokenizer_file)

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            token_ids = get_encoder().encode(chunk["text"]).append(end_id)
            piece_counts = -(-token_ids.lengths // capacity)
            doc_indices = np.repeat(np.arange(token_ids.count), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.where(
                piece_indices,
                capacity,
                (token_ids.lengths[doc_indices] - 1) % capacity + 1,
            )
            pieces = Ragged(token_ids.values, lengths_to_offsets(lengths))
            columns = {
                "doc_id": chunk["id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": pieces.offsets[:-1] - token_ids.offsets[doc_indices],
                "length": lengths,
                "ids_crc32": np.fromiter(map(zlib.crc32, pieces.rows()), np.int64),
            }
            yield pa.record_batch(
                columns | ({"ids": pieces.to_binary()} if keep_ids else {})
            )

    return texts.mapInArrow(
        split_into_pieces, f"{_PIECE_SCHEMA}, ids binary" if keep_ids else _PIECE_SCHEMA
    )


def _iter_slots(plan: list[SequenceBatch]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each length in each batch, with the rank range of its pieces."""
    assigned_counts, first_sequence = Counter(), 0
    for batch in plan:
        offset = 0
        for length, copies in batch.contents:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += batch.count * copies
            yield length, first_rank, assigned_counts[
                length
            ], copies, first_sequence, offset
            offset += length * copies
        first_sequence += batch.count
