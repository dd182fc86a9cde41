"""Store a corpus as binary shards of token ids, sorted by ascending document id.

The output directory contains the shard files and a Parquet ``manifest``, which is written last and
records each shard's offset in the global token stream. The shard layout is little-endian: the magic
bytes ``TOKPFOR1``, the document count (8 bytes), each document's id (8), null flag (1) and end
offset (8), and then all token ids as patched frame-of-reference blocks (see ``packed_blocks``).
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tallyforge.llm.arrays import Ragged, lengths_to_offsets
from tallyforge.llm.packed_blocks import PackedValues, encode_pfor
from tallyforge.llm.tasks import chunks, materialize, sanitize_text
from tallyforge.llm.tokenizing import load_encoder
from tallyforge.operators.ordered import running_totals
from tallyforge.operators.sizing import choose_partition_count
from tallyforge.sources.files import qualify_path
from tallyforge.sources.scratch import write_table

_MAGIC = b"TOKPFOR1"
_HEADER_DTYPE = np.dtype([("mark", "S8"), ("count", "<u8")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("no_id", "?"), ("stop", "<i8")])
_SHARD_SCHEMA = (
    "task bigint, number bigint, file string, n_documents bigint, n_tokens bigint"
)
_SHARDS_PER_TASK = 16


class TokenShard:
    """A single shard, backed by bytes or a memory map. Does not require Spark."""

    def __init__(self, data: bytes | memoryview):
        magic, num_documents = np.frombuffer(data, _HEADER_DTYPE, 1)[0].item()
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        documents = np.frombuffer(
            data, _DOCUMENT_DTYPE, num_documents, _HEADER_DTYPE.itemsize
        )
        self.doc_ids = pa.array(documents["id"].copy(), mask=documents["no_id"].copy())
        self.offsets = np.append(0, documents["stop"])
        self.ids = PackedValues(
            memoryview(data)[_HEADER_DTYPE.itemsize + documents.nbytes :]
        )

    @staticmethod
    def build(parts: list[tuple[pa.Array, Ragged]], percentile: float) -> bytes:
        """Serialize chunks of (document ids, token ids) into a shard."""
        doc_ids = pa.concat_arrays([doc_ids for doc_ids, _ in parts])
        end_offsets = lengths_to_offsets(
            np.concatenate([ids.lengths for _, ids in parts])
        )[1:]
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_null()),
            end_offsets,
        ]
        documents = np.rec.fromarrays(columns, _DOCUMENT_DTYPE)
        packed = encode_pfor(
            np.concatenate([ids.values for _, ids in parts]), percentile
        )
        return (
            np.array((_MAGIC, len(documents)), _HEADER_DTYPE).tobytes()
            + documents.tobytes()
            + packed
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index`` in this shard."""
        return self.ids.read(*self.offsets[index : index + 2])


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = 1 << 22,
    percentile: float = 90,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write the shards, and return the manifest.

    A null or empty text yields only ``end_id``. Every row is written, including duplicates; rows
    with the same id are sorted by text, and null ids sort last. Documents are never split, so a
    very long one produces a shard larger than ``shard_tokens``. Empty input yields an empty
    manifest. Other columns are ignored.

    Shards are written atomically and named by content hash, so task retries and reruns never
    corrupt a file referenced by a manifest.
    """
    spark = docs.sparkSession
    get_encoder = load_encoder(spark, tokenizer_file)
    output_dir = qualify_path(spark, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (chunk["id"], get_encoder().encode(chunk["text"]).append(end_id))
            for chunk in chunks(batches)
        )
        for shard_index, parts in enumerate(_group_into_shards(encoded, shard_tokens)):
            entry = {
                "task": TaskContext.get().partitionId(),
                "number": shard_index,
                "file": _write_shard(output_dir, TokenShard.build(parts, percentile)),
                "n_documents": sum(ids.count for _, ids in parts),
                "n_tokens": sum(len(ids.values) for _, ids in parts),
            }
            yield pa.RecordBatch.from_pylist([entry])

    text_df = docs.select(
        col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    sort_key = asc_nulls_last("id")
    sorted_df = text_df.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    shards_df = materialize(
        sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA), "token-shards"
    )
    offsets_df = running_totals(
        shards_df, ["task", "number"], {"stop": col("n_tokens")}
    )
    start_offset = (col("stop") - col("n_tokens")).alias("start")
    manifest_df = offsets_df.select("file", start_offset, "n_documents", "n_tokens")
    return write_table(manifest_df, f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, token stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    input_dir = qualify_path(spark, input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(input_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                shard = TokenShard(file.read())
            ids = Ragged(shard.ids.read(0, shard.ids.count), shard.offsets)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": entry["start"] + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    num_partitions = choose_partition_count(
        spark, manifest_df.count(), 1, _SHARDS_PER_TASK
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest_df.repartition(num_partitions).mapInArrow(read_partition, schema)


def _group_into_shards(
    parts: Iterable[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[list]:
    buffer, num_tokens = [], 0
    for doc_ids, ids in parts:
        # Copy the document ids so their source batch, including its texts, can be freed.
        buffer.append((pa.concat_arrays([doc_ids]), ids))
        num_tokens += len(ids.values)
        if num_tokens >= shard_tokens:
            yield buffer
            buffer, num_tokens = [], 0
    if buffer:
        yield buffer


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_shard(output_dir: str, content: bytes) -> str:
    fs, path = _resolve_filesystem(output_dir)
    filename = f"{hashlib.sha256(content).hexdigest()[:32]}.pfor"
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, f"{path}/{filename}")
    return filename
