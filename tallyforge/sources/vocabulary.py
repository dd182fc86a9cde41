"""Load and validate the WordPiece vocabulary, and save it alongside encoded data."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyforge.operators.sizing import collect_if_small
from tallyforge.sources.files import read_bytes, size_in_bytes
from tallyforge.sources.scratch import write_table

PAD, UNK, CLS, SEP, MASK = SPECIAL_TOKENS = (
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "[MASK]",
)

# The prefix for non-initial subwords, and the length above which a word maps to [UNK].
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100

# The vocabulary is part of the model, so every task holds it in memory. Published vocabularies
# have 30,000 to 500,000 tokens.
MAX_TOKENS = 2_000_000
_MAX_LIST_BYTES = 64 << 20


class Vocabulary:
    """A ``(token, token_id)`` table, validated for size and required special tokens."""

    def __init__(self, table: DataFrame):
        self.table = table.select("token", "token_id")
        within_max_length = (
            length("token") <= len(CONTINUATION_PREFIX) + MAX_WORD_LENGTH
        )
        entries = collect_if_small(self.table.filter(within_max_length), MAX_TOKENS)
        if entries is None:
            raise ValueError(f"a vocabulary holds at most {MAX_TOKENS} tokens")
        self.ids = dict(
            zip(entries["token"].to_pylist(), entries["token_id"].to_pylist())
        )
        if missing := [token for token in SPECIAL_TOKENS if token not in self.ids]:
            raise ValueError(f"the vocabulary lacks {', '.join(missing)}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a Parquet table, or a ``.txt`` file with one token per line and IDs from 0."""
        if not path.endswith(".txt"):
            return cls(spark.read.parquet(path))
        if size_in_bytes(spark, path) > _MAX_LIST_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        tokens = [line.decode() for line in read_bytes(spark, path).splitlines()]
        entries = pa.table({"token": tokens, "token_id": range(len(tokens))})
        return cls(spark.createDataFrame(entries))

    def save(self, path: str) -> DataFrame:
        """Write the vocabulary, preserving token IDs for ``load``, and return the written table."""
        return write_table(self.table, path)
