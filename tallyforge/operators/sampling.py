"""Deterministic splitting, shuffling and batching.

All randomness comes from hashing the seed with the row's key, so results do not depend on input
order or partitioning and are stable across task retries. ``rand`` and ``randomSplit`` guarantee
neither. Keys must be unique.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyforge.operators.ordered import add_row_numbers

TRAIN = "train"
TEST = "test"
VALIDATION = "validation"
UNLABELLED = "unlabelled"

_HISTOGRAM_BITS = 12
_MAX_SORT_ROWS = 100_000


def lot(key: str, *seeds: int | Column) -> Column:
    """Return a seeded hash of ``key``, uniform over 64-bit integers and independent per seed."""
    return xxhash64(*map(lit, seeds), key)


def is_sampled(key: str, probability: float, *seeds: int) -> Column:
    """Return a predicate that is true with the given probability, independently for each key."""
    return shiftrightunsigned(lot(key, *seeds), 11) < round(probability * 2**53)


def random_split(
    table: DataFrame, key: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split``: ``test`` with probability ``test_fraction``, otherwise ``train``."""
    is_test = is_sampled(key, test_fraction, seed)
    return table.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


class ExactSampler:
    """Samples an exact number of rows at random, without sorting or shuffling the table.

    A histogram of the key hashes locates the bin containing the cutoff, and that bin is refined
    until it is small enough to sort. Each row is then compared against the cutoff.
    """

    def __init__(self, table: DataFrame, key: str, *seeds: int):
        self._key = key
        self._lot = lot(key, *seeds)
        self._tickets = table.select(self._lot.alias("lot"), col(key).alias("key"))
        self._bins = self._histogram(self._tickets, 64 - _HISTOGRAM_BITS)
        self.rows = sum(count for _, count in self._bins)

    @staticmethod
    def _histogram(hashed_keys: DataFrame, shift: int) -> list[tuple[int, int]]:
        bins = hashed_keys.groupBy(shiftright("lot", shift)).count().toArrow()
        return sorted(zip(*(column.to_pylist() for column in bins.columns)))

    def wins(self, sample_size: int, sortable_rows: int = _MAX_SORT_ROWS) -> Column:
        """Return a predicate matching exactly the ``sample_size`` rows with the lowest hashes."""
        if not 0 < sample_size < self.rows:
            return lit(sample_size > 0)
        hashed_keys = self._tickets
        bins = self._bins
        shift = 64 - _HISTOGRAM_BITS
        while True:
            for cutoff_bin, count in bins:
                if sample_size <= count:
                    break
                sample_size -= count
            hashed_keys = hashed_keys.filter(shiftright("lot", shift) == cutoff_bin)
            if count <= sortable_rows or shift == 0:
                break
            shift = max(shift - _HISTOGRAM_BITS, 0)
            bins = self._histogram(hashed_keys, shift)
        selected = hashed_keys.orderBy("lot", "key").limit(sample_size)
        cutoff = selected.agg(F.max(struct("lot", "key"))).first()[0]
        return (self._lot < cutoff.lot) | (
            (self._lot == cutoff.lot) & (col(self._key) <= cutoff.key)
        )


class ExactSplit(NamedTuple):
    """Split sizes, and the expression that assigns each row to ``train`` or ``validation``."""

    train_rows: int
    val_rows: int
    split: Column


def exact_split(
    table: DataFrame, key: str, val_fraction: float, seed: int
) -> ExactSplit:
    """Sample exactly ``ceil(rows * val_fraction)`` rows for validation, without stratification."""
    sampler = ExactSampler(table, key, seed)
    val_rows = math.ceil(sampler.rows * Fraction(str(val_fraction)))
    split = when(sampler.wins(val_rows), VALIDATION).otherwise(TRAIN)
    return ExactSplit(sampler.rows - val_rows, val_rows, split)


def repeat_rows(table: DataFrame, times: int, counter_column: str) -> DataFrame:
    """Repeat every row ``times`` times, numbering the copies from 1 in ``counter_column``."""
    if times < 1:
        raise ValueError("rows must be repeated at least once")
    return table.withColumn(counter_column, explode(sequence(lit(1), lit(times))))


def epoch_shuffle(table: DataFrame, key: str, epochs: int, seed: int) -> DataFrame:
    """Repeat every row per ``epoch`` and add ``place``, its 0-based index in that epoch's order."""
    hashed = repeat_rows(table, epochs, "epoch").withColumn(
        "_lot", lot(key, seed, col("epoch"))
    )
    return add_row_index(hashed, ["_lot", key], ["epoch"]).drop("_lot")


def repeat_and_shuffle(table: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Cycle through the table, reshuffling on each pass, and return the first ``limit`` rows.

    Adds the 1-based ``pass_no`` and ``place``, a 0-based index across all passes.
    """
    sampler = ExactSampler(table, key, seed, 1)
    row_count = max(sampler.rows, 1)
    # Filter out rows beyond the limit in the first pass before sorting.
    passes = epoch_shuffle(
        table.filter(sampler.wins(limit)), key, -(-limit // row_count), seed
    )
    global_index = (col("pass_no") - 1).cast("bigint") * row_count + col("place")
    indexed = passes.withColumnRenamed("epoch", "pass_no").withColumn(
        "place", global_index
    )
    return indexed.filter(col("place") < limit)


def add_row_index(
    table: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, each row's 0-based index in the given order within its group."""
    return add_row_numbers(table, order_by, "place", group_by).withColumn(
        "place", col("place") - 1
    )


def assign_batches(placed: DataFrame, size: int, steps: int | None = None) -> DataFrame:
    """Add the 0-based ``batch_id`` and ``slot`` to rows indexed by ``place``.

    With ``steps``, only that many batches are kept; otherwise the last batch may be partial.
    """
    batches = placed.withColumns(
        {
            "batch_id": expr(f"place div {int(size)}"),
            "slot": (col("place") % size).cast("int"),
        }
    )
    return batches if steps is None else batches.filter(col("batch_id") < steps)


def pack_batches(
    batches: DataFrame, batch_key: Sequence[str], **lists: str
) -> DataFrame:
    """Return one row per batch. Each ``name=column`` keyword collects an array in slot order."""
    members = sort_array(collect_list(struct("slot", *lists.values()))).alias("members")
    arrays = (col("members")[column].alias(name) for name, column in lists.items())
    return batches.groupBy(*batch_key).agg(members).select(*batch_key, *arrays)
