"""Deduplication and upserts by key, in a single pass or incrementally per delivery."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from tallyforge.functions.dates import period
from tallyforge.operators.sizing import can_broadcast
from tallyforge.sources.deliveries import Delivery
from tallyforge.sources.scratch import materialise
from tallyforge.sources.stored import StoredTable

CHANGE_COLUMN = "change"
MONTH_COLUMN = "stored_month"

_MAX_POINT_LOOKUP_KEYS = 100
# Below this size, shuffling the whole delivery is faster than finding its conflicting keys.
_SIFTED_FROM_ROWS = 100_000


def get_latest_records(
    table: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` columns for each key.

    Uses an aggregate instead of a window, so skewed keys are reduced before the shuffle.
    """
    values = struct(*(name for name in table.columns if name not in key))
    latest = table.groupBy(*key).agg(max_by(values, struct(*version)).alias("_row"))
    return latest.select(*key, "_row.*").select(table.columns)


def append_new_records(
    table: StoredTable, delivery: Delivery, key: str, time_column: str
) -> None:
    """Deduplicate a delivery and append the rows not yet in the table. Idempotent per delivery.

    Rows with the same ``key`` must be exact duplicates, so they share a timestamp. The table is
    partitioned by that timestamp's month, and keys are read only from the delivery's months.
    """
    if table.skips(delivery.name):
        return
    month = period(col(time_column).cast("date")).alias(MONTH_COLUMN)
    rows = delivery.rows.dropDuplicates([key])
    if table.exists:
        months = [
            row[MONTH_COLUMN]
            for row in delivery.rows.select(month).distinct().collect()
        ]
        rows = rows.join(table.read(months).select(key), key, "anti")
    table.append(
        delivery.name,
        rows.select(*delivery.rows.columns, month),
        partition_by=MONTH_COLUMN,
    )


class UpsertTable:
    """A merge-on-read table with one current row per key, into which deliveries are upserted.

    A merge appends only changelog rows: inserts (``change`` 1), and retractions with the key and
    version of the rows they replace (``change`` -1). It therefore reads only those columns of the
    table, and its writes scale with the delivery. Retractions also carry the ``taken_back``
    columns, so downstream totals can be updated by summing the signed rows. Rows with a null key
    are quarantined in the same write (``change`` 0). Version columns must not be null.

    Every few merges, small folders are compacted into one that is sorted by key and omits the rows
    replaced within it. A merge filters on the keys that it may need, so Parquet statistics prune
    the other files, row groups and pages.
    """

    def __init__(
        self,
        stored: StoredTable,
        key: Sequence[str],
        version: Sequence[str],
        taken_back: Sequence[str] = (),
    ):
        self.stored = stored
        self.key = list(key)
        self.version = list(version)
        self.taken_back = list(taken_back)

    def merge(self, delivery: Delivery) -> None:
        """Insert new keys and update those with a higher version. Idempotent per delivery."""
        if self.stored.skips(delivery.name):
            return
        has_key = functools.reduce(operator.and_, map(isnotnull, self.key))
        changes = self._changes(delivery.rows.filter(has_key))
        quarantined = delivery.rows.filter(~has_key).withColumn(CHANGE_COLUMN, lit(0))
        self.stored.append(delivery.name, changes.union(quarantined), tidy=self._tidy)

    def changes_of(self, delivery: str) -> DataFrame:
        """Return the changelog rows written by one merge."""
        return self.stored.read(delivery=delivery)

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        retractions = self._signed(-1).select(*self.key, *self.version)
        inserts = self._signed(1)
        return inserts.join(retractions, retractions.columns, "anti").select(
            inserts.columns
        )

    def read_repeatedly(self, predicate: Column) -> DataFrame:
        """Return the current rows matching ``predicate``, optimised for repeated reads.

        The result is materialised only if the retractions are too large for a broadcast anti join.
        """
        retractions = self._signed(-1).select(*self.key, *self.version)
        if not can_broadcast(retractions):
            return materialise(self.read().filter(predicate), "current-rows")
        inserts = self._signed(1).filter(predicate)
        return inserts.join(broadcast(retractions), retractions.columns, "anti").select(
            inserts.columns
        )

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined for having a null key."""
        return self._signed(0)

    def compact(self, name: str) -> None:
        """Rewrite the table without its replaced rows. Past deliveries stay marked as processed."""
        current = self.read().withColumn(CHANGE_COLUMN, lit(1))
        self.stored.replace(
            name, current.union(self.set_aside().withColumn(CHANGE_COLUMN, lit(0)))
        )

    def rows_near(self, incoming: DataFrame) -> DataFrame:
        """Read stored rows by point lookup for a few incoming keys, or by key range for many."""
        key = col(self.key[0])
        count, min_key, max_key = incoming.agg(
            F.count(key), F.min(key), F.max(key)
        ).first()
        predicate = key.between(min_key, max_key)
        if count <= _MAX_POINT_LOOKUP_KEYS:
            key_filters = (key == value for (value,) in incoming.select(key).collect())
            predicate = functools.reduce(operator.or_, key_filters, lit(False))
        return self._signed(1).filter(predicate)

    def _tidy(self, rows: DataFrame) -> DataFrame:
        """Drop matching insert and retraction pairs, and sort the remaining changes by key."""
        changes = rows.filter(col(CHANGE_COLUMN) != 0).repartitionByRange(
            *self.key, *self.version
        )
        net_change = F.sum(CHANGE_COLUMN).over(
            Window.partitionBy(*self.key, *self.version)
        )
        remaining = (
            changes.withColumn("_net", net_change).filter("_net <> 0").drop("_net")
        )
        return remaining.union(rows.filter(col(CHANGE_COLUMN) == 0))

    def _signed(self, change: int) -> DataFrame:
        return (
            self.stored.read().filter(col(CHANGE_COLUMN) == change).drop(CHANGE_COLUMN)
        )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Compute the changelog rows. If few keys conflict, only their rows are shuffled."""
        keys, existing = incoming.select(self.key), None
        if self.stored.exists:
            existing = self.rows_near(incoming).select(
                *self.key, *self.version, *self.taken_back
            )
            keys = keys.union(existing.select(self.key))
        if incoming.count() < _SIFTED_FROM_ROWS:
            return self._contest(incoming, existing)
        duplicates = (
            keys.groupBy(self.key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
        )
        conflicting_keys = materialise(duplicates.select(self.key), "contested-keys")
        if not can_broadcast(conflicting_keys):
            return self._contest(incoming, existing)

        def filter_keys(rows: DataFrame, how: str) -> DataFrame:
            return rows.join(broadcast(conflicting_keys), self.key, how).select(
                rows.columns
            )

        resolved = self._contest(
            filter_keys(incoming, "semi"),
            None if existing is None else filter_keys(existing, "semi"),
        )
        return resolved.union(
            filter_keys(incoming, "anti").withColumn(CHANGE_COLUMN, lit(1))
        )

    def _contest(self, incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
        candidates = incoming.withColumn("_stored", lit(False))
        if existing is not None:
            existing = existing.join(
                incoming.select(self.key).distinct(), self.key, "semi"
            )
            existing = existing.withColumn("_stored", lit(True))
            candidates = candidates.unionByName(existing, allowMissingColumns=True)

        # Version ties go to the stored row, so duplicates produce no changes.
        rank = struct(*self.version, "_stored")
        row = struct(*(name for name in candidates.columns if name not in self.key))
        latest = candidates.groupBy(self.key).agg(
            max_by(row, rank).alias("_new"),
            max_by(row, when(col("_stored"), rank)).alias("_old"),
        )
        changes = stack(lit(2), lit(1), "_new", lit(-1), "_old").alias(
            CHANGE_COLUMN, "_row"
        )
        return (
            latest.filter(~col("_new._stored"))
            .select(*self.key, changes)
            .filter(col("_row").isNotNull())
            .select(*self.key, "_row.*", CHANGE_COLUMN)
            .select(*incoming.columns, CHANGE_COLUMN)
        )
