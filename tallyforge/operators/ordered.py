"""Row numbers and running totals that scale to tables and groups of any size.

A window function processes each group in a single task. This module instead splits the sort order
into ranges of roughly equal size, regardless of where groups begin and end:

1. sample the sort keys to choose the range boundaries;
2. pre-aggregate the summed columns to get the offset at each boundary;
3. shuffle once by range, and add each range's offset to its window totals.

The boundaries are literals in the plan, so a retried task sees exactly the rows it saw before.
``repartitionByRange`` resamples on every run and would need the sorted rows materialised first.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyforge.functions.aggregates import total
from tallyforge.functions.lookup import array_literal
from tallyforge.operators.sizing import choose_partition_count
from tallyforge.sources.scratch import materialise

# A task buffers its range twice (sort and window) and shares executor memory with other tasks.
ROWS_PER_RANGE = 1_000_000
_LEAST_ROWS = 50

# Past this limit, ranges get larger instead of more numerous, and their sorts spill to disk.
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 2_000_000

SORT_KEY = "_sort_key"
RANGE = "_range"
_COPY = "_copy"
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def running_totals(
    table: DataFrame,
    order_by: Sequence[str],
    terms: Mapping[str, Column],
    group_by: Sequence[str] = (),
    position: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add per-group running totals of ``terms`` and an optional 1-based ``position`` column.

    The order is ascending with nulls last; ties are ordered arbitrarily. A null term is skipped,
    and the total on its row is null. The output partitions are in sort order, so the result can
    be written without sorting again.

    ``table`` is scanned several times and must return the same rows each time: materialise it
    first if it is expensive or non-deterministic.
    """
    row_count = table.count()
    partitions = choose_partition_count(
        table.sparkSession, row_count, _LEAST_ROWS, rows_per_range
    )
    num_ranges = min(partitions, _MAX_RANGES)
    key = _sort_key(group_by, order_by)
    boundaries = sample_range_boundaries(table, key, row_count, num_ranges)
    if any(lower == upper for lower, upper in zip(boundaries, boundaries[1:])):
        # A skewed key fills a whole range. Materialise a unique tiebreaker so it can be split.
        table = materialise(
            table.withColumn(_COPY, monotonically_increasing_id()), "copies"
        )
        order_by = [*order_by, _COPY]
        key = _sort_key(group_by, order_by)
        boundaries = sample_range_boundaries(table, key, row_count, num_ranges)

    keyed = table.withColumn(SORT_KEY, key)
    boundaries_type = ArrayType(keyed.schema[SORT_KEY].dataType)
    ranged = assign_ranges(keyed, boundaries, boundaries_type)
    groups = [{name: boundary[name] for name in group_by} for boundary in boundaries]
    boundary_groups = array_literal(groups, boundaries_type)

    def mask_other_groups(boundary_id: Column, value: Column) -> Column:
        """Return ``value`` for rows in the group containing the boundary, otherwise null."""
        for name in group_by:
            value = when(
                col(name).eqNullSafe(get(boundary_groups, boundary_id)[name]), value
            )
        return value

    all_terms = {position: lit(1), **terms} if position else terms
    end, start = col(RANGE), col(RANGE) - 1
    # Mask instead of filtering: a predicate pushed through the binary search doubles at each step.
    masked = {name: mask_other_groups(end, term) for name, term in all_terms.items()}
    offsets = mask_other_groups(
        start, get(_compute_range_offsets(ranged, masked, groups), start)
    )
    running_window = (
        Window.partitionBy(*group_by, RANGE)
        .orderBy(*map(asc_nulls_last, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: when(
            term.isNotNull(),
            coalesce(offsets[name], lit(0)) + F.sum(term).over(running_window),
        )
        for name, term in all_terms.items()
    }
    return (
        ranged.repartitionById(len(boundaries) + 1, RANGE)
        .withColumns(totals)
        .drop(RANGE, _COPY)
    )


def add_row_numbers(
    table: DataFrame,
    order_by: Sequence[str],
    position: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Sort a table and add 1-based row numbers within each group."""
    return running_totals(table, order_by, {}, group_by, position)


def _sort_key(group_by: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a struct sort key. An is-null flag before each ``order_by`` value sorts nulls last."""
    order_fields = [
        field
        for name in order_by
        for field in (isnull(name).alias(f"_no_{name}"), col(name))
    ]
    return struct(*group_by, *order_fields)


def sample_range_boundaries(
    table: DataFrame, key: Column, row_count: int, num_ranges: int
) -> list[dict]:
    """Sample the sort keys and return the lower boundary of every range after the first."""
    if num_ranges == 1:
        return []
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, row_count)
    sample = table.sample(sample_size / row_count, seed=0).select(key.alias(SORT_KEY))
    # One task sorts the bounded sample, spilling if keys are long, and returns only the boundaries.
    sorted_sample = sample.repartition(1).sortWithinPartitions(SORT_KEY)
    indexed = sorted_sample.withColumn("place", monotonically_increasing_id())
    boundaries = indexed.filter(
        (col("place") > 0) & (col("place") * num_ranges % sample_size < num_ranges)
    )
    json_rows = boundaries.select(to_json(SORT_KEY, _EXACT_JSON)).collect()
    return [json.loads(boundary) for (boundary,) in json_rows[: num_ranges - 1]]


def assign_ranges(
    keyed: DataFrame, boundaries: list[dict], boundaries_type: ArrayType
) -> DataFrame:
    """Replace ``SORT_KEY`` with ``RANGE``, the number of boundaries <= it, using binary search."""
    range_id = col(RANGE)
    keyed = keyed.withColumn(RANGE, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        pivots = array_literal(boundaries[stride - 1 :: 2 * stride], boundaries_type)
        in_upper_half = (col(SORT_KEY) >= get(pivots, range_id)).eqNullSafe(True)
        keyed = keyed.withColumn(RANGE, range_id * 2 + in_upper_half.cast("int"))
    return keyed.drop(SORT_KEY)


def _compute_range_offsets(
    ranged: DataFrame, terms: Mapping[str, Column], groups: list[dict]
) -> Column:
    """Return, for each boundary, the totals of the preceding rows in the group containing it."""
    per_range = ranged.groupBy(RANGE).agg(
        struct(*(total(term).alias(name) for name, term in terms.items())).alias(
            "totals"
        )
    )
    range_totals = dict(per_range.collect()) if groups else {}
    zeros = dict.fromkeys(terms, 0)
    offsets = []
    for boundary_id, group in enumerate(groups):
        previous = (
            offsets[-1] if boundary_id and groups[boundary_id - 1] == group else zeros
        )
        increment = range_totals.get(boundary_id, zeros)
        offsets.append({name: previous[name] + increment[name] for name in terms})
    return array_literal(offsets, ArrayType(per_range.schema["totals"].dataType))
