"""Invertible Bloom lookup table (IBLT) sketches of paragraphs, using only DataFrame functions.

Each paragraph digest is inserted into one cell in each of three hash tables. A cell stores a count,
the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels their shared
digests. The difference is decoded by peeling: a digest is recovered from a pure cell (one holding a
single digest) and removed from its other cells, exposing more pure cells until the sketch is empty.
If peeling stalls, both sketches are rebuilt at four times the width.

A sketch is stored as a sorted array of its non-empty cells. All functions are row-level
expressions, so there is no shuffle, and ties, duplicate rows, extra columns and empty DataFrames
need no special handling. Null, empty and blank texts have no paragraphs. Texts are never truncated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyforge.functions.lookup import evaluate_once

DEFAULT_SKETCH_WIDTH = 16

_NUM_HASH_TABLES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_SKETCH_WIDTH = 1 << 29
_MAX_PEELING_STEPS = 24
_CELL_FIELDS = ("cell", "count", "digests", "checks")


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's non-blank lines."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: line.rlike(r"\S"))
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def version(text: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Return a struct of a text's ``sketch`` and the ``digests`` needed to build a wider one."""
    return evaluate_once(
        paragraph_digests(text),
        lambda digests: struct(
            build_sketch(digests, lit(width)).alias("sketch"), digests.alias("digests")
        ),
    )


def build_sketch(digests: Column, width: Column) -> Column:
    """Build a sketch from distinct digests, with ``width`` cells per hash table."""
    return _aggregate_cells(_build_cell_entries(digests, 1, width))


def subtract_sketches(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left``. Both sketches must have the same width."""
    negated = transform(right, lambda cell: cell.withField("count", -cell["count"]))
    return _aggregate_cells(concat(left, negated))


def decode_sketch(difference: Column, width: Column) -> Column:
    """Decode a difference into ``only_left`` and ``only_right`` digests and a ``complete`` flag."""

    def make_state(
        cells: Column, left: Column, right: Column, stalled: Column
    ) -> Column:
        fields = {
            "cells": cells,
            "only_left": left,
            "only_right": right,
            "stuck": stalled,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def peel_step(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            left, right = digests[0], digests[1]
            entries = concat(
                state["cells"],
                _build_cell_entries(left, -1, width),
                _build_cell_entries(right, 1, width),
            )
            stalled = size(left) + size(right) == 0
            return make_state(
                when(stalled, state["cells"]).otherwise(_aggregate_cells(entries)),
                concat(state["only_left"], left),
                concat(state["only_right"], right),
                stalled,
            )

        pure_digests = array(
            *(_get_pure_cell_digests(state["cells"], sign) for sign in (1, -1))
        )
        return when(state["stuck"], state).otherwise(
            evaluate_once(pure_digests, remove_digests)
        )

    def finish(state: Column) -> Column:
        return _make_decode_result(
            state["only_left"], state["only_right"], size(state["cells"]) == 0
        )

    initial_state = make_state(
        difference, _empty_digests(), _empty_digests(), lit(False)
    )
    return aggregate(
        array_repeat(lit(0), _MAX_PEELING_STEPS), initial_state, peel_step, finish
    )


def reconcile_versions(
    left: Column, right: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Diff two ``version`` structs with ``decode_sketch``, increasing the width until complete."""
    widths = [width]
    while widths[-1] * _WIDTH_GROWTH_FACTOR <= _MAX_SKETCH_WIDTH:
        widths.append(widths[-1] * _WIDTH_GROWTH_FACTOR)

    def reconcile(versions: Column) -> Column:
        def try_decode(result: Column, current_width: Column) -> Column:
            def get_sketch(text_version: Column) -> Column:
                rebuilt = build_sketch(text_version["digests"], current_width)
                return when(current_width == width, text_version["sketch"]).otherwise(
                    rebuilt
                )

            difference = evaluate_once(
                transform(versions, get_sketch),
                lambda pair: subtract_sketches(pair[0], pair[1]),
            )
            return when(result["complete"], result).otherwise(
                decode_sketch(difference, current_width)
            )

        initial_result = _make_decode_result(
            _empty_digests(), _empty_digests(), lit(False)
        )
        return aggregate(lit(widths), initial_result, try_decode)

    return evaluate_once(array(left, right), reconcile)


def jaccard_similarity(
    left: Column, right: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Return the Jaccard similarity of two versions' paragraph sets, or 1 if both are empty."""

    def compute_similarity(diff: Column) -> Column:
        left_size = size(left["digests"])
        intersection = left_size - size(diff["only_left"])
        union = left_size + size(diff["only_right"])
        return coalesce(try_divide(intersection, union), lit(1.0))

    return evaluate_once(reconcile_versions(left, right, width), compute_similarity)


def to_fingerprint(cells: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Serialise a sketch as its width, then hexadecimal ``cell:count:digests:checks`` per cell."""
    encoded = transform(
        cells, lambda cell: concat_ws(":", *(F.hex(cell[n]) for n in _CELL_FIELDS))
    )
    return concat_ws(" ", lit(str(width)), encoded)


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a fingerprint into a sketch for ``subtract_sketches``; no source text is needed."""

    def parse_cell(encoded: Column) -> Column:
        values = [
            conv(split(encoded, ":")[i], 16, -10) for i in range(len(_CELL_FIELDS))
        ]
        return _make_cell(
            *(v.cast(dtype) for v, dtype in zip(values, ("int", "int", "long", "long")))
        )

    return transform(regexp_extract_all(fingerprint, lit(r" (\S+)")), parse_cell)


def _make_cell(*fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in zip(_CELL_FIELDS, fields)))


def _make_decode_result(left: Column, right: Column, complete: Column) -> Column:
    return struct(
        left.alias("only_left"), right.alias("only_right"), complete.alias("complete")
    )


def _empty_digests() -> Column:
    return array().cast("array<bigint>")


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one cell entry with the given ``count`` per digest and hash table."""

    def build_table_entries(table_index: int) -> Column:
        def build_entry(digest: Column) -> Column:
            bucket = pmod(xxhash64(digest, width + table_index), width).cast("int")
            return _make_cell(
                table_index * width + bucket, lit(count), digest, xxhash64(digest)
            )

        return transform(digests, build_entry)

    return concat(*map(build_table_entries, range(_NUM_HASH_TABLES)))


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate entries by cell index and drop cells that cancel to zero."""

    def merge(acc: Column, entry: Column) -> Column:
        xor_sums = (acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks"))
        return _make_cell(acc["cell"], acc["count"] + entry["count"], *xor_sums)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def mark_group_end(entry: Column, index: Column) -> Column:
            next_is_same_cell = entry["cell"] == get(sorted_entries, index + 1)["cell"]
            return when(next_is_same_cell, 0).otherwise(index + 1)

        def reduce_groups(group_ends: Column) -> Column:
            def reduce_group(end: Column, group_index: Column) -> Column:
                start = coalesce(get(group_ends, group_index - 1), lit(0))
                preceding = F.slice(sorted_entries, start + 1, end - start - 1)
                return aggregate(preceding, sorted_entries[end - 1], merge)

            return transform(group_ends, reduce_group)

        return evaluate_once(
            array_remove(transform(sorted_entries, mark_group_end), 0), reduce_groups
        )

    return F.filter(
        evaluate_once(sort_array(entries), aggregate_sorted),
        lambda cell: (cell["checks"] != 0)
        | (cell["digests"] != 0)
        | (cell["count"] != 0),
    )


def _get_pure_cell_digests(cells: Column, sign: int) -> Column:
    def is_pure(cell: Column) -> Column:
        return (cell["count"] == sign) & (cell["checks"] == xxhash64(cell["digests"]))

    return array_distinct(F.filter(cells, is_pure)["digests"])
