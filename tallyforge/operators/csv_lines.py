"""Parse raw CSV records using the header of each record's source file.

The input has one row per record: ``file_id``, ``line_no``, ``feed`` and ``line_text``. Records are
never grouped by file. Header metadata is joined to each record instead, so one very large file is
processed with the same parallelism as any other dataset of that size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    sha1,
    size,
    transform,
    when,
)

from tallyforge.functions.csv_records import (
    field_text,
    cast_field,
    has_invalid_integer,
    split_record,
)
from tallyforge.functions.lookup import array_literal, evaluate_once
from tallyforge.operators.sizing import join_lookup
from tallyforge.sources.feeds import FEEDS, Feed
from tallyforge.sources.scratch import materialise

OK = "ok"
WELL_FORMED = "well_formed"
LINE_KINDS = ("blank", "header", "malformed", WELL_FORMED)
TYPES_BY_WIDTH = ["bigint", "double", "string"]


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_text`` and its hash, ``layout``, for each file that has a line 1.

    The result is materialised so that the records are scanned for headers only once.
    """
    text = col("line_text")
    headers = lines.filter(col("line_no") == 1).select(
        "file_id", text.alias("header_text"), sha1(text).alias("layout")
    )
    return materialise(headers, "headers")


def _parse_header_names() -> Column:
    """Parse column names from ``header_text``; a missing, empty or invalid header gives ``[]``."""
    text = col("header_text")
    names = when(text != "", transform(split_record(text), field_text))
    return coalesce(names, array())


def _classify_lines(
    lines: DataFrame, headers: DataFrame, **header_metadata: Column
) -> DataFrame:
    """Add ``fields``, ``kind`` (null for line 1) and header metadata to each line.

    Many files share a few distinct headers, so files reference their header by hash. This keeps
    both lookup tables small enough to broadcast, and each distinct header is parsed only once.
    """
    layouts = (
        headers.select("layout", "header_text")
        .distinct()
        .withColumn("names", _parse_header_names())
        .withColumns({"header_fields": size("names"), **header_metadata})
        .drop("names")
    )
    text = col("line_text")
    kind = (
        when(col("line_no") <= 1, None)
        .when(text == "", "blank")
        .when(text == col("header_text"), "header")
        .when(array_size("fields") == col("header_fields"), WELL_FORMED)
        .otherwise("malformed")
    )
    return (
        lines.transform(
            join_lookup, headers.select("file_id", "layout"), ["file_id"], ["line_no"]
        )
        .transform(join_lookup, layouts, ["layout"], spread_by=["file_id", "line_no"])
        .withColumn("fields", split_record(text))
        .withColumn("kind", kind)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's header fields, missing required columns, and lines of each kind."""
    counts = [
        count_if(col("kind") == kind).alias(f"{kind}_lines") for kind in LINE_KINDS
    ]
    headers = extract_file_headers(lines)
    file_counts = (
        _classify_lines(lines, headers).groupBy("file_id", "feed").agg(*counts)
    )
    required_headers = array()
    for feed in FEEDS.values():
        names = array_literal(feed.needed_headers, "array<string>")
        required_headers = when(col("feed") == feed.name, names).otherwise(
            required_headers
        )
    names = _parse_header_names()
    return file_counts.join(headers, "file_id", "left").select(
        "file_id",
        "feed",
        size(names).alias("header_fields"),
        size(array_except(required_headers, names)).alias("missing_columns"),
        *(f"{kind}_lines" for kind in LINE_KINDS),
    )


def infer_type_index(field: Column) -> Column:
    """Return the ``TYPES_BY_WIDTH`` index of a field's narrowest type, or null if it is empty."""
    return (
        when(field == "", None)
        .when(cast_field(field, "bigint").isNotNull(), 0)
        .when(cast_field(field, "double").isNotNull(), 1)
        .otherwise(2)
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, using only well-formed lines."""
    well_formed = when(col("kind") == WELL_FORMED, col("fields"))
    headers = extract_file_headers(lines)
    fields = posexplode(well_formed).alias("place", "field")
    values = _classify_lines(lines, headers).select("file_id", fields)
    field = col("field")
    column_stats = values.groupBy("file_id", "place").agg(
        F.max(infer_type_index(field)).alias("width"),
        count_if(field != "").alias("filled"),
        count_if(field == "").alias("empty"),
    )
    columns = headers.select(
        "file_id", posexplode(_parse_header_names()).alias("place", "column_name")
    )
    return columns.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        "column_name",
        coalesce(get(lit(TYPES_BY_WIDTH), "width"), lit("string")).alias(
            "inferred_type"
        ),
        coalesce("filled", lit(0)).alias("filled_values"),
        coalesce("empty", lit(0)).alias("empty_values"),
    )


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the files of ``feed`` into one row per line after the header, each with a ``status``.

    An ``ok`` row has the feed's typed columns. A rejected row has its ``line_text`` instead and
    the first reason that applies: ``blank``, ``header``, ``malformed``, ``missing_column`` or
    ``bad_number``.
    """
    required_headers = array_literal(feed.needed_headers, "array<string>")
    header_metadata = {
        "complete": size(array_except(required_headers, "names")) == 0,
        "places": evaluate_once(
            col("names"), lambda names: _find_header_positions(feed.headers, names)
        ),
    }
    lines = lines.filter(col("feed") == feed.name)
    records = _classify_lines(lines, extract_file_headers(lines), **header_metadata)
    records = _extract_fields(records.filter(col("line_no") > 1), feed)

    typed_columns, has_bad_number = {}, lit(False)
    for field in feed.fields:
        text = col(f"_{field.name}")
        if field.is_array:
            typed_columns[field.name] = text.try_cast(f"array<{field.kind}>")
            has_bad_number |= has_invalid_integer(text)
        else:
            typed_columns[field.name] = cast_field(text, field.kind)
            if field.kind != "string":
                has_bad_number |= (text != "") & isnull(field.name)
    status = (
        when(col("kind") != WELL_FORMED, col("kind"))
        .when(~col("complete"), "missing_column")
        .when(has_bad_number, "bad_number")
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return (
        records.withColumns(typed_columns)
        .withColumn("status", status)
        .select(
            "file_id",
            "line_no",
            "status",
            *(when(is_valid, col(name)).alias(name) for name in feed.columns),
            when(~is_valid, col("line_text")).alias("line_text"),
        )
    )


def _find_header_positions(expected_names: list[str], header_names: Column) -> Column:
    """Return each expected name's first zero-based position in the header, or -1 if missing."""
    return transform(
        array_literal(expected_names, "array<string>"),
        lambda name: (array_position(header_names, name) - 1).cast("int"),
    )


def _extract_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Extract each column's raw field or fields as ``_<column>``, using the positions in ``places``.

    Reordering all fields in one step keeps the downstream generated code small enough to compile.
    """
    ordered = transform("places", lambda position: get("fields", position))
    raw_columns, offset = {}, 0
    for field in feed.fields:
        field_slice = F.slice("ordered", offset + 1, len(field.headers))
        raw_columns[f"_{field.name}"] = (
            field_slice if field.is_array else get("ordered", offset)
        )
        offset += len(field.headers)
    return records.withColumn("ordered", ordered).withColumns(raw_columns)
