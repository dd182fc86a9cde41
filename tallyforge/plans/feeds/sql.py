"""DuckDB SQL reference queries for the CSV jobs."""

from tallyforge.sources.feeds import DIGITS, FEEDS, PATIENTS, RECEIPTS, TWEETS, Feed

_FIELD_PATTERN = r"""("(?:[^"]|"")*"|[^",\r\n]*)"""


def _build_string_list_sql(values) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def _build_is_number_sql(expr: str, data_type: str) -> str:
    if data_type == "double":
        pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        in_range = f"coalesce(isfinite(try_cast({expr} AS DOUBLE)), false)"
    else:
        pattern = "[+-]?[0-9]+"
        in_range = f"try_cast({expr} AS {data_type}) IS NOT NULL"
    return f"(regexp_full_match({expr}, '{pattern}') AND {in_range})"


_RECORD_CTES = f"""
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
            END AS fields
        FROM csv_lines),
    headers AS (
        SELECT file_id, line_text AS header_text, if(line_text <> '', fields, NULL) AS names
        FROM split WHERE line_no = 1),
    records AS (
        SELECT split.*, coalesce(names, []) AS names,
            CASE WHEN line_no <= 1 THEN NULL
                 WHEN line_text = '' THEN 'blank'
                 WHEN line_text = header_text THEN 'header'
                 WHEN len(fields) = len(names) THEN 'well_formed'
                 ELSE 'malformed' END AS kind
        FROM split LEFT JOIN headers USING (file_id))"""

_REQUIRED_HEADER_CASES = " ".join(
    f"WHEN '{feed.name}' THEN {_build_string_list_sql(feed.needed_headers)}"
    for feed in FEEDS.values()
)

DELIVERY_AUDIT = f"""
    WITH {_RECORD_CTES},
    files AS (
        SELECT file_id, feed, any_value(names) AS names,
            count(*) FILTER (kind = 'blank') AS blank_lines,
            count(*) FILTER (kind = 'header') AS header_lines,
            count(*) FILTER (kind = 'malformed') AS malformed_lines,
            count(*) FILTER (kind = 'well_formed') AS well_formed_lines
        FROM records GROUP BY file_id, feed)
    SELECT file_id, feed, len(names) AS header_fields,
        len(list_filter(CASE feed {_REQUIRED_HEADER_CASES} ELSE [] END, lambda n: NOT list_contains(names, n)))
            AS missing_columns,
        blank_lines, header_lines, malformed_lines, well_formed_lines
    FROM files"""

INFERRED_TYPES = f"""
    WITH {_RECORD_CTES},
    header_names AS (
        SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
        FROM headers),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
        FROM records WHERE kind = 'well_formed')
    SELECT file_id, column_no, column_name,
        CASE WHEN bool_and({_build_is_number_sql("cell", "bigint")}) FILTER (cell <> '') THEN 'bigint'
             WHEN bool_and({_build_is_number_sql("cell", "double")}) FILTER (cell <> '') THEN 'double'
             ELSE 'string' END AS inferred_type,
        count(*) FILTER (cell <> '') AS filled_values,
        count(*) FILTER (cell = '') AS empty_values
    FROM header_names LEFT JOIN cells USING (file_id, column_no)
    GROUP BY file_id, column_no, column_name"""


def _build_feed_load_sql(feed: Feed) -> str:
    select_exprs, bad_number_checks = [], []
    for field in feed.fields:
        raw_values = (
            f"list_transform({_build_string_list_sql(field.headers)}, "
            "lambda n: nullif(fields[list_position(names, n)], ''))"
        )
        cast_expr = f"try_cast({raw_values} AS {field.kind}[])" + (
            "" if field.is_array else "[1]"
        )
        select_exprs.append(
            f"CASE WHEN status = 'ok' THEN {cast_expr} END AS {field.name}"
        )
        if field.kind != "string":
            is_invalid = f"lambda c: c IS NOT NULL AND NOT {_build_is_number_sql('c', field.kind)}"
            bad_number_checks.append(
                f"len(list_filter({raw_values}, {is_invalid})) > 0"
            )
    return f"""
        WITH {_RECORD_CTES},
        judged AS (
            SELECT *, CASE
                WHEN kind <> 'well_formed' THEN kind
                WHEN NOT list_has_all(names, {_build_string_list_sql(feed.needed_headers)}) THEN 'missing_column'
                WHEN {" OR ".join(bad_number_checks)} THEN 'bad_number'
                ELSE 'ok' END AS status
            FROM records WHERE feed = '{feed.name}' AND line_no > 1)
        SELECT file_id, line_no, status, {", ".join(select_exprs)} FROM judged"""


LOADED_RECEIPTS = _build_feed_load_sql(RECEIPTS)
LOADED_PATIENTS = _build_feed_load_sql(PATIENTS)
LOADED_TWEETS = _build_feed_load_sql(TWEETS)
LOADED_DIGITS = _build_feed_load_sql(DIGITS)
