"""Validation and parsing of RFC 4180 CSV records.

Spark's CSV parser silently repairs malformed quoting and assumes all files share a header. An
audit must do neither, so records are matched directly against the RFC grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    exists,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long records.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_DOUBLE_PATTERN = rf"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE]{_INTEGER_PATTERN})?+"

# Bit flags for a physical line's role in a multiline record. OPENS and CLOSES can both be set.
OPENS, CLOSES, PASSES = 1, 2, 4


def classify_line_quoting(line: Column) -> Column:
    """Return bit flags for whether a line could start, end or continue a multiline record."""
    can_open = line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")
    can_close = line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z')
    can_continue = ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})'
    )
    boundary_flags = can_open.cast("int") * OPENS + can_close.cast("int") * CLOSES
    return when(can_continue, PASSES).otherwise(boundary_flags).cast("tinyint")


def split_record(line: Column) -> Column:
    """Split a record into fields without their outer quotes, or return null if it is malformed.

    Inner quotes stay escaped; use ``field_text`` to unescape string fields.
    """
    is_simple = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1)
    return when(is_simple, split(line, ",")).when(line.rlike(_RECORD_PATTERN), fields)


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_record``."""
    return replace(field, lit('""'), lit('"'))


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``string``, ``int``, ``bigint`` or ``double``.

    Return null if the field is empty or, for numeric types, is not a plain finite number in range.
    """
    if data_type == "string":
        return when(field != "", field_text(field))
    if data_type == "double":
        number = field.try_cast("double")
        return when(
            field.rlike(rf"\A{_DOUBLE_PATTERN}\z") & (F.abs(number) < float("inf")),
            number,
        )
    return when(field.rlike(rf"\A{_INTEGER_PATTERN}\z"), field.try_cast(data_type))


def is_invalid_number(field: Column, data_type: str) -> Column:
    """Check whether a field is non-empty but cannot be parsed as the given numeric type."""
    return (field != "").eqNullSafe(True) & cast_field(field, data_type).isNull()


def has_invalid_integer(fields: Column) -> Column:
    """Check whether any non-empty field in the array is not a valid 32-bit integer.

    As a fast path, a single regex match accepts rows containing only short unsigned integers.
    """
    all_short_unsigned = array_join(fields, '",').rlike(
        r'\A[0-9]{0,9}+(?:",[0-9]{0,9}+)*+\z'
    )
    return ~all_short_unsigned & exists(
        fields, lambda field: is_invalid_number(field, "int")
    )
