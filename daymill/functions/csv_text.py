"""Strict parsing of CSV text stored in a column (RFC 4180 quoting).

``from_csv`` tolerates unclosed quotes, accepts ``1f`` as a number and parses only one record, so it
cannot report why a line is malformed or parse a whole file. These expressions support both. Repeated
groups are possessive, which keeps matching linear and avoids stack overflows on text of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*+{_FIELD_PATTERN}\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each data type. Surrounding whitespace is never allowed.
_TYPE_PATTERNS = {
    LongType: r"\A[+-]?[0-9]+\z",
    DoubleType: _DECIMAL_PATTERN,
    DecimalType: _DECIMAL_PATTERN,
    BooleanType: r"\A(?i:true|false)\z",
    DateType: _DATE_PATTERN + r"\z",
    TimestampType: _DATE_PATTERN
    + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})? UTC\z",
}


def is_well_quoted(text: Column) -> Column:
    """Check that every quote opens a field, closes a field or is escaped by doubling inside a field."""
    return ~text.contains('"') | text.rlike(_VALID_QUOTING_PATTERN)


def split_records(content: Column) -> Column:
    """Split a correctly quoted file into records on LF or CRLF line endings, skipping blank lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into unquoted fields. Empty fields become empty strings."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid for that type."""
    if isinstance(data_type, StringType):
        return when(field != "", field)
    return when(field.rlike(_TYPE_PATTERNS[type(data_type)]), field.try_cast(data_type))
