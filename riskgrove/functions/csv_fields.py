"""Column expressions for parsing a single CSV line.

Spark's built-in CSV reader repairs stray quotes and accepts `40d` or `0x1p3` as numbers. For
training data such lines must be reported instead, so the parsing rules are implemented here.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

# Field values that are treated as missing.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "null", "NULL")

# The CSV representation of infinity.
INFINITY = "inf"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_NUMBER_PATTERN = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|-?inf)"
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def content(line: Column) -> Column:
    """Strip a leading byte order mark and a trailing carriage return from the line."""
    needs_stripping = line.startswith(_BYTE_ORDER_MARK) | line.endswith("\r")
    stripped = regexp_extract(line, rf"(?s)\A{_BYTE_ORDER_MARK}?+(.*(?=\r\z)|.*)", 1)
    return when(needs_stripping, stripped).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether the line's content is empty or only spaces and tabs."""
    return line.rlike(rf"\A{_BYTE_ORDER_MARK}?+[ \t]*+\r?+\z")


def split_fields(text: Column) -> Column:
    """Split a line's content into unquoted fields. Return null if the quoting is malformed."""
    # Fields never contain a line feed, so it is safe to use as a temporary delimiter.
    delimited = regexp_replace(concat(lit(","), text), f",{_FIELD_PATTERN}", "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_VALID_LINE_PATTERN), split(unquoted, "\n")
    )


def join_fields(fields: Column) -> Column:
    """Serialize fields as a CSV line. A single null is written as `NA` to avoid a blank line."""

    def format_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        quoted_if_needed = when(
            field.rlike(rf'[",\r{_BYTE_ORDER_MARK}]|\A[ \t]*+\z'), quoted
        )
        return coalesce(quoted_if_needed, field, lit(""))

    # Fast path: one check on the whole line lets most lines skip the per-field checks.
    unquoted_pattern = rf'[ \t]*+[^",\r\n{_BYTE_ORDER_MARK}]++'
    needs_no_quotes = array_join(fields, "\n").rlike(
        rf"\A{unquoted_pattern}(?:\n{unquoted_pattern})*+\z"
    )
    escaped_line = array_join(transform(fields, format_field), ",")
    unquoted_line = when(needs_no_quotes, array_join(fields, ",", ""))
    return coalesce(unquoted_line, nullif(escaped_line, lit("")), lit("NA"))


def strip_field_quotes(text: Column) -> Column:
    """Strip quotes from a line's content for numeric parsing. Return null if they are malformed.

    A field that requires quoting cannot be numeric, so it is replaced with an empty string.
    """
    unquoted = regexp_replace(text, r'"([^",]*+)"(?!")|"(?:[^"]++|"")*+"', "$1")
    return when(~text.contains('"'), text).when(
        text.rlike(_VALID_LINE_PATTERN), unquoted
    )


def split_numbers(unquoted_line: Column) -> Column:
    """Parse the output of `strip_field_quotes` into an array of doubles with a leading placeholder.

    Non-numeric fields become NaN. One regex pass and one array cast are cheaper than validating
    each field.
    """
    non_numeric_pattern = rf",(?![0-9]++,| *+{_NUMBER_PATTERN} *+(?![^,]))[^,]*+"
    numeric_line = regexp_replace(
        concat(lit("NaN,"), unquoted_line), non_numeric_pattern, ",NaN"
    )
    return split(numeric_line, ",").cast("array<double>")


def all_present_and_trimmed(fields: Column) -> Column:
    """Check that no field is missing or padded with spaces, so `to_text` would be a no-op."""
    delimited = concat(lit("\n"), array_join(fields, "\n"), lit("\n"))
    is_padded = delimited.contains(" \n") | delimited.contains("\n ")
    return ~(
        is_padded
        | delimited.rlike(rf"\n(?:{'|'.join(map(re.escape, MISSING_VALUES))})\n")
    )


def is_missing(field: Column) -> Column:
    """Check whether the trimmed field is one of `MISSING_VALUES`."""
    return trim(field).isin(*MISSING_VALUES)


def is_number(field: Column) -> Column:
    """Check whether the field is a decimal number with an optional exponent, or an infinity."""
    return trim(field).rlike(rf"\A{_NUMBER_PATTERN}\z")


def all_numbers(fields: Column) -> Column:
    """Check whether every field is an unpadded number, so the array can be cast directly."""
    return array_join(fields, "\n", "").rlike(
        rf"\A{_NUMBER_PATTERN}(?:\n{_NUMBER_PATTERN})*+\z"
    )


def to_double(field: Column) -> Column:
    """Parse the field as a double, or return null if it is not numeric."""
    return when(is_number(field), field.try_cast("double"))


def to_long(field: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Return null for anything else."""
    return when(trim(field).rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def to_boolean(field: Column) -> Column:
    """Parse `true` or `false` (ASCII case-insensitive). Return null for anything else."""
    return when(trim(field).rlike(r"(?i)\A(?:true|false)\z"), field.try_cast("boolean"))


def to_text(field: Column) -> Column:
    """Return the trimmed field, or null if it is missing."""
    return when(~is_missing(field), trim(field))
