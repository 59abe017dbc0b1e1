"""Strict parsing of CSV fields and numbers. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)

from timepoint.functions import ColumnOrName, column

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"[0-9]{1,9}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(text, r"\r?\n|\r\z")


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    line = column(line)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if the value is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def whole_number(text: ColumnOrName) -> Column:
    """Parse one to nine ASCII digits as an int, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(is_full_match(trimmed, _INTEGER_PATTERN), trimmed.try_cast("int"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(
        is_full_match(trimmed, _DECIMAL_PATTERN) & (F.abs(number) < float("inf")),
        number,
    )
