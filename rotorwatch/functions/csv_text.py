"""Parsing helpers for CSV exports: blank lines, numbers and header names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

# Export columns, in the order expected by positional reads.
TEXT_COLUMNS = ("timestamp", "turbine_id")
NUMBER_COLUMNS = ("wind_speed", "wind_direction", "power_output")
EXPORT_COLUMNS = TEXT_COLUMNS + NUMBER_COLUMNS

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
DIALECT = {"mode": "PERMISSIVE", "escape": '"'}

BYTE_ORDER_MARK = "\ufeff"

_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_QUOTED_FIELD_PATTERN = r'"[^"]*+"'


def text_schema(column_names) -> str:
    """Build a DDL schema that reads the given columns as untrimmed strings."""
    return ", ".join(f"`{name}` string" for name in column_names)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or whitespace-only, matching Spark's CSV reader."""
    return line.rlike(r"^[\x00-\x20]*+\z")


def parse_number(field: Column) -> Column:
    """Parse a decimal, NaN, Inf or -Inf; return null for anything else.

    A plain cast would also accept Java literals, and turn a malformed ``12f`` into 12.
    """
    is_number = field.rlike(_DECIMAL_PATTERN) | field.isin("NaN", "Inf", "-Inf")
    return when(is_number, field.try_cast("double"))


def field_count(line: Column) -> Column:
    """Count comma-separated fields, ignoring commas inside double quotes."""
    return size(split(regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), ","))


def parse_header(line: Column) -> Column:
    """Parse a header into lowercase column names, stripping the BOM, padding and quotes."""
    text = concat(lit(","), regexp_replace(line, f"^{BYTE_ORDER_MARK}", ""))
    fields = regexp_extract_all(text, lit(rf",((?:{_QUOTED_FIELD_PATTERN}|[^,])*+)"))
    column_names = transform(fields, lambda field: lower(btrim(field, lit(' "'))))
    return coalesce(column_names, array().cast("array<string>"))


def missing_required_columns(header: Column) -> Column:
    """Return the required columns missing from a header as a sorted, comma-separated string."""
    return array_join(array_sort(array_except(lit(list(EXPORT_COLUMNS)), header)), ",")
