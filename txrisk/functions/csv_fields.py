"""CSV line parsing and validation using built-in string functions.

``from_csv`` cannot distinguish missing fields from invalid values, trims numeric fields and accepts
tokens such as 'NaN', so incoming files are validated with these stricter expressions.
"""

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from txrisk.functions.sql import quote_identifier

# Possessive quantifiers keep matching linear-time and avoid deep recursion on long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+)'
_QUOTED_FIELD_PATTERN = f'(?s)^"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
_TEXT_PATTERN = "[^,]*+"
_INTEGER_PATTERN = r"(?:[+-]?+\d++)?+"
_DECIMAL_PATTERN = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)?+"


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(field)


def _split_quoted(line: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1), _unquote
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. In quoted fields, commas are literal and quotes are escaped by doubling."""
    return when(line.contains('"'), _split_quoted(line)).otherwise(split(line, ","))


def strip_quoting(line: Column) -> Column:
    """Unquote fields and replace embedded commas with spaces, so every remaining comma is a delimiter."""
    fields = transform(_split_quoted(line), lambda field: translate(field, ",", " "))
    return when(line.contains('"'), array_join(fields, ",")).otherwise(line)


def count_fields(unquoted_line: Column) -> Column:
    return (
        octet_length(unquoted_line) - octet_length(replace(unquoted_line, lit(","))) + 1
    )


def _value_pattern(dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return _TEXT_PATTERN
    return _INTEGER_PATTERN if isinstance(dtype, IntegralType) else _DECIMAL_PATTERN


def has_valid_numbers(unquoted_line: Column, schema: StructType) -> Column:
    """Check that each numeric field is empty or well-formed for its type, using one regex match per line."""
    runs = groupby(_value_pattern(field.dataType) for field in schema)
    line_pattern = "".join(
        f"(?:,{field_pattern}){{{len(list(run))}}}+" for field_pattern, run in runs
    )
    return concat(lit(","), unquoted_line).rlike(rf"\A{line_pattern}\z")


def typed_fields_sql(fields: str, schema: StructType) -> list[str]:
    """Return SQL expressions that cast an array of fields to the schema's columns; empty fields become null."""
    return [
        f"try_cast(if({fields}[{index}] = '', NULL, {fields}[{index}]) AS {field.dataType.simpleString()})"
        f" AS {quote_identifier(field.name)}"
        for index, field in enumerate(schema)
    ]
