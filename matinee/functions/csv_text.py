"""Strict parsing of individual CSV lines.

``from_csv`` requires the same column order for all rows and silently repairs bad quoting. Each
input file has its own header and malformed lines must be reported, so lines are split by regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Null markers commonly written by export tools.
NULL_VALUES = ("", "NA", "N/A", "null", "None", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A *-?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``string``, ``double`` or an integer type; null if missing or invalid."""
    if data_type == "string":
        return when(~text.isin(*NULL_VALUES), text)
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
