"""Strict parsers for numeric CSV fields.

A plain cast also accepts forms such as ``1.5d``, ``0x1p3`` and ``inf``, so values are validated
against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DOUBLE_PATTERN = rf"\A *+(?:{_DECIMAL_PATTERN}|NaN|-?Infinity) *+\z"


def parse_int(field: Column, integer_type: str = "int") -> Column:
    """Parse a signed integer, allowing surrounding spaces; null if invalid or out of range."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(integer_type))


def parse_double(field: Column) -> Column:
    """Parse a decimal number, NaN or (-)Infinity, allowing surrounding spaces; null if invalid."""
    return when(field.rlike(_DOUBLE_PATTERN), field.try_cast("double"))
