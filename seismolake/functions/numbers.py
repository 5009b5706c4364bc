"""Lenient number parsing: malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Spark's own cast would also accept "NaN", "Infinity", "4.2d" and hexadecimal floats.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def to_number(value: Column) -> Column:
    """Parse a finite double from a number or numeric string, ignoring surrounding whitespace."""
    text = value.cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def typed_cast(value: Column, data_type: str) -> Column:
    """Cast to ``double``, ``int`` or ``bigint``; integer casts truncate, overflow returns null."""
    if data_type == "double":
        return to_number(value)
    # Cast integer strings directly, since an intermediate double has only 53 bits of precision.
    is_integer = value.cast("string").rlike(r"^\s*[+-]?\d+\s*$")
    return when(is_integer, value.try_cast(data_type)).otherwise(
        to_number(value).try_cast(data_type)
    )
