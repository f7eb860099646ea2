"""Strict numeric parsing and linear interpolation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopwise.functions.clock import micros_between

# Spark's casts also accept "4.5f", "NaN" and hexadecimal floats, so validate with a regex first.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, returning null if invalid. Decimals such as "2.0" are invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def elapsed_fraction(
    start: Column | str, timestamp: Column | str, end: Column | str
) -> Column:
    """Return the fraction of the interval from `start` to `end` elapsed at `timestamp`, or 0 if it has zero length."""
    duration_micros = micros_between(start, end)
    return F.when(duration_micros == 0, 0.0).otherwise(
        micros_between(start, timestamp) / duration_micros
    )


def interpolate_linear(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between `start` and `end` at the given `fraction`."""
    return start + (end - start) * fraction
