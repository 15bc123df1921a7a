"""Column expressions for parsing, validating and comparing numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Compare computed scores to six decimal places so that floating-point summation order cannot affect rankings.
RANKING_SCALE = 1e6

_PADDING = r"[\x00-\x20]*+"
_INTEGER = rf"\A{_PADDING}[+-]?[0-9]++{_PADDING}\z"
_DECIMAL = rf"\A{_PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}\z"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, infinite or NaN (which Spark sorts above infinity)."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def ranking_key(score: Column | str) -> Column:
    """Scale and round a computed score for use as a sort key in rankings."""
    return F.rint(as_column(score) * RANKING_SCALE)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign and padding. Return null if malformed or outside ``data_type``'s range."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a double with an optional sign, padding, point and exponent. Return null if malformed or not finite."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & text.rlike(_DECIMAL), number)
