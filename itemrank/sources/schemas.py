"""Schemas for the site's records, and schema enforcement for stored tables.

``uid`` is a user ID and ``mid`` a movie ID. ``timestamp`` is in epoch seconds, and ``ts`` is a UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_SCORE = DoubleType()
_SECONDS = IntegerType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

MOVIE = _build_schema(mid=_ID, **dict.fromkeys(MOVIE_TEXT_COLUMNS, _TEXT))
RATING = _build_schema(uid=_ID, mid=_ID, score=_SCORE, timestamp=_SECONDS)
TAG = _build_schema(uid=_ID, mid=_ID, tag=_TEXT, timestamp=_SECONDS)
GENRE_LABEL = _build_schema(genre=_TEXT)
EVENT = _build_schema(
    event_id=_ID, uid=_ID, mid=_ID, score=_SCORE, ts=TimestampNTZType()
)
MESSAGE = _build_schema(msg_no=_ID, payload=_TEXT)
NUMBERED_LINE = _build_schema(line_no=_ID, line=_TEXT)
MOVIE_VECTOR = _build_schema(mid=_ID, features=ArrayType(FloatType()))
USER_VECTOR = _build_schema(uid=_ID, features=ArrayType(FloatType()))

# Maps each target type to the narrower types that can be upcast to it losslessly.
_NARROWER_TYPES = {
    IntegerType: (ByteType, ShortType),
    LongType: (ByteType, ShortType, IntegerType),
    DoubleType: (ByteType, ShortType, IntegerType, FloatType),
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or cannot be upcast to the expected type."""


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return isinstance(actual.elementType, (FloatType, DoubleType))
    return isinstance(
        actual, (type(expected), *_NARROWER_TYPES.get(type(expected), ()))
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema``, upcast narrower types and drop extra columns. No data is read.

    Float and double vectors are both accepted without a cast, since all vector arithmetic uses double precision.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _can_upcast(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
    fields_to_cast = [
        field
        for field in schema
        if type(actual_types[field.name]) is not type(field.dataType)
    ]
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in fields_to_cast
    }
    return df.select(*(casts.get(name, name) for name in schema.names))
