"""Parse delimited text files: one record per line, split on a separator, with no quoting.

Spark's CSV reader is not used because it treats quotes as syntax and empty fields as null; here both are data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from itemrank.functions.numbers import parse_decimal, parse_integer
from itemrank.functions.text import trim_controls
from itemrank.operators.joins import lookup_join
from itemrank.runtime import materialize
from itemrank.sources import schemas


@dataclass(frozen=True)
class LineFormat:
    """Format of a delimited line: the fields of ``schema`` in order. Extra trailing fields are ignored."""

    source: str
    separator: str
    schema: StructType


MOVIES = LineFormat("movies", "^", schemas.MOVIE)
RATINGS = LineFormat("ratings", ",", schemas.RATING)
TAGS = LineFormat("tags", ",", schemas.TAG)

# Rejection reasons, keyed by the type of the first field that fails to parse.
_REASONS = {LongType: "bad_id", DoubleType: "bad_score", IntegerType: "bad_timestamp"}


def as_lines(text: DataFrame) -> DataFrame:
    """Select ``(file, line)`` from a batch or streaming text source."""
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of text files, as ``(file, line)``."""
    return as_lines(spark.read.text(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file, line_no, line)``, numbering lines from 1 within each file.

    Large files are still read in parallel: lines are counted per split, and the running sum uses only those counts.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets = split_stats.select(
        "file", "split", (cumulative_lines - F.col("last_serial")).alias("shift")
    )
    with_offsets = lookup_join(lines, offsets, ["file", "split"])
    return with_offsets.select(
        "file", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def _parse_field(text: Column, field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return trim_controls(text)
    return (
        parse_decimal(text)
        if isinstance(data_type, DoubleType)
        else parse_integer(text, data_type)
    )


@dataclass(frozen=True)
class ValidatedLines:
    """Validation result. ``rows`` holds the ``origin`` columns, the typed fields and a ``reason`` (null iff valid)."""

    layout: LineFormat
    origin: list[str]
    rows: DataFrame

    def valid(self) -> DataFrame:
        return self.rows.filter("reason IS NULL")

    def records(self) -> DataFrame:
        """Return one typed record per valid line."""
        return self.valid().select(*self.layout.schema.names)

    def records_or_fail(self) -> DataFrame:
        """Return one typed record per line. An invalid line fails the job when the result is evaluated."""
        error_message = F.format_string(
            f"Invalid line in {self.layout.source} (%s): %s", "reason", "line"
        )
        valid_or_raise = F.when(F.col("reason").isNull(), True).otherwise(
            F.raise_error(error_message)
        )
        return self.rows.filter(valid_or_raise).select(*self.layout.schema.names)

    def rejects(self) -> DataFrame:
        """Return the invalid lines unchanged, with their ``source`` and the first applicable ``reason``."""
        source = F.lit(self.layout.source).alias("source")
        return self.rows.filter("reason IS NOT NULL").select(
            source, *self.origin, "reason"
        )

    def parsed_once(self) -> ValidatedLines:
        """Return a materialized copy for jobs that use both records and rejects. Only invalid lines keep their text."""
        return replace(
            self,
            rows=materialize(
                self.rows.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))
            ),
        )


def validate_lines(lines: DataFrame, layout: LineFormat) -> ValidatedLines:
    """Parse and validate the ``line`` column of a batch or streaming DataFrame, preserving all other columns."""
    fields = F.col("fields")
    num_fields = len(layout.schema)
    typed_columns = [
        _parse_field(F.get(fields, i), field).alias(field.name)
        for i, field in enumerate(layout.schema)
    ]
    split_lines = lines.withColumn(
        "fields", F.split("line", re.escape(layout.separator), num_fields + 1)
    )
    # The generator blocks predicate pushdown below the parsing step, which would otherwise parse each line again.
    parsed = split_lines.select(
        *lines.columns,
        F.inline(F.array(F.struct(F.size(fields).alias("width"), *typed_columns))),
    )

    when_clauses = [f"WHEN coalesce(width, 0) < {num_fields} THEN 'too_few_fields'"]
    when_clauses += [
        f"WHEN {field.name} IS NULL THEN '{_REASONS[type(field.dataType)]}'"
        for field in layout.schema
        if type(field.dataType) in _REASONS
    ]
    reason = F.expr(f"CASE {' '.join(when_clauses)} END")
    return ValidatedLines(
        layout, lines.columns, parsed.withColumn("reason", reason).drop("width")
    )


def read_records(
    spark: SparkSession, path: str, layout: LineFormat, *, strict: bool = False
) -> DataFrame:
    """Read typed records from a text file or folder. Invalid lines are dropped, or fail the job if ``strict``."""
    validated = validate_lines(read_lines(spark, path), layout)
    return validated.records_or_fail() if strict else validated.records()
