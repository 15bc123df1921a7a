"""UTC date and time expressions, independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from itemrank.functions.numbers import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SECONDS_PER_DAY = 86_400


def month_number(date: Column | str) -> Column:
    """Return the month of a date or TIMESTAMP_NTZ as a yyyyMM integer, which is cheaper to group by than a string."""
    return F.year(date) * 100 + F.month(date)


def epoch_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")
    )


def epoch_month_number(seconds: Column | str) -> Column:
    """Convert epoch seconds to the UTC month as a yyyyMM integer."""
    return month_number(epoch_date(seconds))


def month_start_seconds(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the start of the UTC month."""
    return (
        F.unix_date(F.trunc(epoch_date(seconds), "month")).cast("long")
        * SECONDS_PER_DAY
    )


def format_month(month: Column | str) -> Column:
    """Format a yyyyMM integer as a zero-padded six-digit string."""
    return F.lpad(as_column(month).cast("string"), 6, "0")


def year_month(seconds: Column | str) -> Column:
    """Convert epoch seconds to the UTC month as a yyyyMM string."""
    return format_month(epoch_month_number(seconds))


def to_epoch_micros(time: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch microseconds."""
    elapsed = (as_column(time) - F.expr(_EPOCH)).cast("interval second")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")


def micros_to_seconds(micros: str) -> Column:
    """Convert a column of microseconds to seconds, rounding down."""
    return F.expr(f"({micros} - pmod({micros}, 1000000)) div 1000000")


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + as_column(micros) * F.expr("INTERVAL '0.000001' SECOND")


def register_year_month(spark: SparkSession) -> None:
    """Register ``year_month(seconds)`` as a SQL UDF. Spark inlines the body, so it costs no more than a built-in."""
    date_expr = f"date_from_unix_date(CAST(floor(seconds / {SECONDS_PER_DAY}) AS INT))"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION year_month(seconds BIGINT) RETURNS STRING "
        f"RETURN lpad(CAST(year({date_expr}) * 100 + month({date_expr}) AS STRING), 6, '0')"
    )
