"""Boundary-value tests for column expressions."""

from datetime import datetime

from pyspark.sql import functions as F

from itemrank.functions import text, times
from itemrank.plans.adhoc import run_sql
from itemrank.runtime import create_literal_df


def evaluate_expression(spark, data_type: str, values, expression) -> dict:
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression(F.col("value"))).collect())


def test_year_month_uses_utc_boundaries_in_dataframe_and_sql(spark):
    months = {
        1_260_759_144: "200912",
        1_704_067_199: "202312",
        1_704_067_200: "202401",
        -1: "196912",
        None: None,
    }
    timestamps_df = create_literal_df(
        spark, [(seconds,) for seconds in months], "seconds int"
    )

    assert evaluate_expression(spark, "int", months, times.year_month) == months
    assert (
        dict(
            run_sql(
                spark,
                "SELECT seconds, year_month(seconds) FROM moments",
                moments=timestamps_df,
            ).collect()
        )
        == months
    )


def test_epoch_micros_round_trip_in_session_time_zone_dst_gap(spark):
    micros = {
        datetime(2024, 3, 10, 2, 30, 0, 1): 1_710_037_800_000_001,
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
    }

    assert (
        evaluate_expression(spark, "timestamp_ntz", micros, times.to_epoch_micros)
        == micros
    )
    assert list(
        evaluate_expression(
            spark, "bigint", micros.values(), times.from_epoch_micros
        ).values()
    ) == list(micros)


def test_trim_removes_control_characters_but_keeps_unicode_spaces(spark):
    trimmed = {
        "\x00\t a  b \x1f": "a  b",
        " a ": " a ",
        " \t": "",
        "x": "x",
        None: None,
    }
    assert evaluate_expression(spark, "string", trimmed, text.trim_controls) == trimmed


def test_words_split_on_ascii_whitespace_only(spark):
    words = {
        " The\tÉlan,\nthe\x0bend ": ["the", "élan,", "the", "end"],
        "no break": ["no break"],
        "": [],
    }
    assert evaluate_expression(spark, "string", words, text.words) == words
