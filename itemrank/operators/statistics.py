"""Popularity and average scores.

Counts include every rating row, even duplicates and unknown movies; averages use only finite scores. All metrics
derive from counts and sums that Spark partially aggregates before the shuffle, so popular movies cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.functions.numbers import finite_or_null
from itemrank.functions.times import (
    SECONDS_PER_DAY,
    epoch_month_number,
    month_start_seconds,
    format_month,
    year_month,
)
from itemrank.operators.joins import lookup_join
from itemrank.operators.ranking import order_by_score, top_overall, top_per_group

TOTAL_COLUMNS = ("count", "scored", "score_sum")


def order_by_count() -> list[Column]:
    """Return the sort order for all popularity rankings: rating count descending, then movie id ascending."""
    return [F.desc("count"), F.col("mid")]


def aggregate_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``(*keys, count, scored, score_sum)``. Unlike averages, these totals can be re-aggregated."""
    score = finite_or_null("score")
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.count(score).alias("scored"),
        F.sum(score).alias("score_sum"),
    )


def merge_totals(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up partial or finer-grained totals by ``keys``."""
    return partial_totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def average() -> Column:
    """Return the mean score for a row of totals, or null if it has no finite scores."""
    return F.try_divide("score_sum", "scored").alias("avg")


def monthly_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate totals per movie and UTC ``yearmonth``, which is null for ratings without a timestamp."""
    per_month = aggregate_totals(
        ratings, "mid", epoch_month_number("timestamp").alias("yearmonth")
    )
    return per_month.withColumn("yearmonth", format_month("yearmonth"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(mid, count)`` for every rated movie."""
    return ratings.groupBy("mid").count()


def monthly_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(mid, count, yearmonth)`` for every UTC month in which a movie was rated."""
    return monthly_totals(ratings.filter(F.col("timestamp").isNotNull())).select(
        "mid", "count", "yearmonth"
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Return ``(mid, avg)`` for every rated movie."""
    return aggregate_totals(ratings, "mid").select("mid", average())


def damped_averages(ratings: DataFrame, prior_ratings: int = 20) -> DataFrame:
    """Return ``(mid, avg)`` with the Bayesian average of every movie that has a finite score.

    Adding ``prior_ratings`` pseudo-ratings at the global mean keeps a movie with a single five-star rating from
    topping the rankings.
    """
    totals = aggregate_totals(ratings, "mid").filter(F.col("scored") > 0)
    global_mean = totals.agg(F.try_divide(F.sum("score_sum"), F.sum("scored"))).scalar()
    damped_mean = (F.col("score_sum") + prior_ratings * global_mean) / (
        F.col("scored") + prior_ratings
    )
    return totals.select("mid", damped_mean.alias("avg"))


def most_rated(ratings: DataFrame, size: int = 10) -> DataFrame:
    """Return ``(mid, count, rank)`` for the most rated movies."""
    return top_overall(rating_counts(ratings), order_by_count(), size)


def most_rated_per_month(ratings: DataFrame, size: int = 10) -> DataFrame:
    """Return ``(yearmonth, mid, count, rank)`` for each month's most rated movies."""
    return top_per_group(
        monthly_counts(ratings).select("yearmonth", "mid", "count"),
        ["yearmonth"],
        order_by_count(),
        size,
    )


def most_rated_in_latest_month(ratings: DataFrame, size: int = 10) -> DataFrame:
    """Return ``(yearmonth, mid, count, rank)`` for the most rated movies in the month of the latest rating.

    The month's start is computed first and pushed down as a literal, so the second scan skips older row groups.
    """
    max_timestamp = F.max("timestamp")
    month, month_start = ratings.agg(
        year_month(max_timestamp), month_start_seconds(max_timestamp)
    ).first()
    ranked = most_rated(ratings.filter(F.col("timestamp") >= F.lit(month_start)), size)
    return ranked.select(F.lit(month).cast("string").alias("yearmonth"), "*")


def trending(
    ratings: DataFrame, size: int = 10, days: int = 30, baseline_periods: int = 3
) -> DataFrame:
    """Return ``(mid, count, usual_count, score, rank)`` for the movies whose rating count most exceeds its baseline.

    ``count`` covers the ``days`` up to the latest rating, and ``usual_count`` is the mean over the preceding
    ``baseline_periods`` periods of equal length. ``score`` is their difference divided by the expected Poisson noise.
    """
    period_seconds = days * SECONDS_PER_DAY
    period_start = (ratings.agg(F.max("timestamp")).first()[0] or 0) - period_seconds
    is_recent = F.col("timestamp") > period_start
    per_movie = ratings.filter(
        F.col("timestamp") > period_start - baseline_periods * period_seconds
    ).groupBy("mid")
    counts = per_movie.agg(
        F.count_if(is_recent).alias("count"),
        (F.count_if(~is_recent) / baseline_periods).alias("usual_count"),
    )
    above_baseline = counts.withColumn(
        "score", F.expr("(count - usual_count) / sqrt(usual_count + 1)")
    ).filter("score > 0")
    return top_overall(above_baseline, order_by_score(), size)


def with_average_score(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each movie's ``avg`` to its catalogue rows, dropping unrated movies."""
    return lookup_join(movies, average_scores(ratings), ["mid"])
