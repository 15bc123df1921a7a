"""Profiling metrics for the stored tables: data quality, user activity and movie audience.

Distinct counts use a two-stage aggregation, first by user and movie and then by one of them, so the rows of a
very active user or a popular movie are never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.functions.numbers import finite_or_null
from itemrank.operators.statistics import average

# The stored tables and their expected unique keys.
AUDITED_TABLES = {
    "movies": ("mid",),
    "ratings": ("uid", "mid"),
    "movie_tags": ("uid", "mid", "tag"),
}


def _sum_or_zero(values: Column | str) -> Column:
    return F.coalesce(F.sum(values), F.lit(0))


def audit_table(
    table_name: str, df: DataFrame, key_cols: Sequence[str], movies: DataFrame
) -> DataFrame:
    """Return one row counting duplicate rows, duplicate keys, rows with nulls and rows of uncatalogued movies."""
    has_null = reduce(or_, (F.col(name).isNull() for name in df.columns))
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    per_key = per_row.groupBy(*key_cols).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(has_null, F.col("copies"))).alias("incomplete"),
    )
    per_movie = per_key.groupBy("mid").agg(
        F.count("*").alias("keys"),
        *(F.sum(name).alias(name) for name in ("rows", "distinct_rows", "incomplete")),
    )
    known_movies = movies.select("mid").distinct().withColumn("known", F.lit(True))
    return per_movie.join(known_movies, "mid", "left").agg(
        F.lit(table_name).alias("source"),
        _sum_or_zero("rows").alias("total_rows"),
        _sum_or_zero(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        _sum_or_zero(F.col("rows") - F.col("keys")).alias("repeated_keys"),
        _sum_or_zero("incomplete").alias("incomplete_rows"),
        _sum_or_zero(F.when(F.col("known").isNull(), F.col("rows"))).alias(
            "unknown_movie_rows"
        ),
    )


def audit(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Run ``audit_table`` on the three stored tables and union the results."""
    tables = zip(AUDITED_TABLES.items(), (movies, ratings, tags))
    return reduce(
        DataFrame.union,
        (
            audit_table(table_name, df, key_cols, movies)
            for (table_name, key_cols), df in tables
        ),
    )


def _user_movie_interactions(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate rating and tagging activity per user and movie."""
    rated = ratings.select(
        "uid",
        "mid",
        "timestamp",
        finite_or_null("score").alias("score"),
        F.lit(True).alias("is_rating"),
    )
    tagged = tags.select("uid", "mid", "timestamp", F.lit(False).alias("is_rating"))
    interactions = rated.unionByName(tagged, allowMissingColumns=True)
    return interactions.groupBy("uid", "mid").agg(
        F.count_if("is_rating").alias("ratings"),
        F.count_if(~F.col("is_rating")).alias("tags"),
        F.count("score").alias("scored"),
        F.sum("score").alias("score_sum"),
        F.max("timestamp").alias("last_seen"),
    )


def user_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(uid, ratings, tags, rated_and_tagged, last_seen)`` for every user in either table."""
    per_user = _user_movie_interactions(ratings, tags).groupBy("uid")
    return per_user.agg(
        F.sum("ratings").alias("ratings"),
        F.sum("tags").alias("tags"),
        F.count_if((F.col("ratings") > 0) & (F.col("tags") > 0)).alias(
            "rated_and_tagged"
        ),
        F.max("last_seen").alias("last_seen"),
    )


def movie_audience(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(mid, ratings, raters, avg, taggers)`` for every movie in the catalogue."""
    per_movie = _user_movie_interactions(ratings, tags).groupBy("mid")
    audience = per_movie.agg(
        F.count_if(F.col("ratings") > 0).alias("raters"),
        F.count_if(F.col("tags") > 0).alias("taggers"),
        *(F.sum(name).alias(name) for name in ("ratings", "scored", "score_sum")),
    )
    catalogue = movies.select("mid").distinct().join(audience, "mid", "left")
    zero_filled = catalogue.fillna(0, ["ratings", "raters", "taggers"])
    return zero_filled.select("mid", "ratings", "raters", average(), "taggers")
