"""Publish the site's non-personalized rating statistics.

Tables written: ``rating_counts`` (mid, count), ``monthly_counts`` (mid, count, yearmonth), ``average_scores``
(mid, avg) and ``genre_top`` (genres, recs). All four are derived from ``monthly_totals``, so the ratings are scanned
once, and a new rating file can be merged incrementally without rescanning them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.operators import genres, statistics
from itemrank.plans.loading import with_quarantine
from itemrank.plans.serving import export_tables
from itemrank.runtime import materialize, run_concurrently, scratch_scope
from itemrank.sources import delimited, schemas
from itemrank.sources.connectors import (
    Connector,
    Location,
    compute_content_fingerprint,
    read_table,
)
from itemrank.sources.tables import Table, Warehouse

PUBLISHED_TABLES = ("rating_counts", "monthly_counts", "average_scores", "genre_top")


def read_labels(spark: SparkSession, labels: Location | None) -> DataFrame:
    return (
        read_table(spark, labels, schemas.GENRE_LABEL)
        if labels
        else genres.default_labels(spark)
    )


def run_statistics(
    ratings: Location,
    movies: Location,
    warehouse: Warehouse,
    *,
    labels: Location | None = None,
    list_size: int = 10,
    output: Connector | None = None,
) -> None:
    """Validate the input schemas, overwrite the four statistics tables and export them to ``output`` if given."""
    spark = warehouse.spark
    ratings_version = (
        None if isinstance(ratings, Connector) else Table(spark, ratings).version()
    )
    ratings_df, members = run_concurrently(
        spark,
        lambda: read_table(spark, ratings, schemas.RATING),
        lambda: genres.match_labels(
            read_table(spark, movies, schemas.MOVIE), read_labels(spark, labels)
        ),
    )
    store_monthly_totals(
        ratings_df, warehouse, ratings_version.marks if ratings_version else ()
    )
    publish_statistics(members, warehouse, list_size, output)


def store_monthly_totals(
    ratings: DataFrame, warehouse: Warehouse, file_fingerprints: Sequence[str] = ()
) -> Table:
    """Overwrite ``monthly_totals``. Its ``added`` column counts ratings merged from files since the last overwrite.

    ``file_fingerprints`` identifies files already included in ``ratings``, which must not be merged again.
    """
    table = warehouse["monthly_totals"]
    totals = statistics.monthly_totals(ratings)
    staged = table.stage(totals.withColumn("added", F.lit(0).cast("long")))
    return table.publish(replace(staged, marks=list(file_fingerprints)))


@scratch_scope()
def publish_statistics(
    members: DataFrame,
    warehouse: Warehouse,
    list_size: int = 10,
    output: Connector | None = None,
) -> None:
    """Rebuild the four statistics tables from ``monthly_totals``; ``members`` maps movies to genres."""
    monthly_totals = warehouse["monthly_totals"].read()
    monthly_counts = monthly_totals.filter(F.col("yearmonth").isNotNull()).select(
        "mid", "count", "yearmonth"
    )
    movie_totals, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(statistics.merge_totals(monthly_totals, "mid")),
        lambda: warehouse["monthly_counts"].replace(monthly_counts),
    )
    averages = movie_totals.select("mid", statistics.average())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["genre_top"].replace(
            genres.genre_lists(members, averages, list_size)
        ),
        lambda: warehouse["rating_counts"].replace(movie_totals.select("mid", "count")),
        lambda: warehouse["average_scores"].replace(averages),
    )
    export_tables(warehouse, output, *PUBLISHED_TABLES)


@scratch_scope()
def fold_in_rating_file(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Add a file's valid ratings to ``monthly_totals``, upserting only the affected (mid, yearmonth) rows.

    Incrementing totals is not idempotent, so a content fingerprint is committed with them, and a file with a known
    fingerprint is skipped regardless of its name. Invalid lines go to ``ratings_quarantine``.
    """
    table = warehouse["monthly_totals"]
    keys = ["mid", "yearmonth"]
    fingerprint = compute_content_fingerprint(lines.select("line"))

    def upsert_totals(validated: delimited.ValidatedLines) -> Table:
        if table.has(fingerprint):
            return table
        new = statistics.monthly_totals(validated.records()).withColumn(
            "added", F.col("count")
        )
        old = table.read()
        sum_exprs = [
            f"zeroifnull(new.{name}) + zeroifnull(old.{name}) AS {name}"
            for name in (*statistics.TOTAL_COLUMNS, "added")
        ]
        joined = new.alias("new").join(old.alias("old"), keys, "left")
        return table.upsert(
            joined.selectExpr(*keys, *sum_exprs), keys, mark=fingerprint
        )

    return with_quarantine(lines, delimited.RATINGS, warehouse, upsert_totals)
