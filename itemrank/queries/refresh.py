"""End-to-end pipeline queries, from input files to published tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.operators.ranking import flatten
from itemrank.plans import refresh
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset
from itemrank.sources.tables import Warehouse


def _count_rated_months(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse["monthly_counts"]
        .read()
        .groupBy("mid")
        .agg(F.count("*").alias("months"))
    )


def load_then_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the movie and rating files, compute statistics and return the top movies per genre with their counts."""
    site = SiteDataset(spark, folder)
    refresh.load_then_statistics(
        site.delivery(with_tags=False), site.warehouse, labels=site.path("genre_labels")
    )
    genre_top = flatten(site.warehouse["genre_top"].read()).toDF(
        "genre", "mid", "avg", "rank"
    )
    joined = genre_top.join(site.warehouse["rating_counts"].read(), "mid").join(
        _count_rated_months(site.warehouse), "mid"
    )
    return joined.select(*genre_top.columns, "count", "months")


LOAD_THEN_STATISTICS_JOB_SQL = f"""
    SELECT genre, mid, score AS avg, rank, count, months
    FROM ({sql.genre_top(sql.match_genre_labels(sql.PARSED_MOVIES), sql.PARSED_RATINGS)})
    JOIN (SELECT mid, count(*) AS count, count(DISTINCT {sql.YEAR_MONTH}) AS months
          FROM {sql.PARSED_RATINGS} GROUP BY mid) USING (mid)"""


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish a full release and return one summary row per loaded movie.

    Each row has the rating ``count``, the number of ``months`` with ratings, the ``avg`` score, ``best_genre_rank``,
    the number of users the movie is ``recommended_to``, and its nearest neighbour by latent factors and by description.
    """
    site = SiteDataset(spark, folder)
    refresh.full_refresh(
        site.delivery(), site.warehouse, labels=site.path("genre_labels")
    )
    release = refresh.current_release(site.warehouse)
    nearest_mid = F.get("recs", 0)["mid"]
    summary_dfs = [
        release["movies"].read().select("mid").distinct(),
        release["rating_counts"].read(),
        _count_rated_months(release),
        release["average_scores"].read(),
        flatten(release["genre_top"].read())
        .groupBy("mid")
        .agg(F.min("rank").alias("best_genre_rank")),
        flatten(release["user_recs"].read())
        .groupBy("mid")
        .agg(F.count("*").alias("recommended_to")),
        release["similar_movies"]
        .read()
        .select("mid", nearest_mid.alias("nearest_by_factors")),
        release["content_similar_movies"]
        .read()
        .select("mid", nearest_mid.alias("nearest_by_description")),
    ]
    joined = reduce(lambda acc, df: acc.join(df, "mid", "left"), summary_dfs)
    return joined.fillna(0, ["count", "months", "recommended_to"])
