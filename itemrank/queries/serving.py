"""Serving queries: point lookups on the stored tables by user or movie ID."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.operators.ranking import flatten
from itemrank.plans import loading, similarity
from itemrank.plans.serving import fetch
from itemrank.queries.site import SiteDataset
from itemrank.queries.vectors import USER_TOP_MOVIES_SQL, VECTOR_SIMILAR_MOVIES_SQL
from itemrank.runtime import run_concurrently

ACTIVE_EVENTS = 50

# Maps each stored table to its lookup key and the select expressions for its other output columns.
_LOOKUPS = {
    "ratings_by_user": ("uid", ["mid AS other_id", "score", "timestamp"]),
    "ratings_by_movie": ("mid", ["uid AS other_id", "score", "timestamp"]),
    "tags_by_user": ("uid", ["mid AS other_id", "tag AS text", "timestamp"]),
    "tags_by_movie": ("mid", ["uid AS other_id", "tag AS text", "timestamp"]),
    "movie": ("mid", ["name AS text"]),
    "user_recs": ("uid", ["other_id", "score", "rank"]),
    "similar_movies": ("mid", ["other_id", "score", "rank"]),
}


def keyed_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store all records and recommendations by key, then look up the users and movies in the 50 latest events."""
    site = SiteDataset(spark, folder)
    warehouse = site.warehouse
    ratings = site["ratings"]
    tags = site["movie_tags"]
    user_vectors = site.usable("user_vectors")
    movie_vectors = site.usable("movie_vectors")
    movie_keyed_tables = {
        "movie": site["movies"],
        "ratings_by_movie": ratings,
        "tags_by_movie": tags,
    }
    events = site["rating_events"].select("event_id", "uid", "mid").distinct()
    latest_events, *_ = run_concurrently(
        spark,
        lambda: events.orderBy(F.desc("event_id")).take(ACTIVE_EVENTS),
        lambda: loading.store_keyed(movie_keyed_tables, "mid", warehouse),
        lambda: loading.store_keyed(
            {"ratings_by_user": ratings, "tags_by_user": tags}, "uid", warehouse
        ),
        lambda: similarity.store_unseen_lists(
            user_vectors, movie_vectors, ratings, warehouse
        ),
        lambda: similarity.store_similar_movies(movie_vectors, warehouse),
    )

    def fetch_records(table: str, key: str, columns: list[str]) -> DataFrame:
        df = fetch(warehouse, table, {event[key] for event in latest_events} - {None})
        records = flatten(df, "other_id") if "recs" in df.columns else df
        return records.selectExpr(f"'{table}' AS lookup", f"{key} AS id", *columns)

    lookup_dfs = (fetch_records(table, *spec) for table, spec in _LOOKUPS.items())
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), lookup_dfs
    )
    return unioned.select(
        "lookup", "id", "other_id", "text", "score", "timestamp", "rank"
    )


KEYED_FETCH_JOB_SQL = f"""
    WITH active AS (SELECT DISTINCT event_id, uid, mid FROM rating_events ORDER BY event_id DESC LIMIT {ACTIVE_EVENTS}),
    records(lookup, key, id, other_id, text, score, timestamp, rank) AS (
        SELECT 'ratings_by_user', 'uid', uid, mid, NULL::VARCHAR, score, timestamp, NULL::INT FROM ratings
        UNION ALL SELECT 'ratings_by_movie', 'mid', mid, uid, NULL, score, timestamp, NULL FROM ratings
        UNION ALL SELECT 'tags_by_user', 'uid', uid, mid, tag, NULL, timestamp, NULL FROM movie_tags
        UNION ALL SELECT 'tags_by_movie', 'mid', mid, uid, tag, NULL, timestamp, NULL FROM movie_tags
        UNION ALL SELECT 'movie', 'mid', mid, NULL, name, NULL, NULL, NULL FROM movies
        UNION ALL SELECT 'user_recs', 'uid', uid, mid, NULL, score, NULL, rank FROM ({USER_TOP_MOVIES_SQL})
        UNION ALL SELECT 'similar_movies', 'mid', mid, similar_mid, NULL, score, NULL, rank
        FROM ({VECTOR_SIMILAR_MOVIES_SQL}))
    SELECT * EXCLUDE (key) FROM records
    WHERE (key = 'uid' AND id IN (SELECT uid FROM active)) OR (key = 'mid' AND id IN (SELECT mid FROM active))"""
