"""Ingestion queries that parse, validate, load and merge the input files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemrank.operators import profiles
from itemrank.operators.joins import lookup_join
from itemrank.operators.statistics import rating_counts
from itemrank.plans import deliveries, loading
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset
from itemrank.runtime import run_concurrently, repartition_small_scan
from itemrank.sources import delimited, schemas


def parse_movie_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the caret-separated movie file into typed records."""
    return delimited.read_records(
        spark, SiteDataset(spark, folder).text_files("movie_lines"), delimited.MOVIES
    )


PARSE_MOVIE_FILE_SQL = f"SELECT * FROM {sql.PARSED_MOVIES}"


def parse_rating_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the comma-separated rating file into typed records."""
    return delimited.read_records(
        spark, SiteDataset(spark, folder).text_files("rating_lines"), delimited.RATINGS
    )


PARSE_RATING_FILE_SQL = f"SELECT * FROM {sql.PARSED_RATINGS}"


def parse_tag_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the comma-separated tag file into typed records."""
    return delimited.read_records(
        spark, SiteDataset(spark, folder).text_files("tag_lines"), delimited.TAGS
    )


PARSE_TAG_FILE_SQL = f"SELECT * FROM {sql.PARSED_TAGS}"


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the three files' invalid lines for repair and return them with line numbers and rejection reasons."""
    site = SiteDataset(spark, folder)
    layouts = {
        "movie_lines": delimited.MOVIES,
        "rating_lines": delimited.RATINGS,
        "tag_lines": delimited.TAGS,
    }
    validated = [
        delimited.validate_lines(repartition_small_scan(site[name]), layout)
        for name, layout in layouts.items()
    ]
    return loading.quarantine(site.warehouse["quarantine"], *validated).read()


_VALIDATED_LINES = f"""(
    SELECT 'movies' AS source, line_no, line, reason FROM {sql.VALIDATED_MOVIE_LINES}
    UNION ALL SELECT 'ratings', line_no, line, reason FROM {sql.VALIDATED_RATING_LINES}
    UNION ALL SELECT 'tags', line_no, line, reason FROM {sql.VALIDATED_TAG_LINES})"""

QUARANTINE_BAD_LINES_SQL = f"SELECT * FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"


def load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three files and return the exported search documents with each movie's stored rating count."""
    site = SiteDataset(spark, folder)
    loading.load(site.delivery(), site.warehouse)
    document = F.from_json("doc", StructType(list(schemas.MOVIE)).add("tags", "string"))
    exported = (
        loading.search_export(site.warehouse).read().select(F.inline(F.array(document)))
    )
    counts = rating_counts(site.warehouse["ratings"].read()).withColumnRenamed(
        "count", "stored_ratings"
    )
    return lookup_join(exported, counts, ["mid"], "left").fillna(0, ["stored_ratings"])


LOAD_JOB_SQL = f"""
    SELECT m.*, tags, coalesce(n, 0) AS stored_ratings
    FROM {sql.PARSED_MOVIES} m
    LEFT JOIN {sql.tag_lists(sql.PARSED_TAGS)} USING (mid)
    LEFT JOIN (SELECT mid, count(*) AS n FROM {sql.PARSED_RATINGS} GROUP BY mid) USING (mid)"""


def strict_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run an all-or-nothing load of the three files and return the load report, even if they are rejected."""
    site = SiteDataset(spark, folder)
    try:
        return loading.load(site.delivery(), site.warehouse, strict=True)
    except loading.DeliveryRefused as exc:
        return exc.report


STRICT_LOAD_JOB_SQL = f"""
    SELECT *, CASE WHEN accepted THEN lines ELSE 0 END AS stored_rows
    FROM (SELECT source, count(line) AS lines, count(reason) AS bad_lines, sum(count(reason)) OVER () = 0 AS accepted
          FROM (VALUES ('movies'), ('ratings'), ('tags')) files(source) LEFT JOIN {_VALIDATED_LINES} USING (source)
          GROUP BY source)"""


def audit_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored tables' schemas and count duplicates, rows with nulls and rows with unknown movie IDs."""
    site = SiteDataset(spark, folder)
    return profiles.audit(
        *run_concurrently(
            spark, *(partial(site.checked, name) for name in profiles.AUDITED_TABLES)
        )
    )


AUDIT_STORED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, count(*) AS total_rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS repeated_keys,
               count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows,
               count(*) FILTER (mid NOT IN (SELECT mid FROM movies)) AS unknown_movie_rows
        FROM {table}"""
    for table, key in (
        ("movies", "mid"),
        ("ratings", "uid, mid"),
        ("movie_tags", "uid, mid, tag"),
    )
)


def user_keyed_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Store ratings and tags keyed by user, then aggregate each user's activity from the stored tables."""
    site = SiteDataset(spark, folder)
    tables = {"ratings_by_user": site["ratings"], "tags_by_user": site["movie_tags"]}
    return profiles.user_activity(*loading.store_keyed(tables, "uid", site.warehouse))


USER_KEYED_ACTIVITY_SQL = """
    SELECT uid, coalesce(r.n, 0) AS ratings, coalesce(t.n, 0) AS tags, coalesce(b.n, 0) AS rated_and_tagged,
           greatest(r.seen, t.seen) AS last_seen
    FROM (SELECT uid, count(*) AS n, max(timestamp) AS seen FROM ratings GROUP BY uid) r
    FULL JOIN (SELECT uid, count(*) AS n, max(timestamp) AS seen FROM movie_tags GROUP BY uid) t USING (uid)
    LEFT JOIN (SELECT uid, count(*) AS n
               FROM (SELECT uid, mid FROM ratings INTERSECT SELECT uid, mid FROM movie_tags) GROUP BY uid) b
    USING (uid)"""


def movie_keyed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store movies, ratings and tags keyed by movie, then aggregate audience metrics from the stored tables."""
    site = SiteDataset(spark, folder)
    tables = {
        "movies": site["movies"],
        "ratings": site["ratings"],
        "tags": site["movie_tags"],
    }
    return profiles.movie_audience(*loading.store_keyed(tables, "mid", site.warehouse))


MOVIE_KEYED_SUMMARY_SQL = f"""
    SELECT mid, coalesce(n, 0) AS ratings, coalesce(raters, 0) AS raters, avg, coalesce(taggers, 0) AS taggers
    FROM (SELECT DISTINCT mid FROM movies)
    LEFT JOIN (SELECT mid, count(*) AS n, count(DISTINCT uid) AS raters, {sql.FINITE_AVERAGE} AS avg
               FROM ratings GROUP BY mid) USING (mid)
    LEFT JOIN (SELECT mid, count(DISTINCT uid) AS taggers FROM movie_tags GROUP BY mid) USING (mid)"""


def upsert_movie_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the movie file into the catalogue and return every row labelled as kept, replaced or inserted."""
    site = SiteDataset(spark, folder)
    catalogue = site.warehouse["movies"].replace(site["movies"])
    origins = deliveries.merge_movie_file(site["movie_lines"], site.warehouse)
    return lookup_join(catalogue.read(), origins, ["mid"], "left").fillna(
        "kept", ["origin"]
    )


UPSERT_MOVIE_DELIVERY_SQL = f"""
    WITH delivered AS {sql.LATEST_PARSED_MOVIES}
    SELECT *, CASE WHEN mid IN (SELECT mid FROM movies) THEN 'replaced' ELSE 'inserted' END AS origin FROM delivered
    UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (mid)"""


def upsert_rating_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rating file into the stored ratings and return the latest rating per user and movie."""
    site = SiteDataset(spark, folder)
    deliveries.store_current_ratings(site["ratings"], site.warehouse)
    current_ratings = deliveries.merge_rating_file(
        site["rating_lines"], site.warehouse
    ).read()
    origin = F.when(F.col("delivered"), "delivered").otherwise("stored")
    return current_ratings.select(*schemas.RATING.names, origin.alias("origin"))


UPSERT_RATING_DELIVERY_SQL = f"""
    SELECT * FROM (SELECT *, 'stored' AS origin FROM ratings WHERE isfinite(score)
                   UNION ALL SELECT *, 'delivered' FROM {sql.PARSED_RATINGS})
    QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY timestamp DESC NULLS LAST, origin, score DESC) = 1"""
