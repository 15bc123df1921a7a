"""Queries that build search index documents from movies and their tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.operators.tags import tags_as_text, with_tags
from itemrank.plans import search
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset


def movies_with_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalogue row with the movie's sorted, distinct user tags."""
    site = SiteDataset(spark, folder)
    return with_tags(site["movies"], site["movie_tags"])


MOVIES_WITH_TAGS_SQL = (
    f"SELECT movies.*, tags FROM movies LEFT JOIN {sql.tag_lists()} USING (mid)"
)


def search_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one search document per movie as bulk requests and return the documents read back from the files."""
    site = SiteDataset(spark, folder)
    requests = search.export_movies(
        site["movies"], site["movie_tags"], site.warehouse
    ).read()
    parsed = requests.withColumn(
        "parsed", F.from_json("doc", "mid bigint, name string, tags string")
    )
    return parsed.select("parsed.mid", "doc_id", "doc", "parsed.name", "parsed.tags")


def search_tags_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Store the documents with their existing tags, apply the tag file and return the movies whose tags changed."""
    site = SiteDataset(spark, folder)
    search.store_documents(site["movies"], site["movie_tags"], site.warehouse)
    changed = search.apply_tag_file(site["tag_lines"], site.warehouse)
    return tags_as_text(changed).select("mid", "tags", "added", "first_tags")


_ALL_TAGS = f"(SELECT * FROM movie_tags UNION ALL SELECT * FROM {sql.PARSED_TAGS})"

SEARCH_TAGS_DELTA_SQL = f"""
    SELECT mid, merged.tags, merged.tag_count - coalesce(stored.tag_count, 0) AS added,
           stored.tag_count IS NULL AS first_tags
    FROM {sql.tag_lists(_ALL_TAGS)} AS merged LEFT JOIN {sql.tag_lists()} AS stored USING (mid)
    WHERE mid IN (SELECT mid FROM movies) AND added > 0"""
