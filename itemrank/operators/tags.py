"""Aggregate user tags and join them to movies for the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.functions.text import join_list
from itemrank.operators.joins import lookup_join
from itemrank.operators.ranking import first_per_group
from itemrank.sources import schemas


def tag_sets(tags: DataFrame) -> DataFrame:
    """Return ``(mid, tag_set)`` with each movie's distinct non-null tags, sorted by code point.

    Tags are case- and whitespace-sensitive. Deduplicating by movie and tag first avoids skew: a heavily tagged
    movie is spread across all tasks, and only its distinct tags are shuffled to a single task.
    """
    distinct_tags = (
        tags.filter(F.col("tag").isNotNull()).select("mid", "tag").distinct()
    )
    return distinct_tags.groupBy("mid").agg(
        F.sort_array(F.collect_list("tag")).alias("tag_set")
    )


def with_tag_sets(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tag_set`` to every catalogue row; it is null for untagged movies."""
    return lookup_join(movies, tag_sets(tags), ["mid"], "left")


def tags_as_text(df: DataFrame) -> DataFrame:
    """Replace the ``tag_set`` array with a delimited ``tags`` string."""
    return df.withColumn("tag_set", join_list("tag_set")).withColumnRenamed(
        "tag_set", "tags"
    )


def with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Add a delimited ``tags`` string to every catalogue row; it is null for untagged movies."""
    return tags_as_text(with_tag_sets(movies, tags))


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the first row per movie, ordered by the text columns so that the result is deterministic."""
    return first_per_group(
        movies, ["mid"], [F.asc_nulls_last(name) for name in schemas.MOVIE_TEXT_COLUMNS]
    )


def merge_new_tags(documents: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Return documents that gain a tag, with the merged ``tag_set``, an ``added`` count and a ``first_tags`` flag."""
    joined_df = documents.join(
        tag_sets(new_tags).withColumnRenamed("tag_set", "offered"), "mid"
    )
    existing_tags = F.coalesce("tag_set", F.array())
    merged_tags = F.sort_array(F.array_union(existing_tags, "offered"))
    updated_df = joined_df.withColumns(
        {
            "added": (F.size(merged_tags) - F.size(existing_tags)).cast("long"),
            "first_tags": F.col("tag_set").isNull(),
            "tag_set": merged_tags,
        }
    )
    return updated_df.filter(F.col("added") > 0).drop("offered")
