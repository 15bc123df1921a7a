"""Streaming statistics. Totals live in the state store and each batch upserts them, so replays are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemrank.functions.text import join_list
from itemrank.functions.times import month_number, format_month
from itemrank.operators import statistics
from itemrank.operators.ranking import collect_recs, top_per_group
from itemrank.sources.tables import Warehouse
from itemrank.streaming.running import start_foreach_batch, make_upsert_handler


def _upsert_by_movie(
    updates: DataFrame, warehouse: Warehouse, table_name: str, every: str | None
) -> StreamingQuery:
    table = warehouse[table_name].create(updates.schema, keyed_by="mid")
    return start_foreach_batch(
        updates,
        make_upsert_handler(table, ["mid"]),
        warehouse.checkpoint(table_name),
        every,
    )


def start_movie_statistics_stream(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_movie_statistics`` (mid, count, avg). Events are deduplicated by id; only ``mid`` is required."""
    ratings_df = (
        events.filter(F.col("mid").isNotNull())
        .select("event_id", "mid", "score")
        .dropDuplicates(["event_id"])
    )
    updates_df = statistics.aggregate_totals(ratings_df, "mid").select(
        "mid", "count", statistics.average()
    )
    return _upsert_by_movie(updates_df, warehouse, "live_movie_statistics", every)


def start_movie_tags_stream(
    tags: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_movie_tags`` (mid, tags, tag_count) with each movie's sorted, distinct tags.

    Tags are deduplicated before aggregation, so a repeated tag rewrites neither the movie's state nor its row.
    """
    new_tags_df = (
        tags.select("mid", "tag").filter(F.col("tag").isNotNull()).dropDuplicates()
    )
    tag_sets_df = new_tags_df.groupBy("mid").agg(F.collect_set("tag").alias("tag_set"))
    updates_df = tag_sets_df.select(
        "mid",
        join_list(F.sort_array("tag_set")).alias("tags"),
        F.size("tag_set").cast("long").alias("tag_count"),
    )
    return _upsert_by_movie(updates_df, warehouse, "live_movie_tags", every)


def start_monthly_charts_stream(
    events: DataFrame, warehouse: Warehouse, *, size: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_monthly_charts`` (yearmonth, recs) with each month's most rated movies.

    Counts never decrease, so only a month's previous chart and the movies updated in the batch need to be ranked.
    """
    table = warehouse["live_monthly_charts"].create(
        "yearmonth string, recs array<struct<mid:bigint, count:bigint>>"
    )
    monthly_events_df = events.select(
        "event_id", month_number("ts").alias("month"), "mid"
    ).dropna()
    counts_df = (
        monthly_events_df.dropDuplicates(["event_id"]).groupBy("month", "mid").count()
    )

    def update_charts(batch_df: DataFrame, _: int) -> None:
        existing_df = table.read().select("yearmonth", F.inline("recs"))
        candidates_df = (
            batch_df.union(existing_df)
            .groupBy("yearmonth", "mid")
            .agg(F.max("count").alias("count"))
        )
        ranked_df = top_per_group(
            candidates_df, ["yearmonth"], statistics.order_by_count(), size
        )
        table.replace(collect_recs(ranked_df, ["yearmonth"], ["mid", "count"]))

    updates_df = counts_df.select(
        format_month("month").alias("yearmonth"), "mid", "count"
    )
    return start_foreach_batch(
        updates_df, update_charts, warehouse.checkpoint("live_monthly_charts"), every
    )
