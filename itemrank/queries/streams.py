"""Streaming ingestion and aggregation. Each query replays a table as a stream and returns the final stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemrank.operators.genres import match_labels
from itemrank.operators.ranking import flatten
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset
from itemrank.sources.feeds import replay
from itemrank.streaming import ingest, statistics
from itemrank.streaming.genre_lists import start_genre_top_stream
from itemrank.streaming.running import await_termination


def stream_ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw JSON message stream into typed, deduplicated events."""
    dataset = SiteDataset(spark, folder)
    await_termination(
        *ingest.ingest_messages(dataset.stream("rating_messages"), dataset.warehouse)
    )
    return ingest.read_ingested_events(dataset.warehouse)


def stream_load_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest rating files from a landing folder, store the valid records by month and return them."""
    dataset = SiteDataset(spark, folder)
    source = replay(dataset["rating_lines"].select("line"), "text")
    await_termination(*ingest.load_rating_files(source.lines(spark), dataset.warehouse))
    return ingest.read_loaded_ratings(dataset.warehouse)


STREAM_LOAD_RATING_FILES_SQL = (
    f"SELECT *, {sql.YEAR_MONTH} AS yearmonth FROM {sql.PARSED_RATINGS}"
)


def stream_upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert events into the stored ratings and return the latest rating per user and movie."""
    dataset = SiteDataset(spark, folder)
    await_termination(
        ingest.start_latest_ratings_stream(
            dataset.stream("rating_events"), dataset["ratings"], dataset.warehouse
        )
    )
    return ingest.latest_ratings(dataset.warehouse)


STREAM_UPSERT_RATINGS_SQL = f"""
    SELECT uid, mid, score, epoch(date_trunc('second', ts))::BIGINT AS timestamp, origin
    FROM (SELECT *, 'event' AS origin FROM {sql.VALID_EVENTS}
          UNION ALL SELECT NULL, uid, mid, score, make_timestamp(timestamp::BIGINT * 1000000), 'stored'
          FROM ratings WHERE isfinite(score))
    QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY ts DESC NULLS LAST, origin, event_id DESC, score DESC) = 1
    """


def stream_movie_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event count and average score for each movie."""
    dataset = SiteDataset(spark, folder)
    await_termination(
        statistics.start_movie_statistics_stream(
            dataset.stream("rating_events"), dataset.warehouse
        )
    )
    return dataset.warehouse["live_movie_statistics"].read()


_EVENTS = "(SELECT DISTINCT * FROM rating_events WHERE mid IS NOT NULL)"

STREAM_MOVIE_STATISTICS_SQL = f"SELECT mid, count(*) AS count, {sql.FINITE_AVERAGE} AS avg FROM {_EVENTS} GROUP BY mid"


def stream_monthly_most_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by rating count for each event-time month, including late events."""
    dataset = SiteDataset(spark, folder)
    await_termination(
        statistics.start_monthly_charts_stream(
            dataset.stream("rating_events"), dataset.warehouse
        )
    )
    return flatten(dataset.warehouse["live_monthly_charts"].read())


STREAM_MONTHLY_MOST_RATED_SQL = sql.top_n_per_group(
    f"""SELECT strftime(ts, '%Y%m') AS yearmonth, mid, count(*) AS count
        FROM {_EVENTS} WHERE ts IS NOT NULL GROUP BY ALL""",
    "yearmonth",
    "count DESC, mid",
    10,
)


def stream_genre_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies per genre label by average score across stored ratings and streamed events."""
    dataset = SiteDataset(spark, folder)
    movie_genres = match_labels(dataset["movies"], dataset["genre_labels"])
    await_termination(
        start_genre_top_stream(
            dataset.stream("rating_events"),
            dataset["ratings"],
            movie_genres,
            dataset.warehouse,
        )
    )
    return flatten(dataset.warehouse["live_genre_top"].read()).withColumnRenamed(
        "genres", "genre"
    )


STREAM_GENRE_TOP_MOVIES_SQL = sql.genre_top(
    sql.match_genre_labels(),
    f"(SELECT mid, score FROM ratings UNION ALL SELECT mid, score FROM {_EVENTS})",
)


def stream_tags_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's sorted, distinct tags and tag count."""
    dataset = SiteDataset(spark, folder)
    await_termination(
        statistics.start_movie_tags_stream(
            dataset.stream("movie_tags"), dataset.warehouse
        )
    )
    return dataset.warehouse["live_movie_tags"].read()


STREAM_TAGS_PER_MOVIE_SQL = f"SELECT * FROM {sql.tag_lists()}"
