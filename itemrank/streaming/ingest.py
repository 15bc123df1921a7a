"""Streaming ingestion with exactly-once writes.

The append jobs use Spark's file sink, whose metadata log hides files from uncommitted batches. Read their output
folders with ``spark.read.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemrank.functions.numbers import is_finite
from itemrank.functions.times import to_epoch_micros, micros_to_seconds, year_month
from itemrank.operators.ranking import first_per_group
from itemrank.operators.ratings import filter_complete_events
from itemrank.plans.deliveries import add_ratings
from itemrank.runtime import materialize, scratch_scope
from itemrank.sources import delimited, schemas
from itemrank.sources.messages import decode_messages
from itemrank.sources.tables import Warehouse
from itemrank.streaming.running import start_foreach_batch, start, make_upsert_handler

# Sort columns that pick the latest rating per user and movie. Stored ratings have no event ID, so events win ties.
_RECENCY_COLUMNS = ("micros", "event_id", "score")


def _start_append_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    every: str | None,
    *partition_by: str,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", warehouse.path(name))
        .partitionBy(*partition_by)
    )
    return start(df.sparkSession, writer, warehouse.checkpoint(name), every)


def ingest_messages(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append deduplicated valid messages to ``rating_events`` and all invalid ones to ``messages_quarantine``."""
    decoded = decode_messages(messages)
    events = decoded.filter("valid").select(*schemas.EVENT.names).dropDuplicates()
    return [
        _start_append_stream(events, warehouse, "rating_events", every),
        _start_append_stream(
            decoded.filter(~F.col("valid")).select(*messages.columns),
            warehouse,
            "messages_quarantine",
            every,
        ),
    ]


def read_ingested_events(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(schemas.EVENT).parquet(
        warehouse.path("rating_events")
    )


def load_rating_files(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid lines to ``ratings_by_month``, partitioned by ``yearmonth``, and rejects to ``lines_quarantine``."""
    validated = delimited.validate_lines(lines, delimited.RATINGS)
    ratings = validated.records().withColumn("yearmonth", year_month("timestamp"))
    # Rebalance to avoid writing one file per task per month. Large months are still split across tasks.
    rebalanced = ratings.hint("rebalance", "yearmonth")
    return [
        _start_append_stream(
            rebalanced, warehouse, "ratings_by_month", every, "yearmonth"
        ),
        _start_append_stream(validated.rejects(), warehouse, "lines_quarantine", every),
    ]


def read_loaded_ratings(warehouse: Warehouse) -> DataFrame:
    schema = f"{schemas.RATING.toDDL()}, yearmonth string"
    return warehouse.spark.read.schema(schema).parquet(
        warehouse.path("ratings_by_month")
    )


def start_rating_append_stream(
    ratings: DataFrame, warehouse: Warehouse, stream: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream of ratings to the shared ``ratings`` table. Replayed batches are skipped.

    ``stream`` names the checkpoint. Tables support one writer at a time, so these streams must not run concurrently.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_ratings(materialize(batch_df), warehouse, batch=(stream, batch_id))

    return start_foreach_batch(
        ratings, process_batch, warehouse.checkpoint(stream), every
    )


def start_event_append_stream(
    events: DataFrame,
    warehouse: Warehouse,
    stream: str = "added_events",
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated events with a ``uid`` and ``mid`` to ``ratings``. Timestamps beyond 32 bits become null."""
    deduplicated = events.dropna(subset=["uid", "mid"]).dropDuplicates(["event_id"])
    with_micros = deduplicated.withColumn("micros", to_epoch_micros("ts"))
    ratings = with_micros.select(
        "uid",
        "mid",
        "score",
        micros_to_seconds("micros").try_cast("int").alias("timestamp"),
    )
    return start_rating_append_stream(ratings, warehouse, stream, every)


def start_latest_ratings_stream(
    events: DataFrame,
    ratings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``latest_ratings``, the latest finite score per user and movie, initialized from the stored ratings.

    Batches are upserted without reading the table; the precedence columns stop late events from replacing newer ones.
    """
    table = warehouse["latest_ratings"]
    key = ["uid", "mid"]
    if not table.exists():
        event_columns = {
            "micros": F.col("timestamp").cast("long") * 1_000_000,
            "event_id": F.lit(None).cast("long"),
        }
        valid_ratings = (
            ratings.filter(is_finite("score"))
            .withColumns(event_columns)
            .select(*key, *_RECENCY_COLUMNS)
        )
        table.replace(
            first_per_group(
                valid_ratings, key, [F.desc(name) for name in _RECENCY_COLUMNS]
            )
        )
    return start_foreach_batch(
        filter_complete_events(events).withColumn("micros", to_epoch_micros("ts")),
        make_upsert_handler(table, key, _RECENCY_COLUMNS),
        warehouse.checkpoint("latest_ratings"),
        every,
    )


def latest_ratings(warehouse: Warehouse) -> DataFrame:
    """``(uid, mid, score, timestamp, origin)``, with the time rounded down and the origin ``stored`` or ``event``."""
    origin = F.when(F.col("event_id").isNull(), "stored").otherwise("event")
    df = warehouse["latest_ratings"].read()
    return df.select(
        "uid",
        "mid",
        "score",
        micros_to_seconds("micros").alias("timestamp"),
        origin.alias("origin"),
    )
