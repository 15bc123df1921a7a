"""Maintain each user's most recent ratings in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from itemrank.functions.times import from_epoch_micros, to_epoch_micros
from itemrank.kernels.recent import (
    RECORD,
    as_windows,
    from_bytes,
    latest,
    serialize_per_user,
    trim_to_latest,
)
from itemrank.operators.live import WINDOW_SIZE
from itemrank.operators.ratings import filter_complete_events
from itemrank.sources.tables import Warehouse
from itemrank.streaming.running import (
    get_or_init_stream_settings,
    start_foreach_batch,
    make_upsert_handler,
)

WINDOW_SCHEMA = "uid bigint, mids array<bigint>, scores array<double>, event_ids array<bigint>, micros array<bigint>"


def to_event_records(events: DataFrame) -> DataFrame:
    """Drop incomplete events and project the rest to the ``RECORD`` fields."""
    derived_columns = {"micros": to_epoch_micros("ts"), "is_live": F.lit(True)}
    return (
        filter_complete_events(events)
        .withColumns(derived_columns)
        .select(*RECORD.names)
    )


def stream_window_updates(
    events: DataFrame,
    size: int = WINDOW_SIZE,
    history: DataFrame | None = None,
    groups: int | None = None,
) -> DataFrame:
    """Emit the full window, newest first, of each user with a complete event in the micro-batch.

    Late events are inserted by event time and duplicates are ignored, so the windows depend only on the set of
    events received. ``history`` is a stream of stored ratings that must arrive in the first batch.

    State is keyed by user, so a batch's cost depends on its users' state size, regardless of their ids. When every
    batch touches most users, as in a replay, hashing them into ``groups`` buckets avoids most Python UDF calls.
    """

    def trim_records(df: DataFrame) -> DataFrame:
        # Trim before the shuffle so that a hot user key cannot overload the task that holds its state.
        return df.mapInArrow(
            lambda batches: trim_to_latest(batches, size, groups),
            "group long, records binary",
        )

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        records = from_bytes(state.get if state.exists else ())
        active_uids = np.empty(0, np.int64)
        for pdf in pdfs:
            new_records = from_bytes(pdf["records"])
            active_uids = np.union1d(
                active_uids, new_records["uid"][new_records["is_live"]]
            )
            records = latest(np.concatenate([records, new_records]), size)
        state.update((records.tobytes(),))
        # Spark buffers all state updates until an output batch is full, so emit one row per user and always at
        # least an empty row.
        yield pd.DataFrame(
            {
                "records": serialize_per_user(
                    records[np.isin(records["uid"], active_uids)]
                )
            }
        )

    input_df = trim_records(to_event_records(events))
    if history is not None:
        history_df = history.selectExpr(
            "*", "timestamp * 1000000L AS micros", "false AS is_live", "0L AS event_id"
        )
        input_df = input_df.union(trim_records(history_df.select(*RECORD.names)))
    updates_df = input_df.groupBy("group").applyInPandasWithState(
        update_state,
        "records binary",
        "records binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return _as_windows(updates_df)


def read_window_state(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Read all users' windows from the state of a ``stream_window_updates`` query as of a completed batch."""
    state_df = (
        spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    )
    return _as_windows(state_df.select("value.groupState.records"))


def _as_windows(records: DataFrame) -> DataFrame:
    return records.mapInArrow(lambda batches: as_windows(batches), WINDOW_SCHEMA)


def start_recent_ratings_stream(
    events: DataFrame,
    warehouse: Warehouse,
    *,
    size: int = WINDOW_SIZE,
    state_groups: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``recent_ratings``: one row per user with the window of their latest events."""
    table = warehouse["recent_ratings"].create(WINDOW_SCHEMA, keyed_by="uid")
    checkpoint = warehouse.checkpoint("recent_ratings")
    windows_df = stream_window_updates(
        events,
        size,
        **get_or_init_stream_settings(warehouse.spark, checkpoint, groups=state_groups),
    )
    return start_foreach_batch(
        windows_df, make_upsert_handler(table, ["uid"]), checkpoint, every
    )


def explode_windows(windows: DataFrame) -> DataFrame:
    """Explode stored windows into ``(uid, position, event_id, mid, score, ts)`` rows; position 1 is the latest."""
    exploded_df = windows.select(
        "uid", F.posexplode(F.arrays_zip("event_ids", "mids", "scores", "micros"))
    )
    return exploded_df.select(
        "uid",
        (F.col("pos") + 1).alias("position"),
        F.col("col.event_ids").alias("event_id"),
        F.col("col.mids").alias("mid"),
        F.col("col.scores").alias("score"),
        from_epoch_micros("col.micros").alias("ts"),
    )
