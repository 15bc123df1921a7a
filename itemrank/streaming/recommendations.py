"""Update each user's live recommendations from a stream of ratings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemrank.functions.vectors import SUPPLIED_DIMENSIONS
from itemrank.kernels.recent import newest
from itemrank.operators import live
from itemrank.operators.ratings import timed_ratings
from itemrank.plans.live import (
    NEIGHBOURS_PER_MOVIE,
    model_version_marker,
    refresh_neighbours,
)
from itemrank.runtime import create_literal_df
from itemrank.sources import schemas
from itemrank.sources.connectors import Location, read_table
from itemrank.sources.feeds import Feed
from itemrank.sources.tables import Warehouse
from itemrank.streaming.recent import (
    WINDOW_SCHEMA,
    stream_window_updates,
    to_event_records,
    read_window_state,
)
from itemrank.streaming.running import (
    get_or_init_stream_settings,
    start_foreach_batch,
    stream_initial_snapshot,
    make_upsert_handler,
)

_LISTS_SCHEMA = "uid bigint, recs array<struct<mid:bigint, score:double>>"
_WINDOW_COLUMNS = ("uid", "mids", "scores")
_STATE_KEY_COLUMNS = ("uid", "mid", "vacant_slot")
# Upsert key and precedence: a slot holds the candidate from the user's latest event. On a tie, the rated row wins.
_SLOT = ("uid", "slot")
_LATEST = ("micros", "event_id", "rated")


class LiveRecsWriter:
    """Scores users' windows against the published ``neighbours`` and upserts ``live_recs`` (uid, recs).

    Windows are kept only in the state store. Publishing new neighbour lists triggers a batch even without new
    events. That batch reads the state and rescores every user who already has a recommendation list.
    """

    def __init__(self, warehouse: Warehouse, window_size: int = live.WINDOW_SIZE):
        self._spark = warehouse.spark
        self._window_size = window_size
        self._neighbours = warehouse["neighbours"]
        self._starting = warehouse["starting_ratings"]
        self._lists = warehouse["live_recs"].create(_LISTS_SCHEMA, keyed_by="uid")
        self._checkpoint = warehouse.checkpoint("live_recs")
        self._model: str | None = None
        self._lookup: live.NeighbourLookup | None = None

    def start(
        self,
        events: DataFrame,
        ratings: DataFrame | None = None,
        state_groups: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Windows are seeded from backfilled ratings if present, else from ``ratings`` if given."""
        is_seeded = ratings is not None or self._starting.exists()
        settings = get_or_init_stream_settings(
            self._spark, self._checkpoint, groups=state_groups, seeded=is_seeded
        )
        seed_df = None if ratings is None else timed_ratings(ratings)
        history_df = (
            stream_initial_snapshot(seed_df, self._starting)
            if settings["seeded"]
            else None
        )
        windows_df = stream_window_updates(
            events, self._window_size, history_df, settings["groups"]
        )
        trigger_df = (
            self._spark.readStream.text(self._neighbours.commit_files())
            .select()
            .filter(F.lit(False))
        )
        return start_foreach_batch(
            windows_df.unionByName(trigger_df, True),
            self._store,
            self._checkpoint,
            every,
        )

    def _store(self, windows: DataFrame, batch_id: int) -> None:
        """Upsert recommendations for the given windows. A user with no candidates gets an empty list."""
        model_version = self._neighbours.required_version()
        if model_version_marker(model_version) != self._model:
            self._model, self._lookup = model_version_marker(
                model_version
            ), live.build_neighbour_lookup(self._neighbours.read(model_version))
        recs_version = self._lists.required_version()
        is_new_model = self._model not in recs_version.marks
        if is_new_model and recs_version.folders:
            rescore_df = self._windows_before(batch_id).join(
                self._lists.read(recs_version), "uid", "left_semi"
            )
            self._lists.replace(
                live.recommend_for_windows(rescore_df, self._lookup), keyed_by="uid"
            )
        updates_df = live.recommend_for_windows(
            windows.select(*_WINDOW_COLUMNS), self._lookup
        )
        self._lists.upsert(
            updates_df, ["uid"], mark=self._model if is_new_model else None
        ).compact_if_due()

    def _windows_before(self, batch_id: int) -> DataFrame:
        empty_df = create_literal_df(self._spark, [], WINDOW_SCHEMA)
        state_df = (
            read_window_state(self._spark, self._checkpoint, batch_id - 1)
            if batch_id
            else empty_df
        ).select(*_WINDOW_COLUMNS)
        if not self._starting.exists():
            return state_df
        seed_only_df = self._starting.read().join(state_df, "uid", "left_anti")
        return state_df.union(
            live.as_windows(live.recent_ratings(seed_only_df, self._window_size))
        )


def start_live_recs_stream(
    events: Feed,
    movie_vectors: Location | None,
    warehouse: Warehouse,
    *,
    ratings: Location | None = None,
    dimensions: int = SUPPLIED_DIMENSIONS,
    neighbours: int | None = None,
    window_size: int = live.WINDOW_SIZE,
    state_groups: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start the live recommendations job, keeping the top ``neighbours`` similar movies per movie.

    Neighbour lists are built from ``movie_vectors``, falling back to the stored factor model, and are republished
    first if the current ones were built from different inputs. If neither parameter is set, any published lists
    are reused. See ``stream_window_updates`` for ``state_groups``.
    """
    spark = warehouse.spark
    if movie_vectors or neighbours or not warehouse["neighbours"].exists():
        refresh_neighbours(
            movie_vectors, warehouse, dimensions, neighbours or NEIGHBOURS_PER_MOVIE
        )
    ratings_df = read_table(spark, ratings, schemas.RATING) if ratings else None
    return LiveRecsWriter(warehouse, window_size).start(
        events.records(spark, schemas.EVENT), ratings_df, state_groups, every
    )


def start_unseen_candidates_stream(
    events: DataFrame,
    ratings: DataFrame,
    warehouse: Warehouse,
    size: int = NEIGHBOURS_PER_MOVIE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``candidate_slots``: the top ``size`` neighbours of the movie in each user's latest event.

    State is keyed by user and movie, and tracks whether the user has rated the movie and which event last made it a
    candidate. It is seeded once from ``ratings``. A batch updates only its own keys and reads no stored table: an
    event writes all of its user's slots, and upsert precedence selects the latest event's rows. Neighbour lists are
    fixed at job start. The state is sized for the stored pairs plus one candidate per user and slot.
    """
    records_df = to_event_records(events)
    history_df = stream_initial_snapshot(
        ratings.select("uid", "mid"), warehouse["starting_pairs"]
    )
    lookup = live.build_neighbour_lookup(warehouse["neighbours"].read())
    latest_df = records_df.mapInArrow(
        lambda batches: newest(batches), records_df.schema
    ).join(lookup.lists, "mid", "left")
    candidates_df = latest_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    ).selectExpr(
        "uid",
        "get(neighbours, slot) AS mid",
        "struct(micros, event_id, slot, mid AS latest_mid, get(similarities, slot) AS similarity) AS offer",
    )
    rated_df = records_df.select("uid", "mid")
    rated_df = rated_df.mapInArrow(
        lambda batches: _deduplicate_batches(batches), rated_df.schema
    )
    pairs_df = candidates_df.unionByName(
        rated_df.union(history_df), allowMissingColumns=True
    )
    keyed_df = pairs_df.withColumn(
        "vacant_slot", F.when(F.col("mid").isNull(), F.col("offer.slot"))
    )
    # This aggregation is sort-based. Repartition first so a task sorts one state partition, not a file of any size.
    state_df = (
        keyed_df.repartition(*_STATE_KEY_COLUMNS)
        .groupBy(*_STATE_KEY_COLUMNS)
        .agg(
            F.max("offer").alias("offer"),
            F.bool_or(F.col("offer").isNull()).alias("rated"),
        )
    )
    updates_df = state_df.filter(F.col("offer").isNotNull()).select(
        "uid", "mid", "offer.*", "rated"
    )
    table = warehouse["candidate_slots"].create(updates_df.schema, keyed_by="uid")
    estimated_entries = (
        warehouse["starting_pairs"]
        .read()
        .agg(F.count("*") + size * F.approx_count_distinct("uid"))
        .first()[0]
    )
    checkpoint = warehouse.checkpoint("candidate_slots")
    return start_foreach_batch(
        updates_df,
        make_upsert_handler(table, _SLOT, _LATEST),
        checkpoint,
        every,
        estimated_entries,
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch so that a hot key cannot overload the task that holds its state."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def get_unseen_candidates(slots: DataFrame) -> DataFrame:
    """Return ``(uid, mid, latest_mid, similarity)`` for the ``candidate_slots`` rows with an unrated movie."""
    return slots.filter(F.col("mid").isNotNull() & ~F.col("rated")).select(
        "uid", "mid", "latest_mid", "similarity"
    )
