"""Live recommendation queries, run as streaming jobs or as batch replays of stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.operators import live
from itemrank.operators.evaluation import list_coverage, list_drift
from itemrank.operators.ranking import flatten
from itemrank.operators.statistics import rating_counts
from itemrank.plans.factors import learn_model
from itemrank.plans.live import (
    backfill,
    neighbour_lists,
    publish_neighbours,
    refresh_neighbours,
)
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset
from itemrank.runtime import count_rows, run_concurrently, scratch_folder
from itemrank.sources.feeds import Feed
from itemrank.streaming.recent import start_recent_ratings_stream, explode_windows
from itemrank.streaming.recommendations import (
    start_unseen_candidates_stream,
    start_live_recs_stream,
    get_unseen_candidates,
)
from itemrank.streaming.running import await_available_data, await_termination

# Each replay micro-batch touches most users, so users share state groups. Allocate one per this many replayed rows.
_ROWS_PER_STATE_GROUP = 1_000


def _live_lists_sql(recent: str, group_key: str = "uid") -> str:
    """Build the recommendation SQL for ``recent`` rows of ``(group_key, mid, score, rank)``; rank 1 is the latest."""
    scored = f"""
        WITH recent AS MATERIALIZED ({recent}), neighbours AS MATERIALIZED {sql.VECTOR_NEIGHBOURS}
        SELECT latest.{group_key}, own.mid, sum(own.score * rated.score) / sum(own.score) AS score
        FROM recent latest
        JOIN neighbours offered ON offered.mid = latest.mid
        JOIN neighbours own ON own.mid = offered.similar_mid
        JOIN recent rated ON rated.{group_key} = latest.{group_key} AND rated.mid = own.similar_mid
        WHERE latest.rank = 1 GROUP BY latest.{group_key}, own.mid"""
    return sql.top_n_per_group(scored, group_key, "round(score, 6) DESC, mid", 20)


def _recent_events_sql(size: int) -> str:
    return sql.top_n_per_group(
        f"SELECT * FROM {sql.VALID_EVENTS}", "uid", "ts DESC, event_id DESC", size
    )


_TIMED_RATINGS = (
    "SELECT DISTINCT * FROM ratings WHERE timestamp IS NOT NULL AND isfinite(score)"
)
_RECENT_RATINGS = sql.top_n_per_group(
    _TIMED_RATINGS, "uid", "timestamp DESC, mid DESC, score DESC", 20
)
_EVENT_WINDOWS = f"""(
    SELECT event_id, uid, list(mid) OVER recent AS mids, list(score) OVER recent AS scores FROM {sql.VALID_EVENTS}
    WINDOW recent AS (PARTITION BY uid ORDER BY ts, event_id ROWS 19 PRECEDING))"""


def _neighbour_lookup(site: SiteDataset) -> DataFrame:
    return live.build_neighbour_lookup(
        publish_neighbours(site.usable("movie_vectors"), site.warehouse).read()
    )


def _get_num_state_groups(site: SiteDataset, *tables: str) -> int:
    return (
        sum(count_rows(*(site[name] for name in ("rating_events", *tables))))
        // _ROWS_PER_STATE_GROUP
        + 1
    )


def _prepare_replay(site: SiteDataset, *history_tables: str) -> tuple[Feed, int]:
    return run_concurrently(
        site.spark,
        lambda: site.feed("rating_events"),
        lambda: _get_num_state_groups(site, *history_tables),
    )


def _read_live_recs(site: SiteDataset) -> DataFrame:
    return flatten(site.warehouse["live_recs"].read())


def recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's 20 latest stored ratings, which form the initial state for live scoring."""
    recent = live.recent_ratings(SiteDataset(spark, folder)["ratings"])
    return recent.select(
        "uid", F.col("rank").alias("position"), "mid", "score", "timestamp"
    )


RECENT_RATINGS_SQL = (
    f"SELECT uid, rank AS position, mid, score, timestamp FROM ({_RECENT_RATINGS})"
)


def recent_ratings_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user's recent ratings as of each event, oldest first."""
    windows = live.window_at_each_event(SiteDataset(spark, folder)["rating_events"])
    return windows.select(
        "event_id",
        "uid",
        F.size("mids").alias("recent_count"),
        F.array_join(F.reverse("mids").cast("array<string>"), "|").alias("recent_mids"),
        (
            F.aggregate("scores", F.lit(0.0), lambda total, score: total + score)
            / F.size("scores")
        ).alias("recent_avg"),
    )


RECENT_RATINGS_PER_EVENT_SQL = f"""
    SELECT event_id, uid, len(mids)::INT AS recent_count, array_to_string(mids, '|') AS recent_mids,
           list_avg(scores) AS recent_avg
    FROM {_EVENT_WINDOWS}"""


def realtime_recs_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill live recommendations for all users from their stored ratings."""
    site = SiteDataset(spark, folder)
    publish_neighbours(site.usable("movie_vectors"), site.warehouse)
    return flatten(backfill(site["ratings"], site.warehouse).read())


REALTIME_RECS_BACKFILL_SQL = _live_lists_sql(_RECENT_RATINGS)


def realtime_recs_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live recommender's candidate count and top candidate after each event."""
    site = SiteDataset(spark, folder)
    windows, lookup = run_concurrently(
        spark,
        lambda: live.window_at_each_event(site["rating_events"]),
        lambda: _neighbour_lookup(site),
    )
    return live.get_top_candidates(windows, lookup)


_WINDOW_ROWS = f"""
    SELECT event_id, unnest(mids) AS mid, unnest(scores) AS score, unnest(range(len(mids), 0, -1)) AS rank
    FROM {_EVENT_WINDOWS}"""

REALTIME_RECS_REPLAY_SQL = f"""
    SELECT event_id, uid, count(l.mid)::INT AS candidates, arg_min(l.mid, rank) AS top_mid,
           arg_min(l.score, rank) AS top_score
    FROM {sql.VALID_EVENTS} LEFT JOIN ({_live_lists_sql(_WINDOW_ROWS, "event_id")}) l USING (event_id)
    GROUP BY event_id, uid"""


def realtime_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live recommender's hit rate at k = 1, 5, 10 and 20, holding out each user's latest event."""
    site = SiteDataset(spark, folder)
    return live.hit_rates(site["rating_events"], _neighbour_lookup(site))


_EVENTS_BEFORE_LATEST = f"SELECT * REPLACE (rank - 1 AS rank) FROM ({_recent_events_sql(21)}) WHERE rank > 1"

REALTIME_HIT_RATE_SQL = f"""
    WITH places AS (
        SELECT uid, l.rank FROM ({_recent_events_sql(1)}) LEFT JOIN ({_live_lists_sql(_EVENTS_BEFORE_LATEST)}) l USING (uid, mid)
        WHERE uid IN (SELECT uid FROM ({_EVENTS_BEFORE_LATEST})))
    SELECT k, count(uid) AS users, count(*) FILTER (rank <= k) AS hits, hits / nullif(users, 0) AS hit_rate
    FROM (VALUES (1), (5), (10), (20)) cutoffs(k) LEFT JOIN places ON true GROUP BY k"""


def neighbour_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the neighbour lists containing each catalogue movie. Unlisted movies are never recommended live."""
    site = SiteDataset(spark, folder)
    neighbours = neighbour_lists(site.usable("movie_vectors"))
    return list_coverage(neighbours, site["movies"], rating_counts(site["ratings"]))


NEIGHBOUR_LIST_COVERAGE_SQL = f"""
    SELECT mid, coalesce(lists, 0) AS listed_by, best_rank, coalesce(rated, 0) AS ratings
    FROM (SELECT DISTINCT mid FROM movies)
    LEFT JOIN (SELECT similar_mid AS mid, count(*) AS lists, min(rank) AS best_rank
               FROM {sql.VECTOR_NEIGHBOURS} GROUP BY similar_mid) USING (mid)
    LEFT JOIN (SELECT mid, count(*) AS rated FROM ratings GROUP BY mid) USING (mid)"""


def neighbour_list_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift in each movie's neighbours between ``older_movie_vectors`` and ``movie_vectors``."""
    site = SiteDataset(spark, folder)
    old = site.usable("older_movie_vectors")
    new = site.usable("movie_vectors")
    old_lists, new_lists = run_concurrently(
        spark, lambda: neighbour_lists(old), lambda: neighbour_lists(new)
    )
    return list_drift(old, old_lists, new, new_lists)


NEIGHBOUR_LIST_DRIFT_SQL = f"""
    WITH counts AS (
        SELECT mid, count(o.rank) AS earlier, count(n.rank) AS later, count(o.rank + n.rank) AS common,
               count(*) AS listed
        FROM {sql.neighbours("older_movie_vectors")} o FULL JOIN {sql.VECTOR_NEIGHBOURS} n USING (mid, similar_mid)
        GROUP BY mid)
    SELECT mid,
           CASE WHEN o.features IS NULL THEN 'added' WHEN n.features IS NULL THEN 'dropped' ELSE 'kept' END AS status,
           coalesce(earlier, 0)::INT AS old_neighbours, coalesce(later, 0)::INT AS new_neighbours,
           coalesce(common, 0)::INT AS shared, common / listed AS overlap
    FROM {sql.usable("older_movie_vectors")} o FULL JOIN {sql.usable("movie_vectors")} n USING (mid)
    LEFT JOIN counts USING (mid)"""


def stream_recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all events and return the 20 latest stored for each user."""
    site = SiteDataset(spark, folder)
    await_termination(
        start_recent_ratings_stream(
            site.stream("rating_events"),
            site.warehouse,
            state_groups=_get_num_state_groups(site),
        )
    )
    return explode_windows(site.warehouse["recent_ratings"].read())


STREAM_RECENT_RATINGS_SQL = f"SELECT uid, rank AS position, event_id, mid, score, ts FROM ({_recent_events_sql(20)})"


def realtime_recs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all events and return each user's stored live recommendations."""
    site = SiteDataset(spark, folder)
    vectors_path = site.path("movie_vectors")
    warehouse = site.warehouse
    (source, num_groups), _ = run_concurrently(
        spark,
        lambda: _prepare_replay(site),
        lambda: refresh_neighbours(vectors_path, warehouse),
    )
    await_termination(
        start_live_recs_stream(source, vectors_path, warehouse, state_groups=num_groups)
    )
    return _read_live_recs(site)


REALTIME_RECS_JOB_SQL = _live_lists_sql(_recent_events_sql(20))


def stream_recs_model_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Return live recommendations after hot-swapping from ``older_movie_vectors`` to ``movie_vectors`` mid-stream.

    The first half of the events is processed before the swap and the rest after it. No ratings are lost and no
    recommendations from the old model remain, so the result matches a run that uses the new model from the start.
    """
    site = SiteDataset(spark, folder)
    events = site["rating_events"]
    source = Feed(scratch_folder(spark, "feed"))
    is_before_swap = (
        F.col("event_id") <= events.agg(F.zeroifnull(F.avg("event_id"))).first()[0]
    )
    old_vectors_path = site.path("older_movie_vectors")
    num_groups = _get_num_state_groups(site)
    query = start_live_recs_stream(
        source,
        old_vectors_path,
        site.warehouse,
        state_groups=num_groups,
        every="100 milliseconds",
    )
    try:
        events.filter(is_before_swap).write.parquet(source.path, "append")
        await_available_data(query)
        publish_neighbours(site.usable("movie_vectors"), site.warehouse)
        events.filter(~is_before_swap).write.parquet(source.path, "append")
        await_available_data(query)
    finally:
        query.stop()
    return _read_live_recs(site)


STREAM_RECS_MODEL_SWAP_SQL = REALTIME_RECS_JOB_SQL


def stream_recs_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return live recommendations from a stream whose state is initialized with each user's stored ratings."""
    site = SiteDataset(spark, folder)
    (source, num_groups), vectors_path = _prepare_replay(site, "ratings"), site.path(
        "movie_vectors"
    )
    await_termination(
        start_live_recs_stream(
            source,
            vectors_path,
            site.warehouse,
            ratings=site.path("ratings"),
            state_groups=num_groups,
        )
    )
    return _read_live_recs(site)


_EVENTS_AND_HISTORY = f"""
    SELECT * FROM {sql.VALID_EVENTS}
    UNION ALL SELECT NULL, uid, mid, score, make_timestamp(timestamp::BIGINT * 1000000) FROM ({_TIMED_RATINGS})
    WHERE uid IN (SELECT uid FROM {sql.VALID_EVENTS})"""

STREAM_RECS_WITH_HISTORY_SQL = _live_lists_sql(
    sql.top_n_per_group(
        _EVENTS_AND_HISTORY,
        "uid",
        "ts DESC, event_id DESC NULLS LAST, mid DESC, score DESC",
        20,
    )
)


def realtime_recs_on_learned_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return live recommendations using neighbours from latent factors trained on the stored ratings."""
    site = SiteDataset(spark, folder)
    (source, num_groups), _ = run_concurrently(
        spark,
        lambda: _prepare_replay(site),
        lambda: learn_model(site.path("ratings"), site.warehouse),
    )
    await_termination(
        start_live_recs_stream(source, None, site.warehouse, state_groups=num_groups)
    )
    return _read_live_recs(site)


def stream_unseen_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """For each user in the stream, return the neighbours of their latest movie, excluding any they have rated."""
    site = SiteDataset(spark, folder)
    events, _ = run_concurrently(
        spark,
        lambda: site.stream("rating_events"),
        lambda: publish_neighbours(site.usable("movie_vectors"), site.warehouse),
    )
    await_termination(
        start_unseen_candidates_stream(events, site["ratings"], site.warehouse)
    )
    return get_unseen_candidates(site.warehouse["candidate_slots"].read())


STREAM_UNSEEN_CANDIDATES_SQL = f"""
    SELECT * FROM (SELECT uid, similar_mid AS mid, n.mid AS latest_mid, n.score AS similarity
                   FROM ({_recent_events_sql(1)}) latest JOIN {sql.VECTOR_NEIGHBOURS} n ON n.mid = latest.mid)
    ANTI JOIN (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM {sql.VALID_EVENTS}) USING (uid, mid)"""
