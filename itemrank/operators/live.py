"""Live recommendations: score the neighbours of the last rated movie using the user's recent ratings.

A user's recent ratings are represented as a *window*: the arrays ``mids`` and ``scores``, newest first. Streaming,
backfill and replay build their windows differently but share the scoring logic.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemrank.functions.numbers import ranking_key
from itemrank.functions.signatures import might_contain, bloom_signature
from itemrank.operators.joins import broadcast_if_small
from itemrank.operators.ranking import collect_recs, top_per_group
from itemrank.operators.ratings import deduplicate_complete_events, timed_ratings
from itemrank.operators.tiles import hash_block_id
from itemrank.runtime import materialize, repartition_for_compute

WINDOW_SIZE = 20
# Neighbour lists with up to this many entries in total (16 bytes each) are broadcast.
BROADCAST_ENTRIES = 4_000_000
# Above that limit, windows are grouped by their latest movie and salted into buckets of about this size.
WINDOWS_PER_PART = 20_000
# Size, in 64-bit words, of the Bloom filter over the movies in each group's windows.
_SIGNATURE_WORDS = 4


def recent_ratings(ratings: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return each user's latest distinct ratings with a timestamp and a finite score; ``rank`` 1 is the latest."""
    latest_first = [F.desc("timestamp"), F.desc("mid"), F.desc("score")]
    # Duplicates share a dense rank, so they can be dropped after the rank filter, within the same shuffle.
    recency_rank = F.dense_rank().over(Window.partitionBy("uid").orderBy(*latest_first))
    latest = (
        timed_ratings(ratings)
        .withColumn("level", recency_rank)
        .filter(F.col("level") <= size)
        .drop("level")
    )
    return top_per_group(latest.distinct(), ["uid"], latest_first, size)


def recent_events(events: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return each user's latest complete, deduplicated events by ``(ts, event_id)``; ``rank`` 1 is the latest."""
    return top_per_group(
        deduplicate_complete_events(events),
        ["uid"],
        [F.desc("ts"), F.desc("event_id")],
        size,
    )


def as_windows(recent: DataFrame) -> DataFrame:
    """Collect the result of ``recent_ratings`` or ``recent_events`` into ``(uid, mids, scores)``."""
    return collect_recs(recent, ["uid"]).select(
        "uid", F.col("recs.mid").alias("mids"), F.col("recs.score").alias("scores")
    )


def window_at_each_event(
    events: DataFrame, size: int = WINDOW_SIZE, num_partitions: int | None = None
) -> DataFrame:
    """Return ``(event_id, uid, mids, scores)``: the user's window as of each complete, deduplicated event.

    A window function partitioned by user would put a shared account's whole history into one task. Instead, events
    are range-partitioned on ``(uid, ts, event_id)``, which may split a user, and each partition gets a copy of the
    last few events of the preceding partitions. Spark chooses ``num_partitions`` by default.
    """
    sort_cols = ["uid", "ts", "event_id"]
    partitioned = deduplicate_complete_events(events).repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_cols
    )
    # Range bounds are sampled, so materialize the result to give both consumers below the same partitions.
    segmented = materialize(partitioned.withColumn("segment", F.spark_partition_id()))

    # Every partition holds at least its boundary row, so a window looks back over fewer than ``size`` partitions.
    trailing_events = top_per_group(
        segmented, ["segment"], [F.desc(name) for name in sort_cols], size
    ).drop("rank")
    overlap = trailing_events.withColumn(
        "segment", F.explode(F.sequence(F.col("segment") + 1, F.col("segment") + size))
    )
    with_overlap = segmented.withColumn("is_lent", F.lit(False)).unionByName(
        overlap.withColumn("is_lent", F.lit(True))
    )

    window_spec = (
        Window.partitionBy("segment", "uid")
        .orderBy("ts", "event_id")
        .rowsBetween(1 - size, 0)
    )
    windows = with_overlap.withColumns(
        {
            f"{name}s": F.reverse(F.collect_list(name).over(window_spec))
            for name in ("mid", "score")
        }
    )
    return windows.filter(~F.col("is_lent")).select("event_id", "uid", "mids", "scores")


class NeighbourLookup(NamedTuple):
    """A lookup table whose ``lists`` holds ``(mid, neighbours, similarities)`` and is broadcast if ``is_small``."""

    lists: DataFrame
    is_small: bool


def build_neighbour_lookup(
    neighbours: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
) -> NeighbourLookup:
    """Build the scoring lookup from stored ``(mid, recs)`` lists of positive similarities, measuring its size once."""
    num_entries = neighbours.agg(F.zeroifnull(F.sum(F.size("recs")))).first()[0]
    neighbour_lists = neighbours.selectExpr(
        "mid", "recs.mid AS neighbours", "recs.score AS similarities"
    )
    return NeighbourLookup(
        broadcast_if_small(neighbour_lists, num_entries, broadcast_entries),
        num_entries <= broadcast_entries,
    )


def _window_key_columns(windows: DataFrame) -> list[str]:
    return [name for name in windows.columns if name not in ("mids", "scores")]


def _candidate_rows(windows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Score candidates using the broadcast lookup and return the window's key columns, ``mid`` and ``score``.

    Every window keeps at least one row, with a null score if necessary.
    """
    key_cols = _window_key_columns(windows)
    # There are fewer windows than candidates, so repartition before exploding; the sums below then need no shuffle.
    return (
        repartition_for_compute(windows, *key_cols)
        .selectExpr("*", "get(mids, 0) AS mid")
        .join(lookup, "mid", "left")
        .selectExpr(*windows.columns, "posexplode_outer(neighbours) AS (offer, mid)")
        .join(lookup, "mid", "left")
        .selectExpr("*", "posexplode(mids) AS (age, rated)")
        .selectExpr(
            "*",
            "get(similarities, int(array_position(neighbours, rated)) - 1) AS similarity",
        )
        .filter("similarity IS NOT NULL OR (age = 0 AND coalesce(offer, 0) = 0)")
        .groupBy(*key_cols, "mid")
        .agg(
            F.expr(
                "try_divide(sum(similarity * scores[age]), sum(similarity)) AS score"
            )
        )
    )


def _sortable_entry(mid: Column, score: Column) -> Column:
    """Wrap a candidate in a struct that sorts in ranking order, or return null if its score is null."""
    entry = F.struct(mid.alias("mid"), score.alias("score"))
    return F.when(
        score.isNotNull(),
        F.struct((-ranking_key(score)).alias("place"), entry.alias("entry")),
    )


def _lists_by_shuffle(windows: DataFrame, neighbour_lists: DataFrame) -> DataFrame:
    """Implement ``recommend_for_windows`` with shuffle joins, for neighbour lists too large to broadcast.

    Joining a window to each candidate's neighbour list would copy it once per candidate. Instead, those lists are
    collected once per distinct latest movie, and each window is joined only on that movie. Before they are
    collected, a Bloom filter prunes most of the neighbours that appear in none of that movie's windows.
    """
    keyed_windows = materialize(windows.selectExpr("*", "get(mids, 0) AS newest"))
    by_latest_movie = keyed_windows.select(
        "newest", F.posexplode("mids").alias("age", "mid")
    ).groupBy("newest")
    bloom_filter = bloom_signature(F.col("mid").cast("long"), _SIGNATURE_WORDS).alias(
        "held"
    )
    key_stats = materialize(
        by_latest_movie.agg(
            F.ceil(F.count_if(F.col("age") == 0) / WINDOWS_PER_PART).alias("parts"),
            bloom_filter,
        )
    )
    salt = hash_block_id(
        F.struct(*_window_key_columns(windows)), F.coalesce("parts", F.lit(1))
    )
    salted_windows = keyed_windows.join(
        F.broadcast(key_stats.drop("held").filter("parts > 1")), "newest", "left"
    ).withColumn("part", salt)

    def passes_bloom_filter(entry: Column) -> Column:
        return might_contain(
            F.col("held"), entry["neighbours"].cast("long"), _SIGNATURE_WORDS
        )

    latest_neighbours = key_stats.join(
        neighbour_lists.withColumnRenamed("mid", "newest"), "newest"
    )
    candidate_neighbours = latest_neighbours.selectExpr(
        "newest", "parts", "held", "explode(neighbours) AS mid"
    ).join(neighbour_lists, "mid")
    pruned = candidate_neighbours.withColumn(
        "kept",
        F.filter(F.arrays_zip("neighbours", "similarities"), passes_bloom_filter),
    )
    candidates = pruned.filter(F.size("kept") > 0).select(
        "newest", "parts", "mid", "kept.neighbours", "kept.similarities"
    )
    replicated = candidates.withColumn(
        "part", F.expr("explode(sequence(0L, parts - 1))")
    ).repartition("newest", "part")
    salted_candidates = replicated.groupBy("newest", "part").agg(
        F.collect_list(F.struct(*neighbour_lists.columns)).alias("offers")
    )

    def compute_weights(candidate: Column) -> Column:
        def get_similarity(rated_mid: Column) -> Column:
            position = F.array_position(candidate["neighbours"], rated_mid).cast("int")
            return F.coalesce(
                F.get(candidate["similarities"], position - 1), F.lit(0.0)
            )

        return F.struct(
            candidate["mid"].alias("mid"),
            F.transform("mids", get_similarity).alias("weights"),
        )

    def score_candidate(candidate: Column) -> Column:
        weighted_scores = F.zip_with(
            candidate["weights"], "scores", lambda weight, score: weight * score
        )
        score = F.try_divide(
            _array_sum(weighted_scores), _array_sum(candidate["weights"])
        )
        return F.struct(candidate["mid"].alias("mid"), score.alias("score"))

    scored_candidates = F.transform(
        F.transform(F.coalesce("offers", F.array()), compute_weights), score_candidate
    )
    entries = F.array_compact(
        F.transform(
            scored_candidates,
            lambda candidate: _sortable_entry(candidate["mid"], candidate["score"]),
        )
    )
    recs = F.sort_array(entries)["entry"].alias("recs")
    return salted_windows.join(salted_candidates, ["newest", "part"], "left").select(
        *_window_key_columns(windows), recs
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def recommend_for_windows(windows: DataFrame, lookup: NeighbourLookup) -> DataFrame:
    """Return each window's candidates as ``recs``, highest score first. The list may be empty.

    Candidates are the neighbours of the most recently rated movie. A candidate's score is the similarity-weighted
    mean of the window's scores for its own neighbours. Candidates with no neighbour in the window are dropped.
    """
    if not lookup.is_small:
        return _lists_by_shuffle(windows, lookup.lists)
    per_window = _candidate_rows(windows, lookup.lists).groupBy(
        *_window_key_columns(windows)
    )
    return per_window.agg(
        F.sort_array(F.collect_list(_sortable_entry(F.col("mid"), F.col("score"))))[
            "entry"
        ].alias("recs")
    )


def get_top_candidates(windows: DataFrame, lookup: NeighbourLookup) -> DataFrame:
    """Return each window's number of ``candidates`` and its ``top_mid`` and ``top_score`` (null if it has none)."""
    summary_exprs = [
        "size(recs) AS candidates",
        "get(recs, 0).mid AS top_mid",
        "get(recs, 0).score AS top_score",
    ]
    return recommend_for_windows(windows, lookup).select(
        *_window_key_columns(windows), *map(F.expr, summary_exprs)
    )


def hit_rates(
    events: DataFrame,
    lookup: NeighbourLookup,
    cutoffs: Sequence[int] = (1, 5, 10, 20),
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return the leave-last-out hit rate at each cutoff as ``(k, users, hits, hit_rate)``.

    A hit means that a user's last movie is in the top ``k`` recommendations based on the preceding events.
    """
    histories = as_windows(recent_events(events, window_size + 1)).filter(
        F.size("mids") > 1
    )
    prior_window_cols = [
        F.slice(name, 2, window_size).alias(name) for name in ("mids", "scores")
    ]
    rec_lists = recommend_for_windows(
        histories.select("uid", F.get("mids", 0).alias("next_mid"), *prior_window_cols),
        lookup,
    )
    position = F.array_position("recs.mid", F.col("next_mid"))
    metrics = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("users"),
            F.count_if(position.between(1, k)).alias("hits"),
        )
        for k in cutoffs
    ]
    hit_counts = rec_lists.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )
    return hit_counts.withColumn("hit_rate", F.try_divide("hits", "users"))
