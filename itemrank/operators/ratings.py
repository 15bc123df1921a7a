"""Filter, deduplicate, aggregate and split rating histories, in which a user may rate a movie many times."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemrank.functions.numbers import is_finite
from itemrank.operators.joins import find_skewed_keys
from itemrank.runtime import materialize

# Users with more ratings than this are treated as skewed keys and are not processed in a single task.
RATINGS_PER_USER = 1_000_000


def training_triples(ratings: DataFrame) -> DataFrame:
    """Return ``(uid, mid, score, ratings)`` with the mean and count of finite scores per user and movie."""
    scored = ratings.filter(is_finite("score"))
    return scored.groupBy("uid", "mid").agg(
        F.avg("score").alias("score"), F.count("*").alias("ratings")
    )


def timed_ratings(ratings: DataFrame) -> DataFrame:
    """Keep stored ratings that have a timestamp and a finite score."""
    return ratings.filter(F.col("timestamp").isNotNull() & is_finite("score"))


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep live events that have a user, a movie, a timestamp and a finite score. Duplicates are not removed."""
    has_required_fields = (
        F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("ts").isNotNull()
    )
    return events.filter(has_required_fields & is_finite("score"))


def deduplicate_complete_events(events: DataFrame) -> DataFrame:
    """Return the distinct complete events. Redeliveries of an event are identical in all columns."""
    return filter_complete_events(events).distinct()


class Holdout(NamedTuple):
    """Disjoint train and test sets of ``(uid, mid, score)``."""

    train: DataFrame
    test: DataFrame


def hold_out_latest(ratings: DataFrame, min_pairs: int = 5) -> Holdout:
    """Hold out the most recently rated movie of each user with at least ``min_pairs`` scored movies.

    Null timestamps sort earliest, and ties go to the higher movie id. Both splits are computed once, from one
    shuffle of the ratings by user.
    """
    scored = ratings.filter(is_finite("score"))
    skewed_users = find_skewed_keys(ratings, "uid", RATINGS_PER_USER, ratings.count())
    if skewed_users is None:
        return _hold_out_by_user(scored, min_pairs)
    skewed_users = skewed_users.select(F.col("uid").alias("crowded"))
    join_condition = F.col("uid").eqNullSafe(F.col("crowded"))
    regular_split = _hold_out_by_user(
        scored.join(skewed_users, join_condition, "left_anti"), min_pairs
    )
    skewed_split = _hold_out_by_pair(
        scored.join(skewed_users, join_condition, "left_semi"), min_pairs
    )
    return Holdout(*map(DataFrame.union, regular_split, skewed_split))


def _aggregate_user_movie_pairs(scored: DataFrame) -> DataFrame:
    return scored.groupBy("uid", "mid").agg(
        F.avg("score").alias("score"), F.max("timestamp").alias("timestamp")
    )


def _hold_out_by_user(scored: DataFrame, min_pairs: int) -> Holdout:
    window_spec = Window.partitionBy("uid").orderBy("timestamp", "mid")
    is_held_out = (F.row_number().over(window_spec) >= min_pairs) & F.lead(
        "score"
    ).over(window_spec).isNull()
    pairs = materialize(
        _aggregate_user_movie_pairs(scored.repartition("uid")).select(
            "uid", "mid", "score", is_held_out.alias("is_held")
        )
    )
    # Pairs with a null id stay in the training set, consistent with the anti join in ``_hold_out_by_pair``.
    train = pairs.filter("NOT is_held OR uid IS NULL OR mid IS NULL")
    return Holdout(train.drop("is_held"), pairs.filter("is_held").drop("is_held"))


def _hold_out_by_pair(scored: DataFrame, min_pairs: int) -> Holdout:
    """Split like ``_hold_out_by_user`` without sending a user's pairs to one task, at the cost of extra shuffles."""
    pairs = materialize(_aggregate_user_movie_pairs(scored))
    per_user = pairs.groupBy("uid").agg(
        F.count("*").alias("pairs"),
        F.max(F.struct("timestamp", "mid", "score")).alias("latest"),
    )
    test = materialize(
        per_user.filter(F.col("pairs") >= min_pairs).select(
            "uid", "latest.mid", "latest.score"
        )
    )
    return Holdout(
        pairs.drop("timestamp").join(test, ["uid", "mid"], "left_anti"), test
    )
