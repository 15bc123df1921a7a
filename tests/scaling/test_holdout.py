"""The holdout split uses one shuffle and never collects a skewed user's ratings in a single task."""

from unittest import mock

import numpy as np

from itemrank.operators import ratings
from itemrank.runtime import create_literal_df
from tests.comparing import get_query_plan


def rated(spark):
    rng = np.random.default_rng(0)
    users = [None, 0, 0, 0, *range(30)]
    movies = [None, *range(12)]
    timestamps = [None, 1, 2]
    columns = (
        rng.choice(np.array(values, object), 300)
        for values in (users, movies, [None, 1.0, 2.5, 4.0], timestamps)
    )
    return create_literal_df(
        spark, zip(*columns), "uid bigint, mid bigint, score double, timestamp int"
    )


def test_training_split_needs_no_join_with_holdout(spark):
    with mock.patch.object(
        ratings, "materialize", wraps=ratings.materialize
    ) as materialize_spy:
        train_df, _ = ratings.hold_out_latest(rated(spark))

    assert materialize_spy.call_count == 1 and "Join" not in get_query_plan(train_df)


def test_skewed_users_get_same_split_without_per_user_grouping(spark, monkeypatch):
    expected = ratings._hold_out_by_pair(rated(spark).filter("score IS NOT NULL"), 5)
    monkeypatch.setattr(ratings, "RATINGS_PER_USER", 20)

    with mock.patch.object(
        ratings, "_hold_out_by_user", wraps=ratings._hold_out_by_user
    ) as by_user_spy:
        actual = ratings.hold_out_latest(rated(spark))

    assert by_user_spy.call_args.args[0].filter("uid = 0").isEmpty()
    for actual_df, expected_df in zip(actual, expected):
        assert sorted(actual_df.collect(), key=repr) == sorted(
            expected_df.collect(), key=repr
        )
