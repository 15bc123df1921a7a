"""Items are not split into bands at vector norms where few queries can terminate early."""

from unittest import mock

import numpy as np

from itemrank.operators import vector_search
from itemrank.runtime import create_literal_df
from tests.brute_force import assert_same_lists, dense_top_k, collect_lists


def test_full_scan_queries_are_not_materialized_between_bands(spark):
    users, movies = (
        dict(enumerate(np.random.default_rng(seed).normal(size=(60, 32))))
        for seed in (0, 1)
    )

    with mock.patch.object(
        vector_search, "materialize", wraps=vector_search.materialize
    ) as materialize_spy:
        recommendations = vector_search.top_movies_per_user(
            create_literal_df(
                spark, users.items(), "uid bigint, features array<double>"
            ),
            create_literal_df(
                spark, movies.items(), "mid bigint, features array<double>"
            ),
            block_size=15,
        )

    assert not materialize_spy.called
    assert_same_lists(collect_lists(recommendations), dense_top_k(users, movies, 10))
