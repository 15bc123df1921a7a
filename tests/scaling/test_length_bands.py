"""Only unfinished queries retain their vectors between item norm bands."""

import numpy as np

from itemrank.operators import vector_search
from itemrank.runtime import materialize, create_literal_df
from tests.brute_force import assert_same_lists, dense_top_k, collect_lists


def test_final_results_are_materialized_without_vectors(spark, monkeypatch):
    materialized, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(
        vector_search,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    users, movies = (
        dict(enumerate(rng.normal(size=(60, 3)) * rng.lognormal(size=(60, 1))))
        for _ in range(2)
    )

    recs_df = vector_search.top_movies_per_user(
        create_literal_df(spark, users.items(), "uid bigint, features array<double>"),
        create_literal_df(spark, movies.items(), "mid bigint, features array<double>"),
        size=3,
        block_size=15,
    )

    flagged_dfs = [df for df in materialized if "is_final" in df.columns]
    final_features = [
        row["features"] for df in flagged_dfs for row in df.filter("is_final").collect()
    ]
    assert final_features and not any(final_features)
    assert_same_lists(collect_lists(recs_df), dense_top_k(users, movies, 3, set()))
