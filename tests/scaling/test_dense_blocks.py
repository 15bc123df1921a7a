"""Dense searches carry top-k results across blocks and prune candidates that cannot enter them."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from itemrank.kernels import selection
from itemrank.kernels.dense import SearchSpec, search_tile
from itemrank.operators import stored_blocks, vector_search
from itemrank.runtime import create_literal_df
from tests.brute_force import assert_same_lists, dense_top_k, collect_lists
from tests.comparing import get_query_plan


def test_top_k_needs_no_final_shuffle(spark, monkeypatch):
    monkeypatch.setattr(stored_blocks, "cores", lambda _: 2)
    users, movies = (
        dict(enumerate(np.random.default_rng(seed).normal(size=(60, 4))))
        for seed in (0, 1)
    )
    seen = [(uid, mid) for uid in users for mid in range(uid)]

    recs_df = vector_search.top_movies_per_user(
        create_literal_df(spark, users.items(), "uid bigint, features array<double>"),
        create_literal_df(spark, movies.items(), "mid bigint, features array<double>"),
        seen=create_literal_df(spark, seen, "uid bigint, mid bigint"),
        block_size=30,
    )

    assert "Exchange" not in get_query_plan(recs_df)
    assert_same_lists(collect_lists(recs_df), dense_top_k(users, movies, 10, set(seen)))


def as_dict(batches) -> dict:
    rows = (row for batch in batches for row in batch.to_pylist())
    return {row["id"]: [tuple(entry.values()) for entry in row["recs"]] for row in rows}


@pytest.mark.parametrize(
    ("cosine", "scale"), [(True, 1.0), (False, 1.0), (False, 2.0**100)]
)
def test_pruning_keeps_ties_with_lower_ids(cosine, scale):
    features = list(np.random.default_rng(0).integers(-999, 999, (3000, 8)) * scale)
    low_id_items, high_id_items = (
        pa.table({"id": np.arange(3000) + offset, "features": features})
        for offset in (0, 3000)
    )
    queries = low_id_items[:200]
    spec = SearchSpec(5, cosine, skip_self=True)
    previous_recs = list(search_tile(queries, high_id_items, spec))

    with mock.patch.object(
        selection, "shortlist", wraps=selection.shortlist
    ) as shortlist_spy:
        new_recs = list(search_tile(queries, low_id_items, spec, previous_recs))

    assert not (cosine and shortlist_spy.called)
    expected = as_dict(
        search_tile(queries, pa.concat_tables([low_id_items, high_id_items]), spec)
    )
    assert_same_lists(
        as_dict(selection.merge_recs(previous_recs + new_recs, 5)), expected
    )
