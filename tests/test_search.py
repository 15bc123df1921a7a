"""Tests that exact search matches brute force for any partitioning, including with skewed keys and many ties."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemrank.kernels import selection
from itemrank.kernels.dense import SearchSpec, search_tile
from itemrank.kernels.selection import ANY_SCORE, POSITIVE
from itemrank.operators import cell_search, vector_search
from itemrank.runtime import materialize, create_literal_df
from tests.brute_force import (
    assert_same_lists,
    get_top_k,
    dense_top_k,
    collect_lists,
    l2_normalize,
)


def vectors(count: int, seed: int, dimensions: int = 6) -> dict[int, np.ndarray]:
    """Generate vectors with varying norms, keyed by random 64-bit IDs. A third are identical, and one is zero."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(count, dimensions)) * rng.lognormal(
        sigma=0.4, size=(count, 1)
    )
    matrix[::3], matrix[1] = 2 * matrix[0], 0
    return dict(zip(rng.integers(-(2**63), 2**63 - 1, count).tolist(), matrix))


def create_features_df(spark, vectors_by_id: dict[int, np.ndarray], id_column: str):
    return create_literal_df(
        spark, vectors_by_id.items(), f"{id_column} bigint, features array<double>"
    )


def make_skewed_ratings() -> list[tuple]:
    """Generate ``(uid, mid, score)`` rows skewed toward a few users and movies."""
    rng = np.random.default_rng(5)
    keys = {
        (int(120 * rng.random() ** 3), 2**40 + int(90 * rng.random() ** 3))
        for _ in range(1500)
    }
    return [
        (*key, rng.choice([None, -1.0, 0.0, 0.5, 2.0, 3.5, 4.0, 5.0]))
        for key in sorted(keys)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 3000),
    st.integers(1, 25),
    st.sampled_from([1e-7, 1e-5, 1.0, 1e12]),
    st.sampled_from([ANY_SCORE, POSITIVE]),
)
def test_shortlist_retains_top_k_with_ties_and_nans(num_items, k, scale, threshold):
    rng = np.random.default_rng(num_items)
    scores = rng.integers(-40, 40, (num_items, 5)) * scale
    scores[rng.random(scores.shape) < [0.0, 0.1, 0.5, 0.999, 1.0]] = math.nan
    panels = ([scores[start : start + 1000]] for start in range(0, num_items, 1000))

    candidate_indices, candidate_scores = selection.shortlist(
        panels, scores.shape, k, threshold
    )
    top_indices = candidate_indices[
        selection.best_per_query(candidate_indices % 5, candidate_scores, k)
    ]

    for query in range(5):
        expected = get_top_k(
            (
                (item, score)
                for item, score in enumerate(scores[:, query])
                if score > threshold
            ),
            k,
        )
        assert (top_indices[top_indices % 5 == query] // 5).tolist() == [
            item for item, _ in expected
        ]


@pytest.mark.parametrize("shift", [0.0, 4.0], ids=["mixed signs", "negative scores"])
def test_norm_pruning_matches_brute_force(shift):
    users = {uid: vector - shift for uid, vector in vectors(250, 1).items()}
    movies = {mid: vector + shift for mid, vector in vectors(5000, 2).items()}
    mids_by_norm_desc = sorted(movies, key=lambda mid: -np.linalg.norm(movies[mid]))
    seen = {uid: mids_by_norm_desc[: 20 * i] for i, uid in enumerate(list(users)[:40])}
    queries = pa.table(
        {
            "id": list(users),
            "features": list(users.values()),
            "excluded": list(map(seen.get, users)),
        }
    )
    items = pa.table({"id": list(movies), "features": list(movies.values())})

    rows = pa.Table.from_batches(
        search_tile(queries, items, SearchSpec(10))
    ).to_pylist()

    actual = {
        row["id"]: [tuple(entry.values()) for entry in row["recs"]] for row in rows
    }
    assert_same_lists(
        actual,
        dense_top_k(
            users, movies, 10, {(uid, mid) for uid in seen for mid in seen[uid]}
        ),
    )


@pytest.mark.parametrize("block_size", [40, 1000])
@pytest.mark.parametrize("positive_only", [False, True])
def test_similar_movies_by_cosine(spark, block_size, positive_only):
    movies = vectors(150, 3)
    normed = {mid: l2_normalize(vector) for mid, vector in movies.items()}
    movies_df = create_features_df(spark, movies, "mid")

    recs_df = vector_search.similar_movies(
        movies_df, positive_only=positive_only, block_size=block_size
    )

    expected = dense_top_k(
        normed,
        normed,
        20,
        {(mid, mid) for mid in normed},
        0.0 if positive_only else ANY_SCORE,
    )
    assert_same_lists(collect_lists(recs_df), expected)


@pytest.mark.parametrize("block_size", [8, 60], ids=["bands by length", "two blocks"])
def test_top_movies_excludes_seen_movies_in_every_block(spark, block_size):
    users, movies = vectors(60, 4), vectors(100, 5)
    seen = [(uid, mid) for i, uid in enumerate(users) for mid in list(movies)[: 2 * i]]

    recs_df = vector_search.top_movies_per_user(
        create_features_df(spark, users, "uid"),
        create_features_df(spark, movies, "mid"),
        seen=create_literal_df(
            spark,
            [*seen, *seen[:50], (7, 7), (next(iter(users)), None)],
            "uid bigint, mid bigint",
        ),
        block_size=block_size,
    )

    assert_same_lists(collect_lists(recs_df), dense_top_k(users, movies, 10, set(seen)))


def pack_entries(entries: list[tuple]) -> pa.Table:
    return pa.table(
        {
            name: [list(values)]
            for name, values in zip(("id", "term", "weight", "support"), zip(*entries))
        }
    )


def test_find_similar_pairs_meets_recall_with_thousands_of_neighbors(spark):
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(32, 32)))[0][:4]
    coords = rng.normal(size=(6000, 4)) * 0.45
    coords[:, 0] = 1
    features = (
        (coords @ basis + 0.01 * rng.normal(size=(6000, 32)))
        .astype(np.float32)
        .astype(float)
    )
    normed = features / np.linalg.norm(features, axis=1, keepdims=True)
    expected_count = (
        sum(np.sum(chunk @ normed.T >= 0.8) for chunk in np.split(normed, 12))
        - len(normed)
    ) // 2

    pairs_df = cell_search.find_similar_pairs(
        create_features_df(
            spark, dict(zip(range(0, 7919 * 6000, 7919), features)), "mid"
        )
    )

    actual_count, invalid_count = pairs_df.selectExpr(
        "count(*)", "count_if(mid >= similar_mid OR score < 0.7999)"
    ).first()
    assert 0.95 * expected_count <= actual_count <= expected_count and not invalid_count


def test_find_similar_pairs_finds_single_pair_among_many_movies(spark):
    movies = dict(enumerate(np.random.default_rng(3).normal(size=(3000, 64))))
    movies[7] = movies[2900] + 0.5 * movies[7]

    assert [
        row[:2]
        for row in cell_search.find_similar_pairs(
            create_features_df(spark, movies, "mid")
        ).collect()
    ] == [(7, 2900)]


def test_cell_search_distributes_duplicate_vectors_across_shards(spark):
    normed = {
        mid: l2_normalize(vector)
        for mid, vector in vectors(900, 8).items()
        if vector.any()
    }
    movies_df = create_features_df(spark, normed, "mid")
    spec = SearchSpec(10, cosine=True, skip_self=True)

    index = cell_search.CellIndex.build(movies_df, spec, shard_size=100)
    recs = collect_lists(
        cell_search.find_approximate_matches(
            movies_df, "mid", movies_df, spec, recall=0.97, shard_size=100
        )
    )

    assert (
        max(row["count"] for row in index.items.groupBy("shard").count().collect())
        < 150
    )
    exact = dense_top_k(normed, normed, 10, {(mid, mid) for mid in normed})
    hits = sum(
        normed[mid] @ normed[neighbor] >= exact[mid][-1][1] - 1e-6
        for mid in recs
        for neighbor in dict(recs[mid])
    )
    assert hits >= 0.93 * 10 * len(normed)
