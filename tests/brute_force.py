"""Brute-force reference implementations of top-k search and matrix factorisation, used to verify the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pytest
from pyspark.sql import DataFrame

Vectors = Mapping[int, np.ndarray]
Lists = Mapping[int, list[tuple]]


def l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1.0)


def get_top_k(scored: Iterable[tuple], k: int) -> list[tuple]:
    """Return the top ``k`` of ``(mid, score, ...)`` by score rounded to six decimals, breaking ties by lowest id."""
    return sorted(scored, key=lambda entry: (-round(entry[1] * 1e6), entry[0]))[:k]


def dense_top_k(
    queries: Vectors,
    items: Vectors,
    k: int,
    excluded=frozenset(),
    threshold: float = -math.inf,
) -> Lists:
    """Return each query's top ``k`` items with a dot product above ``threshold``, skipping ``excluded`` id pairs."""
    item_matrix = np.array(list(items.values()))
    results = {}
    for query_id, vector in queries.items():
        scored = zip(items, (item_matrix @ vector).tolist())
        candidates = [
            (mid, score)
            for mid, score in scored
            if score > threshold and (query_id, mid) not in excluded
        ]
        results[query_id] = get_top_k(candidates, k)
    return {query_id: entries for query_id, entries in results.items() if entries}


def sparse_dot_products(
    queries: Iterable[tuple], items: Iterable[tuple]
) -> dict[int, dict[int, np.ndarray]]:
    """Compute query-item dot products over shared terms, one per value in the ``(id, term, *values)`` entries."""
    inverted_index = defaultdict(list)
    dot_products = defaultdict(lambda: defaultdict(float))
    for mid, term, *values in items:
        inverted_index[term].append((mid, np.array(values)))
    for query_id, term, *values in queries:
        for mid, item_values in inverted_index[term]:
            dot_products[query_id][mid] = (
                dot_products[query_id][mid] + item_values * values
            )
    return dot_products


def solve_ridge(
    ratings: Iterable[tuple], fixed_factors: Vectors, regularisation: float
) -> dict[int, np.ndarray]:
    """Fit one ridge regression per entity from ``(entity_id, fixed_id, score)`` ratings."""
    samples_by_id, factors = defaultdict(list), {}
    for entity_id, fixed_id, score in ratings:
        samples_by_id[entity_id].append((fixed_factors[fixed_id], score))
    for entity_id, samples in samples_by_id.items():
        matrix, scores = map(np.array, zip(*samples))
        penalty = regularisation * len(samples) * np.eye(matrix.shape[1])
        factors[entity_id] = np.linalg.solve(
            matrix.T @ matrix + penalty, matrix.T @ scores
        )
    return factors


def run_als(
    ratings: list[tuple], movie_factors: Vectors, regularisation: float, iterations: int
) -> tuple[Vectors, Vectors]:
    """Run ALS on ``(uid, mid, score)`` ratings and return the user and movie factors."""
    for _ in range(iterations):
        user_factors = solve_ridge(ratings, movie_factors, regularisation)
        movie_factors = solve_ridge(
            ((mid, uid, score) for uid, mid, score in ratings),
            user_factors,
            regularisation,
        )
    return user_factors, movie_factors


def rmse(errors: Iterable[float]) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def collect_lists(df: DataFrame) -> Lists:
    rows = df.collect()
    recs_by_key = {key: [tuple(entry) for entry in recs] for key, recs in rows}
    assert len(recs_by_key) == len(rows)
    return recs_by_key


def collect_vectors(df: DataFrame) -> Vectors:
    return {row[0]: np.array(row["features"]) for row in df.collect()}


def assert_same_lists(actual: Lists, expected: Lists) -> None:
    assert actual.keys() == expected.keys()
    for key, entries in expected.items():
        assert [entry[0] for entry in actual[key]] == [
            entry[0] for entry in entries
        ], key
        assert [entry[1:] for entry in actual[key]] == [
            pytest.approx(entry[1:], 1e-9) for entry in entries
        ], key


def assert_same_vectors(actual: Vectors, expected: Vectors) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=1e-7, atol=1e-9
    )
