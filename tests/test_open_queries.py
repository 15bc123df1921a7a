"""Queries with no SQL equivalent are validated by brute force, a round trip or holdout accuracy.

Accuracy is checked only on the generated tables, since scores in the edge-case dataset (``odd_site``) are random.
"""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from itemrank.queries import content, shared_sql
from itemrank.sources.schemas import MOVIE_TEXT_COLUMNS
from tests.brute_force import dense_top_k, l2_normalize

HELD_OUT_SQL = """
    SELECT uid, mid, score FROM (
        SELECT uid, mid, avg(score) AS score, max(timestamp) AS latest FROM ratings WHERE isfinite(score) GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY uid) >= 5
        AND row_number() OVER (PARTITION BY uid ORDER BY latest DESC NULLS LAST, mid DESC) = 1"""
TRAINING_SQL = (
    f"FROM {shared_sql.SCORED_PAIRS} ANTI JOIN ({HELD_OUT_SQL}) USING (uid, mid)"
)


def parametrize_queries(*names: str):
    return pytest.mark.parametrize("query", names)


def get_supplied_vectors(site, table: str) -> dict[int, np.ndarray]:
    return {
        key: np.array(features)
        for key, features in site.sql_rows(f"FROM {shared_sql.usable(table)}")
    }


def rows_to_vectors(rows: list[tuple]) -> dict[int, np.ndarray]:
    """Convert ``(id, position, value, ...)`` rows to vectors keyed by ID."""
    elements = defaultdict(list)
    for key, position, value, *_ in sorted(rows):
        assert position == len(elements[key])
        elements[key].append(value)
    return {key: np.array(values) for key, values in elements.items()}


def rows_to_ranked_lists(rows: list[tuple]) -> dict[int, dict[int, float]]:
    """Group ``(query_id, mid, score, rank)`` rows into lists, asserting rank order, uniqueness and length <= 10."""
    ranked_lists = defaultdict(dict)
    for query_id, mid, score, rank in sorted(
        rows, key=lambda row: (row[0], -row[2], row[1])
    ):
        ranked_lists[query_id][mid] = score
        assert rank == len(ranked_lists[query_id]) <= 10
    return ranked_lists


def assert_high_recall(ranked_lists, queries, items, excluded_pairs=frozenset()):
    exact = dense_top_k(queries, items, 10, excluded_pairs)
    hits = 0
    assert ranked_lists.keys() == exact.keys()
    for query_id, entries in ranked_lists.items():
        for mid, score in entries.items():
            true_score = queries[query_id] @ items[mid]
            assert (query_id, mid) not in excluded_pairs and abs(
                score - true_score
            ) <= 1e-6
            hits += true_score >= exact[query_id][-1][1] - 1e-6
    assert hits >= 0.9 * sum(map(len, exact.values()))


@parametrize_queries("vector_similar_movies_approx")
def test_approximate_neighbours_have_high_recall(site, query):
    unit_vectors = {
        mid: l2_normalize(vector)
        for mid, vector in get_supplied_vectors(site, "movie_vectors").items()
    }
    assert_high_recall(
        rows_to_ranked_lists(site.rows(query)),
        unit_vectors,
        unit_vectors,
        {(mid, mid) for mid in unit_vectors},
    )


@parametrize_queries("user_top_movies_approx")
def test_approximate_user_recommendations_have_high_recall(site, query):
    assert_high_recall(
        rows_to_ranked_lists(site.rows(query)),
        get_supplied_vectors(site, "user_vectors"),
        get_supplied_vectors(site, "movie_vectors"),
    )


@parametrize_queries("vector_similar_pairs_approx")
def test_approximate_similar_pairs_have_high_recall(site, query):
    similar_pairs = site.sql_rows(
        f"FROM ({shared_sql.VECTOR_COSINES}) WHERE mid < similar_mid AND score >= 0.8 - 1e-9"
    )
    exact = {row[:2]: row[2] for row in similar_pairs}
    rows = site.rows(query)
    assert len({row[:2] for row in rows}) == len(rows) >= 0.95 * len(exact)
    assert all(
        abs(score - exact[mid, similar_mid]) <= 1e-6 for mid, similar_mid, score in rows
    )


@parametrize_queries("content_similar_approx")
def test_approximate_content_similarity_is_close_to_exact(site, query):
    cosines = {
        row[:2]: row[2] for row in site.sql_rows(content.DESCRIPTION_COSINES_SQL)
    }
    ranked_lists = rows_to_ranked_lists(site.rows(query))
    exact = site.sql_rows(content.CONTENT_RECS_JOB_SQL)
    scores = {
        (mid, similar_mid): score
        for mid, recs in ranked_lists.items()
        for similar_mid, score in recs.items()
    }
    assert scores == pytest.approx({pair: cosines[pair] for pair in scores})
    assert sum(scores.values()) >= 0.95 * sum(row[2] for row in exact)


@parametrize_queries("most_rated_approx")
def test_approximate_counts_find_heavy_hitters(site, query):
    counts = dict(site.sql_rows("SELECT mid, count(*) FROM ratings GROUP BY mid"))
    rows = site.rows(query)
    estimates = dict(rows)
    tolerance = 0.0005 * sum(counts.values())
    assert len(estimates) == len(rows)
    assert {
        mid for mid, count in counts.items() if count >= 2 * tolerance
    } <= estimates.keys()
    assert all(
        counts[mid] >= tolerance >= abs(estimate - counts[mid])
        for mid, estimate in rows
    )


@parametrize_queries("monthly_raters_approx")
def test_approximate_distinct_rater_counts_are_within_tolerance(site, query):
    exact = site.sql_rows(f"""
        SELECT mid, {shared_sql.YEAR_MONTH}, count(DISTINCT uid) FROM ratings WHERE timestamp IS NOT NULL GROUP BY ALL
        UNION ALL SELECT mid, 'all', count(DISTINCT uid) FROM ratings GROUP BY mid""")
    assert sorted(site.rows(query)) == [
        (*key, pytest.approx(rater_count, 0.05)) for *key, rater_count in sorted(exact)
    ]


@parametrize_queries("search_bulk_export")
def test_exported_documents_round_trip(site, query):
    order_by = ", ".join(f"{name} NULLS LAST" for name in MOVIE_TEXT_COLUMNS)
    expected = site.sql(
        f"""
        SELECT movies.*, tags FROM movies LEFT JOIN {shared_sql.tag_lists()} USING (mid)
        QUALIFY row_number() OVER (PARTITION BY mid ORDER BY {order_by}) = 1 ORDER BY mid"""
    ).to_pylist()
    for (mid, doc_id, doc, name, tags), movie in zip(
        sorted(site.rows(query)), expected, strict=True
    ):
        assert json.loads(doc) == {
            column: value for column, value in movie.items() if value is not None
        }
        assert (mid, doc_id, name, tags) == (
            movie["mid"],
            str(movie["mid"]),
            movie["name"],
            movie["tags"],
        )
        assert "\n" not in doc


def decode_payload(payload: str | None) -> tuple | None:
    try:
        body = json.loads(payload, parse_constant=int)
        *ids, score, seconds = (
            body[name] for name in ("event_id", "uid", "mid", "score", "timestamp")
        )
    except (ValueError, TypeError, KeyError):
        return None
    bounds = [*((value, 2**63) for value in ids), (seconds, 2**31)]
    if all(type(value) is int and -bound <= value < bound for value, bound in bounds):
        if type(score) in (int, float) and math.isfinite(score):
            return *ids, float(score), datetime(1970, 1, 1) + timedelta(seconds=seconds)
    return None


@parametrize_queries("stream_ingest_messages")
def test_ingested_events_match_reference_json_parser(site, query):
    events = {
        decode_payload(payload)
        for (payload,) in site.sql_rows("SELECT payload FROM rating_messages")
    }
    assert sorted(site.rows(query)) == sorted(events - {None})


def get_nearest_neighbors(
    movies: dict, k: int, threshold: float = -math.inf
) -> dict[int, list[tuple]]:
    unit_vectors = {mid: l2_normalize(vector) for mid, vector in movies.items()}
    return dense_top_k(
        unit_vectors, unit_vectors, k, {(mid, mid) for mid in unit_vectors}, threshold
    )


def override_table(table_name: str, replacement_sql: str, statement: str) -> str:
    return f"WITH other AS ({replacement_sql}) FROM (WITH {table_name} AS (FROM other) FROM ({statement}))"


POPULAR_LISTS_SQL = f"""
    WITH training AS ({TRAINING_SQL})
    SELECT uid, mid
    FROM (FROM (SELECT DISTINCT uid FROM training), (SELECT mid, count(*) AS n FROM training GROUP BY mid))
    ANTI JOIN training USING (uid, mid) QUALIFY row_number() OVER (PARTITION BY uid ORDER BY n DESC, mid) <= 10"""
