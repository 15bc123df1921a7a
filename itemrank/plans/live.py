"""Batch jobs for live recommendations: build the neighbour lists used by the stream and backfill all users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from itemrank.functions.numbers import RANKING_SCALE
from itemrank.functions.vectors import SUPPLIED_DIMENSIONS, is_valid_vector
from itemrank.kernels.dense import SearchSpec
from itemrank.operators import live
from itemrank.operators.cell_search import find_approximate_matches
from itemrank.operators.vector_search import similar_movies
from itemrank.plans.factors import load_model
from itemrank.runtime import scratch_scope
from itemrank.sources import schemas
from itemrank.sources.connectors import Location, compute_input_fingerprint, read_table
from itemrank.sources.tables import Table, Version, Warehouse

NEIGHBOURS_PER_MOVIE = 20


def neighbour_lists(
    movie_vectors: DataFrame,
    size: int = NEIGHBOURS_PER_MOVIE,
    recall: float | None = None,
) -> DataFrame:
    """Return ``(mid, recs)`` with each movie's nearest neighbours that have positive cosine similarity.

    The search is exact unless a target ``recall`` is given.
    """
    if recall is None:
        return similar_movies(movie_vectors, size, positive_only=True)
    search = SearchSpec(size, cosine=True, skip_self=True, above=1 / RANKING_SCALE)
    return find_approximate_matches(movie_vectors, "mid", movie_vectors, search, recall)


@scratch_scope()
def publish_neighbours(
    movie_vectors: DataFrame,
    warehouse: Warehouse,
    size: int = NEIGHBOURS_PER_MOVIE,
    recall: float | None = None,
    mark: str | None = None,
) -> Table:
    """Overwrite ``neighbours`` (mid, recs). A running streaming job switches all users to the new lists at once."""
    return warehouse["neighbours"].replace(
        neighbour_lists(movie_vectors, size, recall), keyed_by="mid", mark=mark
    )


def refresh_neighbours(
    vector_source: Location | None,
    warehouse: Warehouse,
    dimensions: int = SUPPLIED_DIMENSIONS,
    size: int = NEIGHBOURS_PER_MOVIE,
    recall: float | None = None,
) -> None:
    """Publish neighbours from the valid vectors in ``vector_source``, or from the factor model if none is given.

    Does nothing if the published neighbours were built from the same inputs and settings.
    """
    spark = warehouse.spark
    fingerprint = compute_input_fingerprint(
        spark,
        vector_source or warehouse.path("factor_model"),
        settings=(dimensions, size, recall),
    )
    if warehouse["neighbours"].has(fingerprint):
        return
    if vector_source is None:
        vectors = load_model(warehouse).movies
    else:
        vectors = read_table(spark, vector_source, schemas.MOVIE_VECTOR).filter(
            is_valid_vector(dimensions=dimensions)
        )
    publish_neighbours(vectors, warehouse, size, recall, fingerprint)


def model_version_marker(version: Version) -> str:
    """Return the marker set on ``live_recs`` once all its rows reflect this version of ``neighbours``."""
    return f"neighbours-{version.number}"


def backfill(
    ratings: DataFrame, warehouse: Warehouse, window_size: int = live.WINDOW_SIZE
) -> Table:
    """Overwrite ``live_recs`` (uid, recs) with every user's recommendations as of their latest stored rating.

    The ratings used are saved to ``starting_ratings`` as the streaming job's initial state.
    """
    recent_df = (
        warehouse["starting_ratings"]
        .replace(live.recent_ratings(ratings, window_size))
        .read()
    )
    version = warehouse["neighbours"].required_version()
    recs_df = live.recommend_for_windows(
        live.as_windows(recent_df),
        live.build_neighbour_lookup(warehouse["neighbours"].read(version)),
    )
    return warehouse["live_recs"].replace(
        recs_df, keyed_by="uid", mark=model_version_marker(version)
    )
