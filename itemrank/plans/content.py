"""Publish similar movies based on their descriptions, and find nearest neighbours for new movies.

Tables written: ``vocabulary`` (term, occurrences, df, idf), ``term_weights`` (mid, term, tf, df, weight,
unit_weight) and ``content_similar_movies`` (mid, recs).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from itemrank.operators import content
from itemrank.plans.serving import export_tables
from itemrank.runtime import materialize, scratch_scope
from itemrank.sources import schemas
from itemrank.sources.connectors import Connector, Location, read_table
from itemrank.sources.tables import Table, Warehouse


@scratch_scope()
def store_term_weights(movies: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild ``vocabulary`` and ``term_weights`` from the catalogue's descriptions."""
    corpus = content.description_corpus(movies)
    vocabulary = warehouse["vocabulary"].replace(content.vocabulary(corpus)).read()
    return warehouse["term_weights"].replace(content.weigh(corpus.terms, vocabulary))


@scratch_scope()
def run_content(
    movies: Location,
    warehouse: Warehouse,
    *,
    list_size: int = 10,
    share: float | None = None,
    output: Connector | None = None,
) -> Table:
    """Validate the catalogue schema, overwrite all three tables, and export the recommendations to ``output``.

    The search is exact by default. Set ``share`` for an approximate search that targets that fraction of the exact
    results' similarity.
    """
    weights = store_term_weights(
        read_table(warehouse.spark, movies, schemas.MOVIE), warehouse
    ).read()
    search = (
        content.similar_movies
        if share is None
        else partial(content.nearly_most_similar, share=share)
    )
    recs_table = warehouse["content_similar_movies"].replace(
        search(weights, list_size), keyed_by="mid"
    )
    export_tables(warehouse, output, "content_similar_movies")
    return recs_table


def find_neighbours_for_new_movies(
    new_movies: DataFrame, warehouse: Warehouse, list_size: int = 10
) -> DataFrame:
    """Return ``(mid, recs)`` with each new movie's nearest catalogue movies, without refitting the stored weights."""
    weights = content.weigh(
        content.description_terms(new_movies), warehouse["vocabulary"].read()
    )
    return content.nearest_in_catalogue(
        materialize(weights), warehouse["term_weights"].read(), list_size
    )
