"""Publish recommendation lists from feature vectors and update them incrementally when movies are added."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.operators import cell_search
from itemrank.operators.ranking import merge_lists, ranks_before
from itemrank.operators.vector_search import similar_movies, top_movies_per_user
from itemrank.runtime import materialize, run_concurrently, scratch_scope
from itemrank.sources.tables import Table, Warehouse


@scratch_scope()
def store_similar_movies(
    vectors: DataFrame,
    warehouse: Warehouse,
    size: int = 20,
    recall: float | None = None,
) -> Table:
    """Overwrite ``similar_movies`` (mid, recs) with each movie's nearest neighbours by cosine similarity.

    The search is exact by default, or approximate if a target ``recall`` is given.
    """
    search = (
        similar_movies
        if recall is None
        else partial(cell_search.similar_movies, recall=recall)
    )
    return warehouse["similar_movies"].replace(search(vectors, size), keyed_by="mid")


@scratch_scope()
def store_user_lists(
    users: DataFrame,
    movies: DataFrame,
    warehouse: Warehouse,
    size: int = 10,
    recall: float | None = None,
) -> Table:
    """Overwrite ``user_recs`` (uid, recs) with each user's top movies by dot product.

    The search is exact by default, or approximate if a target ``recall`` is given.
    """
    search = (
        top_movies_per_user
        if recall is None
        else partial(cell_search.top_movies_per_user, recall=recall)
    )
    return warehouse["user_recs"].replace(search(users, movies, size), keyed_by="uid")


@scratch_scope()
def store_unseen_lists(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    warehouse: Warehouse,
    size: int = 10,
) -> Table:
    """Overwrite ``user_recs`` (uid, recs) with each user's top movies by dot product, excluding those in ``seen``."""
    return warehouse["user_recs"].replace(
        top_movies_per_user(users, movies, size, seen=seen), keyed_by="uid"
    )


def add_movies(vectors: DataFrame, warehouse: Warehouse, size: int = 20) -> DataFrame:
    """Incrementally update ``similar_movies`` from the ``vectors`` of all movies and return the changed lists.

    A movie is new if it has no stored list. Existing movies are compared only with new ones, since their lists
    already hold their nearest existing neighbours. The update is idempotent and matches a full recomputation.
    """
    table = warehouse["similar_movies"]
    stored = table.read()
    new = materialize(vectors.join(stored, "mid", "left_anti"))
    old = vectors.join(stored, "mid", "left_semi")
    new_lists, candidates = run_concurrently(
        warehouse.spark,
        lambda: similar_movies(new, size, among=vectors),
        lambda: similar_movies(old, size, among=new),
    )
    joined = stored.join(candidates.toDF("mid", "offers"), "mid")
    to_update = joined.filter(
        (F.size("recs") < size)
        | ranks_before(F.get("offers", 0), F.element_at("recs", -1))
    )
    updated_lists = merge_lists(
        to_update.select("mid", F.concat("recs", "offers").alias("recs")), "mid", size
    )

    changed = materialize(new_lists.unionByName(updated_lists))
    table.upsert(changed, ["mid"])
    return changed
