"""Similarity and recommendation queries over precomputed user and movie vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.operators import cell_search, popular
from itemrank.operators.ranking import flatten
from itemrank.operators.statistics import rating_counts
from itemrank.plans import similarity
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset


def vector_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each movie's exact 20 nearest neighbours by cosine similarity."""
    dataset = SiteDataset(spark, folder)
    return flatten(
        similarity.store_similar_movies(
            dataset.usable("movie_vectors"), dataset.warehouse
        ).read(),
        "similar_mid",
    )


VECTOR_SIMILAR_MOVIES_SQL = sql.top_n_per_movie(sql.VECTOR_COSINES, 20)


def similar_lists_add_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Store neighbour lists for catalogue movies, add new movies incrementally and return the changed lists."""
    dataset = SiteDataset(spark, folder)
    vectors = dataset.usable("movie_vectors")
    catalogue_ids = dataset["movies"].select("mid").distinct()
    similarity.store_similar_movies(
        vectors.join(catalogue_ids, "mid"), dataset.warehouse
    )
    updated_neighbours = flatten(
        similarity.add_movies(vectors, dataset.warehouse), "similar_mid"
    )
    existing_movies = catalogue_ids.select(
        F.col("mid").alias("similar_mid"), F.lit(False).alias("is_new")
    )
    return (
        updated_neighbours.join(existing_movies, "similar_mid", "left")
        .select(*updated_neighbours.columns, "is_new")
        .fillna(True, ["is_new"])
    )


SIMILAR_LISTS_ADD_MOVIES_SQL = f"""
    SELECT * FROM (SELECT *, similar_mid NOT IN (SELECT mid FROM movies) AS is_new FROM ({VECTOR_SIMILAR_MOVIES_SQL}))
    QUALIFY bool_or(is_new) OVER (PARTITION BY mid) OR mid NOT IN (SELECT mid FROM movies)"""


def user_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each user's exact top 10 unseen movies by dot product."""
    dataset = SiteDataset(spark, folder)
    user_vectors = dataset.usable("user_vectors")
    movie_vectors = dataset.usable("movie_vectors")
    return flatten(
        similarity.store_unseen_lists(
            user_vectors, movie_vectors, dataset["ratings"], dataset.warehouse
        ).read()
    )


_DOT_PRODUCTS = f"""(
    SELECT uid, mid, list_dot_product(u.features, m.features) AS score
    FROM {sql.usable("user_vectors")} u, {sql.usable("movie_vectors")} m)"""

USER_TOP_MOVIES_SQL = sql.top_n_per_user(
    f"SELECT * FROM {_DOT_PRODUCTS} ANTI JOIN ratings USING (uid, mid)", 10
)


def recs_with_popular_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend 10 unseen movies per known user, falling back to the most rated for users without a valid vector."""
    dataset = SiteDataset(spark, folder)
    ratings = dataset["ratings"]
    interactions = (
        ratings.select("uid", "mid")
        .union(
            dataset["rating_events"]
            .filter(F.col("uid").isNotNull())
            .select("uid", "mid")
        )
        .unionByName(dataset["user_vectors"].select("uid"), allowMissingColumns=True)
    )
    counts = dataset.warehouse["rating_counts"].replace(rating_counts(ratings)).read()
    recs = popular.personal_or_popular(
        interactions,
        counts,
        dataset.usable("user_vectors"),
        dataset.usable("movie_vectors"),
    )
    stored_recs = dataset.warehouse["user_recs"].replace(recs, keyed_by="uid").read()
    return flatten(stored_recs).select("uid", "mid", "method", "score", "rank")


_SEEN = "(SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM rating_events WHERE uid IS NOT NULL)"
_PERSONAL_OR_POPULAR = f"""(
    SELECT uid, mid, 'personal' AS method, score FROM {_DOT_PRODUCTS}
    UNION ALL SELECT uid, mid, 'popular', score
    FROM (SELECT uid FROM {_SEEN} UNION SELECT uid FROM user_vectors
          EXCEPT SELECT uid FROM {sql.usable("user_vectors")}),
         (SELECT mid, count(*)::DOUBLE AS score FROM ratings GROUP BY mid))"""

RECS_WITH_POPULAR_FALLBACK_SQL = sql.top_n_per_user(
    f"SELECT * FROM {_PERSONAL_OR_POPULAR} ANTI JOIN {_SEEN} USING (uid, mid)", 10
)


def vector_similar_movies_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's 10 approximate nearest neighbours, avoiding an all-pairs comparison."""
    return flatten(
        cell_search.similar_movies(SiteDataset(spark, folder).usable("movie_vectors")),
        "similar_mid",
    )


def vector_similar_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return movie pairs with cosine similarity of at least 0.8, with no per-movie limit. May miss some pairs."""
    return cell_search.find_similar_pairs(
        SiteDataset(spark, folder).usable("movie_vectors")
    )


def user_top_movies_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's approximate top 10 movies by dot product, without scoring every movie."""
    dataset = SiteDataset(spark, folder)
    return flatten(
        cell_search.top_movies_per_user(
            dataset.usable("user_vectors"), dataset.usable("movie_vectors")
        )
    )
