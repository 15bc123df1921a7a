"""Content-based recommendation queries using descriptions, genres, cast and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemrank.operators import collaborative, content
from itemrank.operators.ranking import flatten
from itemrank.plans import content as job
from itemrank.plans.deliveries import last_line_per_movie
from itemrank.plans.live import publish_neighbours
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset
from itemrank.runtime import materialize, run_concurrently
from itemrank.sources.delimited import MOVIES, validate_lines


def _terms_sql(movies: str) -> str:
    tokens = rf"SELECT mid, unnest(regexp_split_to_array(lower(descri), '[ \t\n\x0B\f\r]+')) AS term FROM {movies}"
    return f"(SELECT mid, term, count(*) AS tf FROM ({tokens}) WHERE term <> '' GROUP BY mid, term)"


def _vocabulary_sql(terms: str, movies: str = "movies") -> str:
    return f"""(
        SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df,
               ln(((SELECT count(DISTINCT mid) FROM {movies}) + 1) / (count(*) + 1)) AS idf
        FROM {terms} GROUP BY term)"""


def _weights_sql(terms: str, vocabulary: str) -> str:
    return f"""(
        SELECT *, coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY mid)), 0), 0) AS unit_weight
        FROM (SELECT mid, term, tf, tf * idf AS weight FROM {terms} JOIN {vocabulary} USING (term)))"""


def _cosines_sql(weights: str, candidate_weights: str | None = None) -> str:
    return f"""
        SELECT a.mid, b.mid AS similar_mid, sum(a.unit_weight * b.unit_weight) AS score
        FROM {weights} a JOIN {candidate_weights or weights} b ON a.term = b.term AND a.mid <> b.mid
        GROUP BY a.mid, b.mid HAVING score > 0"""


_VOCABULARY = _vocabulary_sql(_terms_sql("movies"))
_WEIGHTS = _weights_sql(_terms_sql("movies"), _VOCABULARY)

DESCRIPTION_COSINES_SQL = _cosines_sql(_WEIGHTS)


def _description_weights(site: SiteDataset) -> DataFrame:
    return materialize(content.tfidf(content.description_corpus(site["movies"])))


def term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the description vocabulary with each term's occurrence count, document frequency and IDF."""
    movies = SiteDataset(spark, folder)["movies"]
    return content.vocabulary(
        content.Corpus(content.description_terms(movies), content.count_movies(movies))
    )


TERM_STATISTICS_SQL = f"SELECT * FROM {_VOCABULARY}"


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF weights of the descriptions, one row per movie and term."""
    return content.tfidf(
        content.description_corpus(SiteDataset(spark, folder)["movies"])
    ).drop("df")


TFIDF_WEIGHTS_SQL = f"SELECT * FROM {_WEIGHTS}"


def content_recs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the content job and return each movie's exact top 10 neighbours by description similarity."""
    site = SiteDataset(spark, folder)
    return flatten(
        job.run_content(site.path("movies"), site.warehouse).read(), "similar_mid"
    )


CONTENT_RECS_JOB_SQL = sql.top_n_per_movie(DESCRIPTION_COSINES_SQL, 10)


def content_similar_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's approximate top 10 neighbours by description, bounding the cost of frequent terms."""
    return flatten(
        content.nearly_most_similar(_description_weights(SiteDataset(spark, folder))),
        "similar_mid",
    )


def genre_cast_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's top 10 neighbours by TF-IDF over genres, actors and directors."""
    weights = materialize(
        content.tfidf(content.credit_corpus(SiteDataset(spark, folder)["movies"]))
    )
    return flatten(content.similar_movies(weights), "similar_mid")


_CREDIT_TERMS = " UNION ".join(
    f"""SELECT mid, '{column} ' || trim(piece, ' ') AS term, 1 AS tf
        FROM (SELECT mid, unnest(string_split(lower({column}), '|')) AS piece FROM movies) WHERE trim(piece, ' ') <> ''"""
    for column in ("genres", "actors", "directors")
)

GENRE_CAST_SIMILAR_MOVIES_SQL = sql.top_n_per_movie(
    _cosines_sql(
        _weights_sql(f"({_CREDIT_TERMS})", _vocabulary_sql(f"({_CREDIT_TERMS})"))
    ),
    10,
)


def tag_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's top 10 neighbours by TF-IDF over user tags."""
    weights = materialize(
        content.tfidf(content.tag_corpus(SiteDataset(spark, folder)["movie_tags"]))
    )
    return flatten(content.similar_movies(weights), "similar_mid")


_TAG_TERMS = "(SELECT mid, lower(tag) AS term, count(DISTINCT uid) AS tf FROM movie_tags WHERE tag <> '' GROUP BY ALL)"

TAG_SIMILAR_MOVIES_SQL = sql.top_n_per_movie(
    _cosines_sql(_weights_sql(_TAG_TERMS, _vocabulary_sql(_TAG_TERMS, _TAG_TERMS))), 10
)


def new_movie_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new movie's top 10 neighbours in the catalogue, using the catalogue's stored term weights."""
    site = SiteDataset(spark, folder)
    catalogue = site["movies"]
    new_movies = last_line_per_movie(validate_lines(site["movie_lines"], MOVIES)).join(
        catalogue, "mid", "left_anti"
    )
    descriptions, _ = run_concurrently(
        spark,
        lambda: materialize(new_movies.select("mid", "descri")),
        lambda: job.store_term_weights(catalogue, site.warehouse),
    )
    return flatten(
        job.find_neighbours_for_new_movies(descriptions, site.warehouse), "similar_mid"
    )


_NEW_MOVIES = f"(SELECT * FROM {sql.LATEST_PARSED_MOVIES} ANTI JOIN movies USING (mid))"

NEW_MOVIE_NEIGHBOURS_SQL = sql.top_n_per_movie(
    _cosines_sql(_weights_sql(_terms_sql(_NEW_MOVIES), _VOCABULARY), _WEIGHTS), 10
)


def content_user_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend 10 unseen movies per user by description similarity to the movies they rated highly."""
    site = SiteDataset(spark, folder)
    pairs, neighbours = run_concurrently(
        spark,
        lambda: collaborative.rated_pairs(site["ratings"]),
        lambda: materialize(content.similar_movies(_description_weights(site))),
    )
    return flatten(collaborative.recommend(pairs, neighbours))


CONTENT_USER_RECS_SQL = sql.recommend_from_neighbours(CONTENT_RECS_JOB_SQL)


def hybrid_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 of each movie's 20 vector neighbours by the mean of vector and description similarity."""
    site = SiteDataset(spark, folder)
    neighbours, weights = run_concurrently(
        spark,
        lambda: publish_neighbours(site.usable("movie_vectors"), site.warehouse).read(),
        lambda: _description_weights(site),
    )
    return flatten(content.blend_with_text(neighbours, weights), "similar_mid")


HYBRID_SIMILAR_MOVIES_SQL = sql.top_n_per_movie(
    f"""SELECT mid, similar_mid, v.score AS vector_score, coalesce(t.score, 0) AS text_score,
               (v.score + coalesce(t.score, 0)) / 2 AS score
        FROM {sql.VECTOR_NEIGHBOURS} v LEFT JOIN ({DESCRIPTION_COSINES_SQL}) t USING (mid, similar_mid)""",
    10,
)
