"""Genre membership and per-genre rankings.

Membership is defined in two ways. ``match_labels`` uses a case-insensitive substring match on the genre text, so
Music matches Musical. ``explode_genres`` uses only whole elements of a movie's genre list.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from itemrank.functions.text import split_list
from itemrank.operators.ranking import collect_recs, top_per_group
from itemrank.operators.statistics import order_by_count
from itemrank.runtime import create_literal_df
from itemrank.sources import schemas

# The genres to rank when no label table is provided.
DEFAULT_LABELS = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)

# Up to this many labels are inlined in the query plan and matched during the catalogue scan.
MAX_INLINE_LABELS = 200

# Larger label sets are matched by joining on a prefix of this length.
_PREFIX_LENGTH = 3


def default_labels(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark, [(label,) for label in DEFAULT_LABELS], schemas.GENRE_LABEL
    )


def match_labels(
    movies: DataFrame, labels: DataFrame, inline_limit: int = MAX_INLINE_LABELS
) -> DataFrame:
    """Return one ``(genre, mid, whole_genre)`` row per label and movie where any of the movie's rows matches.

    ``whole_genre`` is false when the label matches only as a substring of another genre's name.
    """
    genre_texts = movies.filter(F.col("genres").isNotNull()).select(
        "mid", F.lower("genres").alias("text")
    )
    search_terms = labels.select("genre", F.lower("genre").alias("needle"))
    label_rows = search_terms.take(inline_limit + 1)
    matches = (
        _match_labels_inline(genre_texts, label_rows)
        if 0 < len(label_rows) <= inline_limit
        else _join_on_prefix(genre_texts, search_terms)
    )
    is_exact_match = F.array_contains(split_list("text"), F.col("needle"))
    return matches.groupBy("genre", "mid").agg(
        F.max(is_exact_match).alias("whole_genre")
    )


def _match_labels_inline(genre_texts: DataFrame, labels: list[Row]) -> DataFrame:
    labels_json = json.dumps([label.asDict() for label in labels])
    label_array = F.from_json(
        F.lit(labels_json), "array<struct<genre:string, needle:string>>"
    )
    matched_labels = F.filter(
        label_array, lambda label: F.col("text").contains(label["needle"])
    )
    return genre_texts.select("mid", "text", F.inline(matched_labels))


def _join_on_prefix(genre_texts: DataFrame, search_terms: DataFrame) -> DataFrame:
    def extract_ngrams(position):
        return F.array(
            *(
                F.substring("text", position, length)
                for length in range(_PREFIX_LENGTH + 1)
            )
        )

    positions = F.sequence(F.lit(1), F.length("text") + 1)
    ngrams = genre_texts.withColumn(
        "stem",
        F.explode(F.array_distinct(F.flatten(F.transform(positions, extract_ngrams)))),
    )
    candidates = ngrams.join(
        search_terms.withColumn("stem", F.substring("needle", 1, _PREFIX_LENGTH)),
        "stem",
    )
    return candidates.filter(F.col("text").contains(F.col("needle")))


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode genre lists into distinct ``(genre, mid)`` rows with lower-cased genres."""
    exploded = movies.select(F.explode(split_list("genres")).alias("genre"), "mid")
    return exploded.filter(F.col("genre") != "").distinct()


def top_rated_per_genre(
    movie_genres: DataFrame, averages: DataFrame, size: int = 10
) -> DataFrame:
    """Return ``(genre, mid, score, rank)`` for each genre's top movies by ``avg``, breaking ties by lower id."""
    scores = averages.filter(F.col("avg").isNotNull()).select(
        "mid", F.col("avg").alias("score")
    )
    scored = movie_genres.join(scores, "mid").select("genre", "mid", "score")
    return top_per_group(scored, ["genre"], [F.desc("score"), "mid"], size)


def genre_lists(
    movie_genres: DataFrame, averages: DataFrame, size: int = 10
) -> DataFrame:
    """Return ``top_rated_per_genre`` in its storage schema, ``(genres, recs)``. Empty genres are omitted."""
    return collect_recs(
        top_rated_per_genre(movie_genres, averages, size), ["genre"]
    ).withColumnRenamed("genre", "genres")


def most_rated_per_genre_and_month(
    movie_genres: DataFrame, monthly_counts: DataFrame, size: int = 10
) -> DataFrame:
    """Return ``(genre, yearmonth, mid, count, rank)``. Genres are joined to the counts, never to raw ratings."""
    genre_counts = monthly_counts.join(movie_genres, "mid").select(
        "genre", "yearmonth", "mid", "count"
    )
    return top_per_group(genre_counts, ["genre", "yearmonth"], order_by_count(), size)
