"""Incrementally maintain the top-rated movies per genre, at a cost that scales with the batch, not the catalogue.

The state store holds every movie's totals and genres, so each micro-batch emits complete rows for updated movies.
Averages can decrease, so a top-N list cannot be maintained from its own entries alone. Each genre therefore keeps
a set of *candidates*: all its movies down to a cutoff (``floor``) well below the top N. A full re-ranking happens
only when so many movies drop below a cutoff that too few candidates remain to fill a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemrank.functions.numbers import is_finite
from itemrank.operators import statistics
from itemrank.operators.ranking import collect_recs, top_per_group
from itemrank.runtime import run_concurrently, create_literal_df
from itemrank.sources import files
from itemrank.sources.tables import Warehouse
from itemrank.streaming.running import start_foreach_batch, stream_initial_snapshot

_ENTRY_TYPE = "struct<mid:bigint, score:double>"
_CANDIDATES_SCHEMA = f"genre string, recs array<{_ENTRY_TYPE}>, floor {_ENTRY_TYPE}"
_MOVIE_GENRES_SCHEMA = "mid bigint, listing struct<edition:int, genres:array<string>>"


def start_genre_top_stream(
    events: DataFrame,
    ratings: DataFrame,
    movie_genres: DataFrame,
    warehouse: Warehouse,
    *,
    size: int = 10,
    reserve: int = 200,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_genre_top`` (genres, recs) from the stored ratings and the event stream combined.

    Stored ratings are aggregated once, on the first start; ``movie_genres`` is reloaded on every start.
    ``reserve`` is the number of candidates kept beyond the top ``size``. It affects performance, not results.
    """
    spark = warehouse.spark
    max_candidates = size + reserve
    score_updates = _stream_movie_scores(events, ratings, movie_genres, warehouse)
    scores_table = warehouse["live_genre_scores"].create(score_updates.schema)
    candidates_table = warehouse["live_genre_contenders"].create(_CANDIDATES_SCHEMA)
    top_table = warehouse["live_genre_top"].create(
        f"genres string, recs array<{_ENTRY_TYPE}>"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updated_movies = scores_table.upsert(batch_df, ["mid"]).last_upserted()
        candidates = candidates_table.replace(
            _update_candidates(candidates_table.read(), updated_movies, max_candidates)
        ).read()
        if not candidates.filter(
            F.col("floor").isNotNull() & (F.size("recs") < size)
        ).isEmpty():
            candidates = candidates_table.replace(
                _update_candidates(
                    create_literal_df(spark, [], _CANDIDATES_SCHEMA),
                    scores_table.read(),
                    max_candidates,
                )
            ).read()
        top_table.replace(
            candidates.select("genre", F.slice("recs", 1, size)).toDF("genres", "recs")
        )
        scores_table.compact_if_due()

    return start_foreach_batch(
        score_updates, process_batch, warehouse.checkpoint("live_genre_scores"), every
    )


def _stream_movie_scores(
    events: DataFrame, ratings: DataFrame, movie_genres: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Stream ``(mid, score, genres)``, with nulls where a movie has no finite score or no genres."""
    initial_totals, genre_updates = run_concurrently(
        warehouse.spark,
        lambda: stream_initial_snapshot(
            statistics.aggregate_totals(ratings, "mid"), warehouse["starting_totals"]
        ),
        lambda: _stream_movie_genres(movie_genres, warehouse.path("genre_listings")),
    )
    valid_events = events.filter(F.col("mid").isNotNull() & is_finite("score")).select(
        "event_id", "mid", "score"
    )
    increments = valid_events.dropDuplicates(["event_id"]).selectExpr(
        "mid", "1L AS scored", "score AS score_sum"
    )
    combined = increments.unionByName(initial_totals.drop("count")).unionByName(
        genre_updates, allowMissingColumns=True
    )
    movie_totals = combined.groupBy("mid").agg(
        F.sum("scored").alias("scored"),
        F.sum("score_sum").alias("score_sum"),
        F.max("listing").alias("listing"),
    )
    return movie_totals.select(
        "mid", statistics.average().alias("score"), "listing.genres"
    )


def _stream_movie_genres(movie_genres: DataFrame, folder: str) -> DataFrame:
    """Stream each movie's genres. Those changed since the last start are re-emitted with a higher ``edition``."""
    spark = movie_genres.sparkSession
    has_history = files.exists(spark, folder)
    history = (
        spark.read.schema(_MOVIE_GENRES_SCHEMA).parquet(folder)
        if has_history
        else create_literal_df(spark, [], _MOVIE_GENRES_SCHEMA)
    )
    next_version = history.agg(F.zeroifnull(F.max("listing.edition")) + 1).scalar()
    previous = history.groupBy("mid").agg(F.max("listing")["genres"].alias("known"))
    current = movie_genres.groupBy("mid").agg(
        F.sort_array(F.collect_set("genre")).alias("genres")
    )
    changed = current.join(previous, "mid", "full").filter(
        ~F.col("genres").eqNullSafe(F.col("known"))
    )
    versioned_genres = F.struct(next_version.alias("edition"), "genres").alias(
        "listing"
    )
    changed.select("mid", versioned_genres).write.parquet(folder, "append")
    return spark.readStream.schema(_MOVIE_GENRES_SCHEMA).parquet(folder)


def _update_candidates(
    candidates: DataFrame, updated_movies: DataFrame, max_candidates: int
) -> DataFrame:
    """Merge updated movies into the candidates. A genre with ``max_candidates`` raises its cutoff to its last entry."""
    cutoffs = candidates.select("genre", "floor").dropna()
    unchanged = candidates.select("genre", F.inline("recs")).join(
        updated_movies, "mid", "left_anti"
    )
    updates = updated_movies.dropna(subset="score").select(
        F.explode("genres").alias("genre"), "mid", "score"
    )
    combined = unchanged.unionByName(updates).join(cutoffs, "genre", "left")
    eligible = combined.filter(
        "floor IS NULL OR score > floor.score OR score = floor.score AND mid <= floor.mid"
    )
    top_candidates = collect_recs(
        top_per_group(eligible, ["genre"], [F.desc("score"), "mid"], max_candidates),
        ["genre"],
    )
    recs = F.coalesce("recs", F.array())
    cutoff = F.coalesce(F.get("recs", max_candidates - 1), "floor")
    return top_candidates.join(cutoffs, "genre", "full").select(
        "genre", recs.alias("recs"), cutoff.alias("floor")
    )
