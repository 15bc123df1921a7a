"""Incrementally merge incoming files into stored tables. Only incoming keys are written; other rows are untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.functions.numbers import is_finite
from itemrank.operators.ranking import first_per_group
from itemrank.plans.loading import with_quarantine
from itemrank.runtime import scratch_scope
from itemrank.sources import delimited, schemas
from itemrank.sources.connectors import compute_content_fingerprint
from itemrank.sources.delimited import ValidatedLines
from itemrank.sources.tables import Table, Warehouse

# Precedence among a user's ratings of one movie: latest timestamp, then incoming over stored, then highest score.
_RATING_PRECEDENCE = ("timestamp", "delivered", "score")


def last_line_per_movie(validated: ValidatedLines) -> DataFrame:
    """Return the last valid record for each movie, ordered by file name and then line number."""
    order_by = [
        F.desc(name) for name in ("file", "line_no") if name in validated.origin
    ]
    return first_per_group(validated.valid(), ["mid"], order_by).select(
        *schemas.MOVIE.names
    )


@scratch_scope()
def merge_movie_file(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert numbered movie lines into ``movies``; a movie's last valid line becomes its only row.

    Returns ``(mid, origin)`` for the upserted movies, where ``origin`` is ``replaced`` or ``inserted``. Invalid
    lines go to ``movies_quarantine``.
    """
    catalogue = warehouse["movies"]
    existing_ids = (
        catalogue.read()
        .select("mid")
        .distinct()
        .withColumn("origin", F.lit("replaced"))
    )

    def upsert_movies(validated: ValidatedLines) -> Table:
        return catalogue.upsert(last_line_per_movie(validated), ["mid"])

    upserted_df = with_quarantine(
        lines, delimited.MOVIES, warehouse, upsert_movies
    ).last_upserted()
    return (
        upserted_df.select("mid")
        .join(existing_ids, "mid", "left")
        .fillna("inserted", ["origin"])
    )


@scratch_scope()
def add_rating_file(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Append a file's valid lines to ``ratings``, the table that all jobs read. Existing ratings are never replaced.

    A file whose content was already ingested is skipped, regardless of its name. Invalid lines go to
    ``ratings_quarantine``.
    """
    fingerprint = compute_content_fingerprint(lines.select("line"))
    return with_quarantine(
        lines,
        delimited.RATINGS,
        warehouse,
        lambda validated: add_ratings(validated.records(), warehouse, mark=fingerprint),
    )


def add_ratings(
    ratings: DataFrame,
    warehouse: Warehouse,
    *,
    mark: str | None = None,
    batch: tuple[str, int] | None = None,
) -> Table:
    """Append materialized rows to ``ratings``, and to ``ratings_by_user`` if it exists; see ``Table.append``."""
    if warehouse["ratings_by_user"].exists():
        warehouse["ratings_by_user"].append(ratings, mark=mark, batch=batch)
    return warehouse["ratings"].append(ratings, mark=mark, batch=batch)


def _get_latest_ratings(ratings: DataFrame, delivered: bool) -> DataFrame:
    valid_df = ratings.filter(is_finite("score")).withColumn(
        "delivered", F.lit(delivered)
    )
    return first_per_group(
        valid_df, ["uid", "mid"], [F.desc("timestamp"), F.desc("score")]
    )


def store_current_ratings(ratings: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite ``current_ratings`` with each user's latest finite score for each movie."""
    return warehouse["current_ratings"].replace(
        _get_latest_ratings(ratings, delivered=False)
    )


@scratch_scope()
def merge_rating_file(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert rating lines into ``current_ratings``. An older line never replaces a newer rating.

    The stored ratings are not read. Invalid lines go to ``ratings_quarantine``.
    """

    def upsert_ratings(validated: ValidatedLines) -> Table:
        incoming_df = _get_latest_ratings(validated.records(), delivered=True)
        return warehouse["current_ratings"].upsert(
            incoming_df, ["uid", "mid"], precedence=_RATING_PRECEDENCE
        )

    return with_quarantine(lines, delimited.RATINGS, warehouse, upsert_ratings)
