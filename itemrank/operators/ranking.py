"""Top-N rankings, either flat (one ranked row per entry) or nested (one ordered ``recs`` array per list)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemrank.functions.numbers import ranking_key


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
) -> DataFrame:
    """Return the first ``size`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``size`` rows per input partition before the shuffle (for sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a huge group shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= size)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. As in ``top_per_group``, the limit is applied before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the first ``size`` rows overall with a 1-based ``rank``. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(size)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def order_by_score() -> list[Column]:
    """Return the sort order for all recommendations: score (to six decimals) descending, then movie id ascending."""
    return [ranking_key("score").desc(), F.col("mid")]


def ranks_before(entry: Column, other: Column) -> Column:
    """Return whether ``entry`` sorts before ``other`` in a recommendation list."""
    entry_key = ranking_key(entry["score"])
    other_key = ranking_key(other["score"])
    return (entry_key > other_key) | (
        (entry_key == other_key) & (entry["mid"] < other["mid"])
    )


def collect_recs(
    ranked: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str] = ("mid", "score"),
) -> DataFrame:
    """Collect ``fields`` into one ``recs`` array per group, ordered by ``rank``. Groups must already be truncated."""
    entries = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*fields).alias("entry")))
    )
    return ranked.groupBy(*group_cols).agg(entries["entry"].alias("recs"))


def best_lists(scored: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return ``(key_col, recs)`` with each key's top ``size`` rows of ``(key_col, mid, score, ...)``."""
    fields = [name for name in scored.columns if name != key_col]
    return collect_recs(
        top_per_group(scored, [key_col], order_by_score(), size), [key_col], fields
    )


def merge_lists(partial_lists: DataFrame, key_col: str, size: int) -> DataFrame:
    """Merge partial lists into one top-``size`` list per key. A key's lists must have no movies in common."""
    entries = partial_lists.select(F.col(key_col).alias("owner"), F.inline("recs"))
    return best_lists(entries, "owner", size).withColumnRenamed("owner", key_col)


def merge_rec_arrays(recs: Column, other_recs: Column, size: int) -> Column:
    """Merge two arrays in the same row like ``merge_lists``, but without a shuffle. Either may be null."""

    def with_sort_key(entry: Column) -> Column:
        return F.struct(
            (-ranking_key(entry["score"])).alias("place"), entry.alias("entry")
        )

    merged = F.sort_array(F.transform(F.concat(recs, other_recs), with_sort_key))[
        "entry"
    ]
    return F.coalesce(F.slice(merged, 1, size), recs, other_recs)


def flatten(rec_lists: DataFrame, mid_alias: str = "mid") -> DataFrame:
    """Explode ``recs`` into one row per entry with a 1-based ``rank``, renaming its ``mid`` to ``mid_alias``."""
    key_cols = [name for name in rec_lists.columns if name != "recs"]
    fields = rec_lists.schema["recs"].dataType.elementType.names
    entries = rec_lists.select(
        *key_cols, F.posexplode("recs").alias("position", "entry")
    )
    value_cols = [
        F.col("entry")[name].alias(mid_alias if name == "mid" else name)
        for name in fields
    ]
    return entries.select(*key_cols, *value_cols, (F.col("position") + 1).alias("rank"))
