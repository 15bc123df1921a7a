"""Approximate aggregations using Spark's mergeable sketches, whose size does not grow with the number of ratings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.functions.times import epoch_month_number, format_month

# Per-partition sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def find_heavy_hitters(ratings: DataFrame, share: float = 0.001) -> DataFrame:
    """Return ``(mid, estimate)`` for every movie with at least ``share`` of all ratings, and none below half that.

    A single pass builds a frequent-items sketch per partition, so no per-movie counts are shuffled. A sketch that
    tracks ``n`` items has an error below ``3 / n`` of the row count, which is kept under a quarter of ``share``.
    """
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = (
        ratings.select("mid", (F.spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(mid, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Grouping by a constant yields no row for an empty table, where a global aggregate would yield an empty sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    estimates = merged.select(
        "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    heavy_hitters = estimates.filter(F.col("count") >= F.col("rows") * (0.75 * share))
    return heavy_hitters.select(
        F.col("item").alias("mid"), F.col("count").alias("estimate")
    )


def estimate_distinct_raters(ratings: DataFrame, precision: int = 13) -> DataFrame:
    """Return ``(mid, period, raters)``: distinct users per movie and UTC month, and overall as period ``all``.

    A theta sketch keeps the ``2 ** precision`` smallest user hashes. It is exact up to that many users, with about
    1% error beyond that at the default precision. It depends only on the set of users, not on duplicates or row order.
    """
    periods = ratings.select(
        "mid",
        "uid",
        F.explode(F.array(epoch_month_number("timestamp"), F.lit(0))).alias("month"),
    )
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("uid", precision))
    raters = (
        periods.filter(F.col("month").isNotNull())
        .groupBy("mid", "month")
        .agg(estimate.alias("raters"))
    )
    period = F.when(F.col("month") == 0, "all").otherwise(format_month("month"))
    return raters.select("mid", period.alias("period"), "raters")
