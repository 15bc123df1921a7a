"""Exact top-k search over dense vectors by dot product or cosine similarity.

Query-item pairs are never materialized as rows. Both sides are hashed into blocks; a task multiplies one query block
by one item block and returns only each query's top matches. Nothing is broadcast or collected, so neither side has
to fit in memory.

Dot product search prunes items whose norm is too small to reach a query's top k, which is most of them. Cosine
similarity has no such bound, so an exact search scores every item. ``cell_search`` is a cheaper, approximate option.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.functions.numbers import RANKING_SCALE, ranking_key
from itemrank.functions.vectors import length
from itemrank.kernels.dense import SearchSpec, search_tile
from itemrank.kernels.selection import ANY_SCORE, POSITIVE
from itemrank.operators.ranking import merge_rec_arrays
from itemrank.operators.stored_blocks import Grid
from itemrank.operators.tiles import (
    hash_block_id,
    required_block_count,
    scale_blocks_to_cores,
    map_tiles,
    replicate_across_blocks,
)
from itemrank.operators.trials import is_sampled
from itemrank.runtime import count_rows, materialize, scratch_scope

VECTORS_PER_BLOCK = 65_536
LEAST_QUERIES_PER_BLOCK = 500
# Each norm band holds about this many times as many items as all higher-norm bands combined.
BAND_GROWTH = 8
# Each band reshuffles the queries and their results, so it must prune this fraction of pairs in a sample of this size.
LEAST_SPARED_SHARE = 1 / 3
TRIAL_QUERIES = 400
LIST_SCHEMA = "id bigint, recs array<struct<mid:bigint, score:double>>"


def similar_movies(
    movies: DataFrame,
    size: int = 20,
    *,
    among: DataFrame | None = None,
    positive_only: bool = False,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``(mid, recs)`` with the top other movies by cosine similarity for each ``(mid, features)`` row.

    Candidates come from ``among``, which defaults to ``movies``. Similarity with a zero vector is 0. Movies with
    no matches are omitted.
    """
    search = SearchSpec(
        size,
        cosine=True,
        skip_self=True,
        above=POSITIVE if positive_only else ANY_SCORE,
    )
    items = movies if among is None else among
    recs_df = find_best_matches(
        movies.withColumnRenamed("mid", "id"), items, search, block_size=block_size
    )
    return recs_df.withColumnRenamed("id", "mid")


def top_movies_per_user(
    users: DataFrame,
    movies: DataFrame,
    size: int = 10,
    *,
    seen: DataFrame | None = None,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``(uid, recs)`` with the top movies by dot product for each ``(uid, features)`` row.

    User-movie pairs in ``seen`` are excluded. Users with no matches are omitted.
    """
    excluded = None if seen is None else seen.withColumnRenamed("uid", "id")
    recs_df = find_best_matches(
        users.withColumnRenamed("uid", "id"),
        movies,
        SearchSpec(size),
        excluded,
        block_size,
    )
    return recs_df.withColumnRenamed("id", "uid")


def find_best_matches(
    queries: DataFrame,
    items: DataFrame,
    search: SearchSpec,
    excluded: DataFrame | None = None,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``items`` per ``(id, features)`` query as ``(id, recs)``, minus ``excluded`` (id, mid) pairs."""
    query_count, item_count = count_rows(queries, items)
    run_search = partial(_search_tiles, search=search, block_size=block_size)
    queries = queries.select("id", "features")
    thresholds = []
    if not search.cosine and item_count > 2 * block_size:
        thresholds = _choose_norm_thresholds(
            queries, query_count, items, item_count, search, block_size
        )
    if excluded is not None:
        query_exclusions = excluded.join(queries.select("id"), "id", "left_semi")
        queries = queries.join(
            query_exclusions.groupBy("id").agg(F.collect_set("mid").alias("excluded")),
            "id",
            "left",
        )
    if not thresholds:
        return run_search(queries, query_count, items, item_count)

    # A dot product is bounded by the product of the two norms, so most results are final after a high-norm band.
    # Only the remaining queries are searched against the next band.
    results = []
    query_columns = queries.columns
    kth_score_key = ranking_key(F.get("recs", search.size - 1)["score"])
    queries = queries if excluded is None else materialize(queries)
    for band, min_norm in _split_into_norm_bands(items, thresholds):
        if results:
            min_score = (
                kth_score_key - 2 - F.abs(kth_score_key) * 1e-12
            ) / RANKING_SCALE
            band_recs = run_search(
                queries.select(*query_columns, min_score.alias("floor")),
                query_count,
                band,
                band.count(),
            )
            joined_df = queries.join(band_recs.toDF("id", "entering"), "id", "left")
            recs_df = joined_df.withColumn(
                "recs", merge_rec_arrays(F.col("recs"), F.col("entering"), search.size)
            )
        else:
            recs_df = queries.join(
                run_search(queries, query_count, band, band.count()), "id", "left"
            )
        if min_norm == 0:
            results.append(
                materialize(recs_df.select("id", "recs")).filter("recs IS NOT NULL")
            )
            break
        is_final = F.coalesce(
            kth_score_key > ranking_key(length("features") * min_norm) + 1, F.lit(False)
        )
        pending_columns = [
            F.when(~F.col("is_final"), F.col(name)).alias(name)
            for name in query_columns
            if name != "id"
        ]
        state_df = materialize(
            recs_df.withColumn("is_final", is_final).select(
                "id", "recs", "is_final", *pending_columns
            )
        )
        results.append(
            state_df.filter("is_final AND recs IS NOT NULL").select("id", "recs")
        )
        queries = state_df.filter("NOT is_final")
        if not (query_count := queries.count()):
            break
    return reduce(DataFrame.union, results)


@scratch_scope()
def _choose_norm_thresholds(
    queries: DataFrame,
    query_count: int,
    items: DataFrame,
    item_count: int,
    search: SearchSpec,
    block_size: int,
) -> list[float]:
    """Return the norms at which enough queries finish to justify a new band. These only affect performance."""
    num_splits = math.ceil(math.log(item_count / block_size, BAND_GROWTH))
    quantiles = [
        max(0.0, 1 - block_size * BAND_GROWTH**i / item_count)
        for i in range(num_splits)
    ]
    norms = items.select(length("features").alias("length"))
    thresholds = norms.approxQuantile("length", quantiles, block_size / item_count / 10)

    sample_size = min(query_count, TRIAL_QUERIES)
    sample_df = queries.filter(is_sampled(sample_size / max(query_count, 1)))
    recs_df = sample_df.join(
        _search_tiles(sample_df, sample_size, items, item_count, search, block_size),
        "id",
        "left",
    )
    required_norm = F.try_divide(
        F.get("recs", search.size - 1)["score"], length("features")
    )
    sampled_count, *finished_counts = recs_df.agg(
        F.count("*"),
        *(F.count_if(required_norm > threshold) for threshold in thresholds),
    ).first()
    selected, prev_finished_count = [], 0
    for threshold, quantile, finished_count in zip(
        thresholds, quantiles, finished_counts
    ):
        if (
            finished_count - prev_finished_count
        ) * quantile > LEAST_SPARED_SHARE * sampled_count:
            selected = [*selected, threshold]
            prev_finished_count = finished_count
    return selected


def _split_into_norm_bands(
    items: DataFrame, thresholds: list[float]
) -> Iterator[tuple[DataFrame, float]]:
    """Yield item bands in descending norm order, each with its inclusive lower bound."""
    remaining_df = materialize(
        items.select("mid", "features", length("features").alias("length"))
    )
    for min_norm in sorted({0.0, *thresholds}, reverse=True):
        yield remaining_df.filter(F.col("length") >= min_norm), min_norm
        remaining_df = remaining_df.filter(F.col("length") < min_norm)


def _search_tiles(
    queries: DataFrame,
    query_count: int,
    items: DataFrame,
    item_count: int,
    search: SearchSpec,
    block_size: int,
) -> DataFrame:
    spark = queries.sparkSession
    kernel = partial(search_tile, search=search)
    min_blocks = required_block_count(query_count, block_size)
    max_useful_blocks = required_block_count(query_count, LEAST_QUERIES_PER_BLOCK)
    item_df = items.select(F.col("mid").alias("id"), "features")
    if item_count <= block_size:
        num_tiles = scale_blocks_to_cores(spark, min_blocks, max_useful_blocks)
        query_df = queries.withColumn("tile", hash_block_id("id", num_tiles))
        return map_tiles(
            query_df,
            replicate_across_blocks(item_df, "tile", num_tiles),
            num_tiles,
            kernel,
            LIST_SCHEMA,
        )

    grid = Grid.filling(
        spark,
        min_blocks,
        max_useful_blocks,
        required_block_count(item_count, block_size),
    )
    query_df = queries.withColumn("block", hash_block_id("id", grid.query_blocks))
    item_df = item_df.withColumn("block", hash_block_id("id", grid.item_blocks))
    return grid.best_lists(query_df, item_df, kernel, LIST_SCHEMA, search.size)
