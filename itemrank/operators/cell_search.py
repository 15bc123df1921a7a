"""Approximate vector search for catalogues too large to score exhaustively.

Movies are clustered into cells with spherical k-means, and a query is scored only against the movies in the cells
with the nearest centroids (an inverted file index; Sivic and Zisserman, 2003). The number of cells to probe depends
on the data, so it is calibrated: sampled queries probe all cells, and every query then probes enough cells to
reach the target recall with 95% confidence. Returned scores are exact scores, rounded to six decimals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.functions.vectors import length
from itemrank.kernels import cells
from itemrank.kernels.arrays import as_matrix
from itemrank.kernels.dense import SearchSpec
from itemrank.operators.ranking import merge_lists
from itemrank.operators.tiles import (
    hash_block_id,
    required_block_count,
    scale_blocks_to_cores,
    map_tiles,
    replicate_across_blocks,
    with_tile,
)
from itemrank.operators.trials import recall_lower_bound, is_sampled, trial_size
from itemrank.operators.vector_search import (
    LEAST_QUERIES_PER_BLOCK,
    LIST_SCHEMA,
    VECTORS_PER_BLOCK,
)
from itemrank.runtime import materialize, run_concurrently, create_literal_df

CELLS_PER_SQRT_MOVIES = 6
# Centroids are collected and sent to every task. This 64 MB cap suffices for 7 billion 32-dimensional vectors.
MAX_CENTROID_ELEMENTS = 2**24
# Initial oversampling factor for calibration. The sample also grows by this factor while too few queries have a match.
TRIAL_GROWTH = 4
# Upper bounds on the number of queries and the total number of cell probes per tile.
QUERIES_PER_TILE = 250_000
PROBES_PER_TILE = 16_000_000


def similar_movies(
    movies: DataFrame, size: int = 10, recall: float = 0.97
) -> DataFrame:
    """Return ``(mid, recs)`` with each movie's ``size`` nearest neighbours by cosine, at the target ``recall``."""
    return find_approximate_matches(
        movies, "mid", movies, SearchSpec(size, cosine=True, skip_self=True), recall
    )


def top_movies_per_user(
    users: DataFrame, movies: DataFrame, size: int = 10, recall: float = 0.95
) -> DataFrame:
    """Return ``(uid, recs)`` with each user's top ``size`` movies by dot product, at the target ``recall``."""
    return find_approximate_matches(users, "uid", movies, SearchSpec(size), recall)


def find_similar_pairs(
    movies: DataFrame, threshold: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """Find pairs with a cosine similarity of at least ``threshold``, at the target ``recall``.

    Returns ``(mid, similar_mid, score)`` with the lower id first.
    """
    search = SearchSpec(None, cosine=True, above=threshold - 1e-9, higher_ids_only=True)
    pairs = find_approximate_matches(movies, "mid", movies, search, recall).select(
        "mid", F.inline("recs")
    )
    return pairs.toDF("mid", "similar_mid", "score")


def find_approximate_matches(
    queries: DataFrame,
    key_col: str,
    movies: DataFrame,
    search: SearchSpec,
    recall: float,
    shard_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``(key_col, recs)`` for queries of ``(key_col, features)``.

    A search without a size limit may return several partial lists per query.
    """
    queries = queries.select(F.col(key_col).alias("id"), "features")
    spark = queries.sparkSession
    index, num_queries = run_concurrently(
        spark, partial(CellIndex.build, movies, search, shard_size), queries.count
    )
    if index is None or not num_queries:
        return create_literal_df(spark, [], LIST_SCHEMA).withColumnRenamed(
            "id", key_col
        )
    probes = index.probes_needed(queries, num_queries, search, recall)
    return index.probe(queries, num_queries, search, probes).withColumnRenamed(
        "id", key_col
    )


@dataclass(frozen=True)
class CellIndex:
    """An inverted file index that assigns movies to cells and packs the cells into shards.

    ``items`` holds ``(id, features, cell, shard)``. A cell larger than a shard, such as one with many identical
    vectors, is split across several shards.
    """

    items: DataFrame
    layout: cells.CellLayout

    @classmethod
    def build(
        cls, movies: DataFrame, search: SearchSpec, shard_size: int
    ) -> CellIndex | None:
        """Build the index from ``(mid, features)`` rows, or return None if the input is empty."""
        spark, (num_movies, dimensions) = (
            movies.sparkSession,
            movies.agg(F.count("*"), F.max(F.size("features"))).first(),
        )
        if not num_movies:
            return None
        vectors = movies.select(F.col("mid").alias("id"), "features")
        weight = (
            1.0
            if search.cosine
            else F.pow(length("features"), cells.NORM_WEIGHT_EXPONENT)
        )
        num_cells = min(
            MAX_CENTROID_ELEMENTS // dimensions,
            math.ceil(CELLS_PER_SQRT_MOVIES * math.sqrt(num_movies)),
        )
        seeds = _weighted_sample(vectors, num_cells, weight).toArrow()
        vectors = _repartition_vectors(vectors, num_movies)
        centroids = _update_centroids(
            vectors, cells.to_unit_vectors(seeds["features"]), search
        )

        schema = vectors.withColumn("nearest", F.lit(0)).schema.toNullable()
        items = materialize(
            vectors.mapInArrow(partial(cells.assign, centres=centroids), schema)
        )
        cell_counts = (
            items.groupBy("nearest")
            .agg(F.count("*").alias("slots"))
            .toArrow()
            .sort_by("nearest")
        )
        cell_sizes = np.asarray(cell_counts["slots"])
        extents = cell_counts.append_column(
            "cell", [np.arange(len(cell_sizes), dtype=np.int32)]
        )
        extents = extents.append_column(
            "first_slot", [np.cumsum(cell_sizes) - cell_sizes]
        )

        shard = F.floor(
            (F.col("first_slot") + hash_block_id("id", F.col("slots"))) / shard_size
        ).alias("shard")
        indexed_items = items.join(
            F.broadcast(spark.createDataFrame(extents)), "nearest"
        )
        layout = cells.CellLayout(
            centroids[cell_counts["nearest"]], cell_sizes, shard_size
        )
        return cls(indexed_items.select("id", "features", "cell", shard), layout)

    def probe(
        self, queries: DataFrame, num_queries: int, search: SearchSpec, probes: int
    ) -> DataFrame:
        """Search ``probes`` cells for each ``(id, features)`` query and return ``(id, recs)``."""
        spark = queries.sparkSession
        num_movies = int(self.layout.sizes.sum())
        num_shards = required_block_count(num_movies, self.layout.shard_size)
        # Size the blocks for the worst case, in which every query is routed to the same shard.
        min_blocks = max(
            required_block_count(num_queries, QUERIES_PER_TILE),
            required_block_count(num_queries * probes, PROBES_PER_TILE),
        )
        num_blocks = scale_blocks_to_cores(
            spark,
            min_blocks,
            required_block_count(num_queries, LEAST_QUERIES_PER_BLOCK),
            num_shards,
        )

        schema = (
            f"{queries.schema.toNullable().toDDL()}, shard bigint, cells array<int>"
        )
        routed = _repartition_vectors(queries, num_queries).mapInArrow(
            partial(self.layout.route, probes=probes), schema
        )
        query_side = routed.withColumn("query_block", hash_block_id("id", num_blocks))
        item_side = self.items.select(
            "id", "features", "shard", F.array("cell").alias("cells")
        )
        sides = (
            with_tile(side.withColumnRenamed("shard", "item_block"), num_shards)
            for side in (
                query_side,
                replicate_across_blocks(item_side, "query_block", num_blocks),
            )
        )
        rec_lists = map_tiles(
            *sides,
            num_blocks * num_shards,
            partial(cells.probe_tile, search=search),
            LIST_SCHEMA,
        )
        return (
            merge_lists(rec_lists, "id", search.size)
            if num_shards > 1 and search.size
            else rec_lists
        )

    def probes_needed(
        self, queries: DataFrame, num_queries: int, search: SearchSpec, recall: float
    ) -> int:
        """Estimate the minimum probes per query that reach ``recall``, using exact search on a random sample."""
        min_sample_size = trial_size(recall)
        fraction = min_sample_size / num_queries
        while True:
            fraction = min(1.0, fraction * TRIAL_GROWTH)
            match_counts = self._matches_by_depth(
                queries.filter(is_sampled(fraction)),
                math.ceil(fraction * num_queries),
                search,
            ).toArrow()
            if len(match_counts) >= min_sample_size or fraction == 1:
                break
        if not len(match_counts):
            return 1
        hits_by_depth = as_matrix(match_counts["found"])
        return int(
            self.layout.depths()[
                np.argmax(
                    recall_lower_bound(hits_by_depth, hits_by_depth[:, -1]) >= recall
                )
            ]
        )

    def _matches_by_depth(
        self, sampled_queries: DataFrame, num_queries: int, search: SearchSpec
    ) -> DataFrame:
        """Count the matches ``found`` at each probe depth, for every sampled query with at least one match."""
        exact_matches = self.probe(
            sampled_queries, num_queries, search, len(self.layout.sizes)
        ).selectExpr("id", "explode(recs.mid) AS mid")
        per_cell = (
            exact_matches.join(
                self.items.select(F.col("id").alias("mid"), "cell"), "mid"
            )
            .groupBy("id", "cell")
            .count()
        )
        per_query = per_cell.groupBy("id").agg(
            F.collect_list(F.struct("cell", "count")).alias("matches")
        )
        with_features = per_query.join(sampled_queries, "id").select(
            "features", "matches.cell", "matches.count"
        )
        return with_features.mapInArrow(
            partial(cells.CellLayout.tally, self.layout), "found array<bigint>"
        )


def _weighted_sample(
    vectors: DataFrame, sample_size: int, weight: Column | float = 1.0
) -> DataFrame:
    """Deterministically sample ``sample_size`` rows with probability proportional to ``weight``."""
    uniform_hash = F.pmod(F.xxhash64("id", F.lit(sample_size)), F.lit(2**53)) + 1
    return (
        vectors.withColumn("priority", weight / uniform_hash)
        .orderBy(F.desc("priority"), "id")
        .limit(sample_size)
        .drop("priority")
    )


def _repartition_vectors(vectors: DataFrame, num_vectors: int) -> DataFrame:
    """Repartition by row count. Vectors are small but compute-heavy, so file-size splits give too few tasks."""
    max_useful_partitions = required_block_count(
        num_vectors, 25 * LEAST_QUERIES_PER_BLOCK
    )
    num_partitions = scale_blocks_to_cores(
        vectors.sparkSession,
        required_block_count(num_vectors, VECTORS_PER_BLOCK),
        max_useful_partitions,
    )
    return vectors.repartition(num_partitions, "id") if num_partitions > 1 else vectors


def _update_centroids(
    vectors: DataFrame, seeds: np.ndarray, search: SearchSpec
) -> np.ndarray:
    """Run one k-means iteration from ``seeds`` and return the unit-length centroid of each non-empty cluster."""
    sum_by_centroid = partial(cells.sums_per_centre, centres=seeds, search=search)
    partial_sums = vectors.mapInArrow(
        sum_by_centroid, "seed bigint, total array<double>"
    )
    element_sums_sql = ", ".join(f"sum(total[{dim}])" for dim in range(seeds.shape[1]))
    sums = (
        partial_sums.groupBy("seed")
        .agg(F.expr(f"array({element_sums_sql})").alias("total"))
        .toArrow()
    )
    return cells.to_unit_vectors(sums.sort_by("seed")["total"])
