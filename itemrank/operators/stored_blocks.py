"""Top-k search over every pair of query and item blocks, without replicating either side for each pair.

Shuffling blocks to their tiles needs disk space quadratic in the input size, as do the tiles' partial results.
Instead, each block is stored once as a single row, and a cross join reads it for each pair. A task holds one query
block, streams through a group of item blocks (a *lane*), and returns only the final top-k lists.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.kernels.arrays import serialize_table, deserialize_table
from itemrank.kernels.selection import merge_recs
from itemrank.operators.ranking import merge_lists
from itemrank.operators.tiles import required_block_count, scale_blocks_to_cores
from itemrank.runtime import cores, materialize_sequentially, release, run_concurrently

BLOCKS_PER_LANE = 64

# Each row is an entire block, so limit scan partitions and batches to one row.
_ONE_ROW_AT_A_TIME = {
    "spark.sql.files.maxPartitionBytes": "2g",
    "spark.sql.files.openCostInBytes": "2g",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


@dataclass(frozen=True)
class Grid:
    """The number of query blocks and item blocks, and the number of lanes the item blocks are grouped into."""

    query_blocks: int
    item_blocks: int
    lanes: int

    @classmethod
    def filling(
        cls, spark: SparkSession, needed: int, worthwhile: int, item_blocks: int
    ) -> "Grid":
        """Create a grid sized to use all cores; see ``scale_blocks_to_cores`` for the query block count."""
        lanes = max(
            required_block_count(item_blocks, BLOCKS_PER_LANE),
            min(item_blocks, cores(spark) // max(needed, worthwhile)),
        )
        return cls(
            scale_blocks_to_cores(spark, needed, worthwhile, lanes), item_blocks, lanes
        )

    def best_lists(
        self,
        queries: DataFrame,
        items: DataFrame,
        kernel: Callable,
        schema: str,
        size: int,
        *,
        prepared: Callable[[pa.Table], pa.Table] = lambda block: block,
        lots: Callable[
            [pa.Table, Iterator[pa.Table]], Iterator[pa.Table]
        ] = lambda _, blocks: blocks,
    ) -> DataFrame:
        """Run ``kernel`` on each pair of query and item ``block``, and return the top ``size`` as ``(id, recs)``.

        The kernel receives both blocks and the lane's running results as ``earlier``, so it can prune candidates.
        A DataFrame passed as both sides is stored once. ``prepared`` preprocesses each block before it is stored,
        and ``lots`` can rebatch a lane's item blocks for a given query block.
        """

        def search_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_recs = []
            block_pairs = chain.from_iterable(
                zip(batch["queries"], batch["items"]) for batch in batches
            )
            for query_blob, lane in groupby(block_pairs, itemgetter(0)):
                query_block = deserialize_table(query_blob)
                for item_block in lots(
                    query_block, (deserialize_table(item_blob) for _, item_blob in lane)
                ):
                    new_recs = list(
                        filter(len, kernel(query_block, item_block, earlier=top_recs))
                    )
                    top_recs = (
                        list(merge_recs(top_recs + new_recs, size))
                        if top_recs
                        else new_recs
                    )
                    pa.default_memory_pool().release_unused()
            yield from top_recs

        spark = queries.sparkSession
        reader_session = create_block_reader_session(queries.sparkSession)
        block_counts = {queries: self.query_blocks, items: self.item_blocks}
        stored = run_concurrently(
            spark,
            *(
                partial(_store, *side, reader_session, prepared)
                for side in block_counts.items()
            ),
        )
        stored_queries = stored[0]
        stored_items = stored[-1]
        # A cross join buffers its right partition and streams the left one.
        lanes = (
            stored_items.toDF("items").coalesce(self.lanes).hint("shuffle_replicate_nl")
        )
        recs_df = materialize_sequentially(
            spark,
            [
                lanes.crossJoin(stored_queries.toDF("queries")).mapInArrow(
                    search_lane, schema
                )
            ],
        )
        release(stored_queries, stored_items)
        return merge_lists(recs_df, "id", size) if self.lanes > 1 else recs_df


def create_block_reader_session(spark: SparkSession) -> SparkSession:
    """Copy ``spark``'s config into a new session that reads one row at a time, leaving concurrent jobs unaffected."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _ONE_ROW_AT_A_TIME
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _store(
    rows: DataFrame,
    blocks: int,
    reader: SparkSession,
    prepared: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Serialize each ``block`` to one binary value in its own file, materialized for the ``reader`` session."""

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {"rows": [serialize_table(prepared(block.drop_columns("block")))]}
        )

    partitioned_df = rows.withColumn(
        "block", F.col("block").cast("int")
    ).repartitionById(blocks, "block")
    return materialize_sequentially(
        reader,
        [partitioned_df.groupBy("block").applyInArrow(serialize_block, "rows binary")],
    )
