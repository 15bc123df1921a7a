"""Partition a search into bounded-size tiles (one query block and one item block each) and assign them to tasks."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from itemrank.kernels.arrays import group_by_key
from itemrank.runtime import cores, repartition_for_compute

# Maximum tasks per core. Beyond this, each task processes several tiles sequentially.
TASKS_PER_CORE = 16
# Rows replicated more times than this are first repartitioned across all cores.
COPIES_PER_TASK = 16

Kernel = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]


def hash_block_id(key: Column | str, num_blocks: Column | int) -> Column:
    """Hash ``key`` to a block id below ``num_blocks``. The id is deterministic, so it is safe across task retries."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def required_block_count(size: int, max_block_size: int) -> int:
    return max(1, math.ceil(size / max_block_size))


def scale_blocks_to_cores(
    spark: SparkSession, min_blocks: int, max_useful_blocks: int, other_blocks: int = 1
) -> int:
    """Scale ``min_blocks`` up, to at most ``max_useful_blocks``, so that the tiles use all cores."""
    waves = required_block_count(min_blocks * other_blocks, cores(spark))
    return max(min_blocks, min(max_useful_blocks, waves * cores(spark) // other_blocks))


def task_count(spark: SparkSession, num_tiles: int) -> int:
    return min(num_tiles, TASKS_PER_CORE * cores(spark))


def packed(df: DataFrame, key: str) -> DataFrame:
    """Pack each Arrow batch into one row per ``key``. Other columns become arrays, which are cheap to copy and sort."""
    schema = StructType().add(key, df.schema[key].dataType)
    for field in df.drop(key).schema:
        schema.add(field.name, ArrayType(field.dataType))
    return df.mapInArrow(
        lambda batches: (group_by_key(batch, key) for batch in batches), schema
    )


def replicate_across_blocks(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    """Replicate each row once per block on the other side, storing the block id in ``column``."""
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    return (
        repartition_for_compute(df) if num_blocks > COPIES_PER_TASK else df
    ).withColumn(column, block_ids)


def with_tile(df: DataFrame, item_blocks: int) -> DataFrame:
    """Replace the ``query_block`` and ``item_block`` columns with a ``tile`` id."""
    tile = F.expr(f"query_block * {item_blocks} + item_block")
    return df.withColumn("tile", tile).drop("query_block", "item_block")


def map_tiles(
    queries: DataFrame, items: DataFrame, num_tiles: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel`` on each ``tile`` that has both queries and items, and stream its output.

    Tiles are assigned to tasks by id. Hash partitioning would give some tasks two tiles and others none, and
    adaptive query execution would coalesce partitions that are small but compute-heavy.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = [
            (batch.filter(pc.invert(batch["is_item"])), batch.filter(batch["is_item"]))
            for batch in batches
        ]
        tables = [pa.Table.from_batches(side) for side in zip(*split_batches)]
        if all(map(len, tables)):
            yield from filter(len, kernel(*tables))
        # Workers are reused, and an idle worker would otherwise hold on to its last tile's memory.
        del split_batches, tables
        pa.default_memory_pool().release_unused()

    num_tasks = task_count(queries.sparkSession, num_tiles)
    query_df = queries.withColumn("is_item", F.lit(False))
    item_df = items.withColumn("is_item", F.lit(True))
    combined_df = query_df.unionByName(item_df, allowMissingColumns=True).withColumn(
        "task", F.expr(f"int(tile % {num_tasks})")
    )
    return (
        combined_df.repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(process_tile, schema)
    )
