"""Spark session utilities for all jobs: configuration, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from pathlib import Path
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemrank.sources import files

# These affect speed and disk use only; results are the same in any session.
PERFORMANCE_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A rating takes only a few bytes, so even small files and shuffles are worth parallelizing.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tile sizes are already bounded. Any lower limit makes Spark check the Arrow batch size per row, tripling the cost.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Delete shuffle files as soon as a query finishes. Otherwise they remain until JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A Parquet row group is read by one task, so with less than this per core a scan may leave cores idle.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_REPARTITION_BYTES = 2 * 2**20
_MAX_SAMPLED_FILES = 16

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("copies_in_scope")


def build_session(
    app_name: str = "itemrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the job defaults and any additional ``settings``."""
    return tune_session(
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``PERFORMANCE_SETTINGS`` to an existing session without overriding explicitly set values."""
    set_defaults(spark, PERFORMANCE_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def cores(spark: SparkSession) -> int:
    """Return the default parallelism: the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, if any, with a minimum of one partition per core."""
    return max(
        cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    )


def repartition_for_compute(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but compute-intensive data, since Spark would otherwise size tasks by bytes."""
    return rows.repartition(partitions(rows.sparkSession), *partition_cols)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of ``rows``, sampling them if there are many."""
    paths = sorted(rows.inputFiles())
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    return (
        sum(
            files.get_size_bytes(rows.sparkSession, unquote(path))
            for path in sampled_paths
        )
        * len(paths)
        // max(len(sampled_paths), 1)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a table scan that may have fewer row groups than cores. Tiny and large tables are not shuffled."""
    input_bytes = estimate_input_bytes(df)
    return (
        repartition_for_compute(df)
        if _MIN_REPARTITION_BYTES
        < input_bytes
        < _ROW_GROUP_BYTES * cores(df.sparkSession)
        else df
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder accessible to all executors. It is removed when the application ends."""
    folder = f"{_get_shared_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="itemrank-")).as_uri()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and return a DataFrame that reads them back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer an accurate size.
    The data is kept until it is released, or until the enclosing ``scratch_scope`` or the application ends.
    """
    return materialize_sequentially(rows.sparkSession, [rows])


def materialize_sequentially(
    spark: SparkSession, dfs: Sequence[DataFrame]
) -> DataFrame:
    """Materialize the union of ``dfs``, writing one at a time so their shuffle files do not accumulate."""
    folder = scratch_folder(spark, "stage")
    for df in dfs:
        df.write.parquet(f"{folder}/rows", "append")
    materialized_df = spark.read.schema(dfs[0].schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    return rows in _materialized_paths


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            files.remove_temporary_folder(df.sparkSession, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all DataFrames materialized inside a block or decorated function when it exits."""
    token = _materialized_in_scope.set([])
    try:
        yield
    finally:
        materialized_dfs = _materialized_in_scope.get()
        _materialized_in_scope.reset(token)
        release(*materialized_dfs)


def count_rows(*dfs: DataFrame) -> list[int]:
    """Return the row count of each DataFrame using a single query."""
    index_by_df = {df: index for index, df in enumerate(dfs)}
    tagged_df = reduce(
        DataFrame.union,
        (df.selectExpr(f"{index} AS frame") for df, index in index_by_df.items()),
    )
    return list(
        tagged_df.selectExpr(
            *(f"count_if(frame = {index_by_df[df]})" for df in dfs)
        ).first()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
