"""Shared helpers for starting streaming queries.

Every job accepts a trigger interval, ``every``. Without it, the job processes the available data and stops, which
suits scheduled runs; with an interval such as ``"10 seconds"`` it keeps running. In both modes it resumes from its
checkpoint in the warehouse.

No job sets a watermark: ratings can arrive weeks late and must never be dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from itemrank.operators.ranking import first_per_group
from itemrank.operators.tiles import required_block_count
from itemrank.runtime import cores, partitions, set_defaults, create_literal_df
from itemrank.sources import files
from itemrank.sources.tables import Table

# State grows with every user and event seen, so keep it on disk in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Target size of a state partition. It is limited because a task sorts all of a batch's input for its partition.
ENTRIES_PER_STATE_PARTITION = 5_000_000
_DEFAULT_SHUFFLE_PARTITIONS = 200
# The state stores on one core share a write buffer budget in MB, subject to a minimum per store.
_WRITE_BUFFER = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
_BUFFER_MB_PER_CORE, _LEAST_BUFFER_MB = 64, 8

_query_start_lock = Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
    state_entries: int = 0,
) -> StreamingQuery:
    """Start a query. Defaults applied here stay set on the session so that concurrent starts cannot interfere.

    The state partition count is scaled to the expected ``state_entries`` and is then fixed by the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    set_defaults(spark, STATE_SETTINGS)
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Each state partition costs a store and a commit per batch. Batch shuffles still start from Spark's default.
        initial_partitions = max(cores(spark), _DEFAULT_SHUFFLE_PARTITIONS)
        set_defaults(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                    initial_partitions
                )
            },
        )
        set_defaults(spark, {"spark.sql.shuffle.partitions": str(cores(spark))})
    with _query_start_lock, _scale_state_partitions(spark, state_entries):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _scale_state_partitions(spark: SparkSession, entries: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count if needed. A query copies the session config when it starts."""
    required_partitions, overrides = (
        required_block_count(entries, ENTRIES_PER_STATE_PARTITION),
        {},
    )
    if required_partitions > partitions(spark):
        partitions_per_core = required_block_count(required_partitions, cores(spark))
        buffer_mb = spark.conf.get(_WRITE_BUFFER, None) or max(
            _LEAST_BUFFER_MB, _BUFFER_MB_PER_CORE // partitions_per_core
        )
        overrides = {
            "spark.sql.shuffle.partitions": partitions_per_core * cores(spark),
            _WRITE_BUFFER: buffer_mb,
        }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_foreach_batch(
    changes: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
    state_entries: int = 0,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's updated rows and id. The last batch may be replayed on restart."""
    spark = changes.sparkSession
    # A stateful query runs in a session with adaptive query execution disabled, so skewed joins are not handled.
    # A union uses the session of its left side, so this rebinds the batch to the job's own session.
    empty_df = create_literal_df(spark, [], changes.schema)
    writer = changes.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(empty_df.union(batch_df), batch_id)
    )
    return start(spark, writer.outputMode("update"), checkpoint, every, state_entries)


def make_upsert_handler(
    table: Table, key: Sequence[str], precedence: Sequence[str] = ()
) -> Callable[[DataFrame, int], object]:
    """Return a handler that upserts each batch and compacts when due. ``precedence`` resolves duplicate keys."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = (
            first_per_group(batch_df, key, [F.desc(name) for name in precedence])
            if precedence
            else batch_df
        )
        table.upsert(updates_df, key, precedence=precedence).compact_if_due()

    return upsert_batch


def stream_initial_snapshot(rows: DataFrame | None, table: Table) -> DataFrame:
    """Snapshot ``rows`` into ``table`` once, and return a stream that emits the whole snapshot in its first batch."""
    version = table.version() or table.replace(rows).required_version()
    return table.spark.readStream.schema(version.struct).parquet(
        table.data_folder(version.base)
    )


def get_or_init_stream_settings(
    spark: SparkSession, checkpoint: str, **choices: object
) -> dict:
    """Return the ``choices`` persisted on the stream's first run. Its state depends on them, so they cannot change."""
    settings_path = f"{checkpoint}.json"
    if not files.exists(spark, settings_path):
        files.create_small_file(spark, settings_path, json.dumps(choices))
    return json.loads(files.read_small_file(spark, settings_path))


def await_available_data(query: StreamingQuery) -> None:
    """Block until a running query has committed all data that arrived before this call."""
    # The first wait may return after a source poll that began before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def await_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
