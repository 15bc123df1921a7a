"""Versioned tables with safe overwrite, append and upsert on plain Parquet.

A table is a ``VersionedFolder`` whose commits list its data folders. Nothing is deleted unless a ``Retention``
is set; ``Table.superseded`` lists the folders that are no longer referenced.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemrank.operators.ranking import first_per_group
from itemrank.runtime import estimate_input_bytes, create_literal_df
from itemrank.sources import files
from itemrank.sources.commits import VersionedFolder

# Number of similarly sized delta folders to compact into one, which limits how many folders readers must open.
CHANGES_PER_MERGE = 8
# A lookup opens one bucket of a keyed table and reads only the row groups whose min/max range contains the key.
BUCKET_BYTES = 128 * 2**20
ROW_GROUP_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Version:
    """A table snapshot: a base folder plus the delta folders from later appends and upserts."""

    number: int
    schema: dict
    base: str | None
    keyed_by: str | None = None
    buckets: int | None = None
    marks: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    appends: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    upserts: int = 0
    last_upsert: str | None = None
    key: list[str] = field(default_factory=list)
    precedence: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    switch: str | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def folders(self) -> list[str]:
        return [name for name in (self.base, *self.appended, *self.changes) if name]


class Retention:
    """Deletes data folders written by this run once they have been unreferenced for ``seconds``.

    The grace period lets readers of older versions finish. Folders from earlier runs are never deleted.
    """

    def __init__(self, seconds: float):
        self._seconds = seconds
        self._unused_since: dict[str, dict[str, float]] = {}

    def written(self, table: Table, name: str) -> None:
        self._unused_since.setdefault(table.path, {})[name] = math.inf

    def sweep(self, table: Table, version: Version) -> None:
        unused_since = self._unused_since.get(table.path, {})
        now = time.monotonic()
        for name in unused_since.keys() - {*version.folders, version.last_upsert}:
            unused_since[name] = min(unused_since[name], now)
            if now - unused_since[name] >= self._seconds:
                files.remove_folder(table.spark, table.data_folder(name))
                del unused_since[name]


@dataclass(frozen=True)
class Table(VersionedFolder):
    """A versioned table. A ``mark`` is an idempotency token committed with the rows, so jobs can detect past writes."""

    retention: Retention | None = None

    def version(self) -> Version | None:
        commit = self.latest_commit()
        return Version(**commit) if commit else None

    def required_version(self) -> Version:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return version

    def exists(self) -> bool:
        return self.version() is not None

    def has(self, mark: str) -> bool:
        version = self.version()
        return version is not None and mark in version.marks

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (the latest by default). Later commits do not affect the result."""
        version = version or self.required_version()
        return self._with_changes(
            self._stored(version, [version.base, *version.appended]), version
        )

    def lookup(self, *ids: int) -> DataFrame:
        """Return the rows whose ``keyed_by`` value is in ``ids``, without a full table scan."""
        version = self.required_version()
        if not version.keyed_by:
            raise ValueError(f"{self.path} is not keyed")
        key_type = version.struct[version.keyed_by].dataType.simpleString()
        values = [f"try_cast('{int(value)}' AS {key_type})" for value in ids] or [
            "NULL"
        ]
        buckets = ", ".join(_bucket_id_sql(value, version.buckets) for value in values)
        pruned = self._stored(version, [version.base, *version.appended]).filter(
            f"bucket IN ({buckets})"
        )
        return self._with_changes(pruned, version).filter(
            f"`{version.keyed_by}` IN ({', '.join(values)})"
        )

    def create(self, schema: StructType | str, keyed_by: str | None = None) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self.publish(
                Version(0, struct.jsonValue(), None, keyed_by, 1 if keyed_by else None)
            )
        return self

    def replace(
        self,
        rows: DataFrame,
        *,
        keyed_by: str | None = None,
        buckets: int | None = None,
        mark: str | None = None,
    ) -> Table:
        """Overwrite the table with ``rows``. See ``stage`` for the layout options."""
        return self.publish(
            self.stage(rows, keyed_by=keyed_by, buckets=buckets, mark=mark)
        )

    def stage(
        self,
        rows: DataFrame,
        *,
        keyed_by: str | None = None,
        buckets: int | None = None,
        mark: str | None = None,
    ) -> Version:
        """Write a replacement version that is not visible to readers until it is passed to ``publish``.

        With ``keyed_by``, rows are hash-partitioned on that column into ``buckets`` folders and sorted by it. The
        default is one bucket per ``BUCKET_BYTES`` of input files. A bucket with a skewed key is written, and later
        read, by multiple tasks.
        """
        if keyed_by:
            buckets = buckets or estimate_input_bytes(rows) // BUCKET_BYTES + 1
        version = Version(
            0, rows.schema.jsonValue(), None, keyed_by, buckets, [mark] if mark else []
        )
        return replace(version, base=self._write_stored(rows, version))

    def publish(self, staged: Version, **notes: object) -> Table:
        """Commit a staged version, with ``notes`` as lightweight metadata for readers."""
        return self._commit(replace(staged, number=self.next_number(), notes=notes))

    def append(
        self,
        rows: DataFrame,
        *,
        mark: str | None = None,
        batch: tuple[str, int] | None = None,
    ) -> Table:
        """Append ``rows``, unless this ``mark`` or ``(stream, batch ID)`` has already been committed."""
        version = self._next_version()
        if version.changes:
            raise ValueError(f"{self.path} has upserts; compact it before appending")
        if (
            mark in version.marks
            or batch
            and version.last_batches.get(batch[0], -1) >= batch[1]
        ):
            return self
        new_folder = self._write_stored(rows.to(version.struct.toNullable()), version)

        def merge_folders(names: list[str]) -> str:
            return self._write_stored(
                self._stored(version, names).select(*version.struct.names), version
            )

        return self._commit(
            replace(
                version,
                appended=_compact_tiers(
                    [*version.appended, new_folder], version.appends + 1, merge_folders
                ),
                appends=version.appends + 1,
                marks=version.marks + ([mark] if mark else []),
                last_batches=version.last_batches | dict([batch] if batch else []),
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        precedence: Sequence[str] = (),
        mark: str | None = None,
    ) -> Table:
        """Upsert ``rows`` by ``key``. Keys must be non-null and unique within ``rows``.

        With ``precedence``, the row with the highest values in those columns wins (nulls lowest), regardless of
        arrival order. Only ``rows`` are written, so the cost is independent of table size.
        """
        version = self._next_version()
        if version.changes and (version.key, version.precedence) != (
            list(key),
            list(precedence),
        ):
            raise ValueError(
                f"{self.path} is upserted by {version.key} with precedence {version.precedence}"
            )
        marks = version.marks + ([mark] if mark else [])
        version = replace(
            version,
            upserts=version.upserts + 1,
            key=list(key),
            precedence=list(precedence),
            marks=marks,
        )
        sort_columns = [version.keyed_by] if version.keyed_by else []
        versioned_rows = rows.to(version.struct.toNullable()).withColumn(
            "_version", F.lit(version.number).cast("long")
        )
        new_folder = self._write(versioned_rows, sort_columns)

        def merge_folders(names: list[str]) -> str:
            return self._write(
                _deduplicate_by_precedence(self._changes(version, names), version),
                sort_columns,
            )

        changes = _compact_tiers(
            [*version.changes, new_folder], version.upserts, merge_folders
        )
        return self._commit(replace(version, changes=changes, last_upsert=new_folder))

    def last_upserted(self) -> DataFrame:
        """Read the latest upsert's input rows back from storage to avoid recomputing them."""
        version = self.required_version()
        return self._changes(version, [version.last_upsert]).drop("_version")

    def compact(self) -> Table:
        """Compact all delta folders into the base, so they no longer have to be merged on read."""
        version = self._next_version()
        if not version.changes and not version.appended:
            return self
        compacted = self.stage(self.read(version), keyed_by=version.keyed_by)
        metadata = {
            name: getattr(version, name)
            for name in ("number", "marks", "last_batches", "notes")
        }
        return self._commit(replace(compacted, **metadata))

    def compact_if_due(self) -> Table:
        """Compact once upserts exceed half the table's bytes, so the amortized cost scales with the upserted rows."""
        version = self.required_version()
        if version.upserts % CHANGES_PER_MERGE:
            return self
        sizes = {
            name: files.get_size_bytes(self.spark, self.data_folder(name))
            for name in version.folders
        }
        return (
            self.compact()
            if 2 * sum(sizes[name] for name in version.changes) > sum(sizes.values())
            else self
        )

    def superseded(self) -> list[str]:
        """List the folders not referenced by the current version. Call only while no job is writing to the table."""
        referenced = self.required_version().folders
        names = files.list_names(self.spark, f"{self.path}/data")
        return [self.data_folder(name) for name in names if name not in referenced]

    def _next_version(self) -> Version:
        """Copy the current version with the next number. Its commit fails if a concurrent writer commits first."""
        number = self.next_number()
        return replace(self.required_version(), number=number, switch=None)

    def _commit(self, version: Version) -> Table:
        self.write_commit(asdict(version))
        if self.retention:
            self.retention.sweep(self, version)
        return self

    def _stored(self, version: Version, names: Sequence[str | None]) -> DataFrame:
        schema = (
            version.struct.add("bucket", "integer")
            if version.keyed_by
            else version.struct
        )
        dfs = [
            self.spark.read.schema(schema).parquet(self.data_folder(name))
            for name in names
            if name
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_literal_df(self.spark, [], schema)
        )

    def _changes(self, version: Version, names: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(version.struct.add("_version", "long")).parquet(
            *map(self.data_folder, names)
        )

    def _write_stored(self, rows: DataFrame, version: Version) -> str:
        key, buckets = version.keyed_by, version.buckets
        if not key:
            return self._write(rows)
        rebalanced = rows.hint("rebalance", buckets, key) if buckets > 1 else rows
        bucketed = rebalanced.withColumn(
            "bucket", F.expr(_bucket_id_sql(f"`{key}`", buckets))
        )
        return self._write(bucketed, ["bucket", key], "bucket")

    def _write(
        self,
        rows: DataFrame,
        sort_columns: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> str:
        name = uuid.uuid4().hex
        writer = rows.write
        if sort_columns:
            writer = rows.sortWithinPartitions(*sort_columns).write.option(
                "parquet.block.size", ROW_GROUP_BYTES
            )
        writer.parquet(self.data_folder(name), partitionBy=partition_by)
        if self.retention:
            self.retention.written(self, name)
        return name

    def _with_changes(self, base: DataFrame, version: Version) -> DataFrame:
        columns = version.struct.names
        base = base.select(*columns)
        if not version.changes:
            return base
        changes = self._changes(version, version.changes)
        changed_keys = changes.select(*version.key)
        if version.precedence:
            changes = changes.unionByName(
                base.join(changed_keys, version.key, "left_semi"),
                allowMissingColumns=True,
            )
        if version.precedence or len(version.changes) > 1:
            changes = _deduplicate_by_precedence(changes, version)
        return (
            base.join(changed_keys, version.key, "left_anti")
            .select(*columns)
            .unionByName(changes.select(*columns))
        )


def _bucket_id_sql(value: str, buckets: int) -> str:
    """Return SQL for a value's bucket ID. It matches Spark's hash partitioning, so each bucket gets its own tasks."""
    return f"pmod(hash({value}), {buckets})"


def _compact_tiers(
    names: list[str], num_writes: int, merge_folders: Callable[[list[str]], str]
) -> list[str]:
    """Merge each tier that is full after ``num_writes`` writes into the next, and return the resulting folders."""
    while num_writes % CHANGES_PER_MERGE == 0:
        names = [*names[:-CHANGES_PER_MERGE], merge_folders(names[-CHANGES_PER_MERGE:])]
        num_writes //= CHANGES_PER_MERGE
    return names


def _deduplicate_by_precedence(df: DataFrame, version: Version) -> DataFrame:
    return first_per_group(
        df, version.key, [F.desc(name) for name in (*version.precedence, "_version")]
    )


@dataclass(frozen=True)
class Warehouse:
    """The root folder for tables, exports and streaming checkpoints."""

    spark: SparkSession
    root: str
    retention: Retention | None = None

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name), self.retention)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_names(self) -> list[str]:
        commits = {
            name: self[name].latest_commit()
            for name in files.list_names(self.spark, self.root)
        }
        return [
            name for name, commit in commits.items() if commit and "schema" in commit
        ]

    def checkpoint(self, stream: str) -> str:
        return self.path(f"checkpoints/{stream}")
