"""Typed reads and writes for any Spark data source."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemrank.sources.commits import VersionedFolder
from itemrank.sources.schemas import enforce_schema
from itemrank.sources.tables import Table


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options, such as ``Connector("orc", {"path": ...})`` or a document store."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def for_table(self, table_name: str) -> Connector:
        """Return a connector for one table. An option, such as the path, must contain the ``{table}`` placeholder."""
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                f"No option of {self.format} holds {{table}}, so all tables would go to one place"
            )
        return Connector(
            self.format,
            {
                key: value.replace("{table}", table_name)
                for key, value in self.options.items()
            },
        )


# The path of a stored table, the path of Parquet files, or a connector.
Location = str | Connector


def open_table(spark: SparkSession, location: Location) -> DataFrame:
    """Read the table at ``location`` without schema validation."""
    if isinstance(location, Connector):
        options = dict(location.options)
        if "path" in options and (
            commit := (
                folder := VersionedFolder(spark, options["path"])
            ).latest_commit()
        ):
            options["path"] = folder.data_folder(commit["files"])
        return spark.read.format(location.format).options(**options).load()
    table = Table(spark, location)
    version = table.version()
    return table.read(version) if version else spark.read.parquet(location)


def read_table(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Read the table at ``location``, raising ``SchemaMismatch`` if it does not conform to ``schema``."""
    return enforce_schema(open_table(spark, location), schema)


def write_table(
    rows: DataFrame, target: Connector, mode: str = "errorifexists"
) -> None:
    """Write ``rows`` to a serving store or another format, with each task writing its own partition."""
    rows.write.format(target.format).options(**target.options).mode(mode).save()


def replace_table(rows: DataFrame, target: Connector) -> None:
    """Idempotently replace the target's contents, as read by ``open_table``, with ``rows``.

    For file-based targets, data is written to a new folder under the path and then committed, so no files are
    deleted. Other targets use overwrite mode.
    """
    if "path" not in target.options:
        return write_table(rows, target, "overwrite")
    folder = VersionedFolder(rows.sparkSession, target.options["path"])
    data_folder_name = uuid.uuid4().hex
    write_table(
        rows,
        Connector(
            target.format,
            {**target.options, "path": folder.data_folder(data_folder_name)},
        ),
    )
    folder.write_commit({"number": folder.next_number(), "files": data_folder_name})


def write_bucketed(
    rows: DataFrame, table_name: str, path: str, bucket_col: str, buckets: int
) -> None:
    """Create a bucketed catalog table for shuffle-free joins with tables of the same ``bucket_col`` and ``buckets``.

    A bucketed join reads each bucket in one task, so this suits evenly distributed keys. For skewed keys, use
    ``Table.replace`` with ``keyed_by``.
    """
    rows.repartition(buckets, bucket_col).write.bucketBy(buckets, bucket_col).sortBy(
        bucket_col
    ).saveAsTable(table_name, "parquet", path=path)


def compute_content_fingerprint(rows: DataFrame) -> str:
    """Return a digest of all rows that is independent of their order and partitioning."""
    row_hash_sum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return _digest(tuple(rows.agg(F.count("*"), row_hash_sum).first()))


def compute_input_fingerprint(
    spark: SparkSession, *locations: Location | None, settings: object = None
) -> str:
    """Return a digest that is stable while the inputs and settings are unchanged. Only metadata is read.

    Jobs commit it with their results to distinguish a restart from a new run. Connectors do not support change
    detection, so they are always treated as changed.
    """
    if any(isinstance(location, Connector) for location in locations):
        return uuid.uuid4().hex
    versions = {path: Table(spark, path).version() for path in locations if path}
    input_state = [
        version.folders if version else path for path, version in versions.items()
    ]
    if unversioned_paths := [path for path, version in versions.items() if not version]:
        file_listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(unversioned_paths)
        )
        input_state.append(
            compute_content_fingerprint(
                file_listing.select("path", "length", "modificationTime").coalesce(1)
            )
        )
    return _digest([settings, input_state])


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]
