"""Load the delivered movie, rating and tag files into the warehouse.

Tables written: ``movies``, ``ratings`` and ``tags`` keyed by movie, ``ratings_by_user`` and ``tags_by_user`` keyed by
user, ``quarantine`` with the invalid lines, ``load_report``, and the bulk files of ``search_export``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from itemrank.operators.tags import with_tags
from itemrank.runtime import (
    run_concurrently,
    scratch_scope,
    create_literal_df,
    repartition_small_scan,
)
from itemrank.sources import delimited
from itemrank.sources.commits import commit_atomically, is_same_transaction
from itemrank.sources.connectors import compute_input_fingerprint
from itemrank.sources.delimited import ValidatedLines, LineFormat
from itemrank.sources.search import DEFAULT_INDEX, BulkExport
from itemrank.sources.tables import Table, Warehouse

REPORT_SCHEMA = "source string, lines bigint, bad_lines bigint, accepted boolean, stored_rows bigint"
# Incremental files are merged into these tables. They are built lazily from a full load, so the next load drops them.
DERIVED_TABLES = ("current_ratings", "search_documents", "monthly_totals")

Result = TypeVar("Result")


@dataclass(frozen=True)
class Delivery:
    """Input text file paths, each a file or a directory. The search export is skipped if there is no tags path."""

    movies: str
    ratings: str
    tags: str | None = None

    def paths(self) -> dict[LineFormat, str]:
        paths = {
            delimited.MOVIES: self.movies,
            delimited.RATINGS: self.ratings,
            delimited.TAGS: self.tags,
        }
        return {layout: path for layout, path in paths.items() if path}


class DeliveryRefused(ValueError):
    """Raised when a strict load finds invalid lines. See ``report`` for counts and ``refused_lines`` for the lines."""

    def __init__(self, bad_lines: Mapping[str, int], report: DataFrame):
        super().__init__(
            "Invalid lines: "
            + ", ".join(f"{count} in {source}" for source, count in bad_lines.items())
        )
        self.report = report


@scratch_scope()
def load(
    delivery: Delivery,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    buckets: int | None = None,
    index: str = DEFAULT_INDEX,
) -> DataFrame:
    """Overwrite the stored tables with the delivery's valid lines, and return a report with one row per file.

    With ``strict``, any invalid line raises ``DeliveryRefused`` and leaves all outputs unchanged. Tables,
    export, quarantine and report are staged and then committed atomically, so an interrupted run changes nothing
    either. The load is skipped if the same files were already loaded and no output has changed since.
    """
    spark = warehouse.spark
    report = warehouse["load_report"]
    table_specs = _keyed_copies(delivery)
    fingerprint = compute_input_fingerprint(
        spark, *astuple(delivery), settings=(strict, buckets, index)
    )
    exports = [search_export(warehouse)] if delivery.tags else []
    outputs = [
        report,
        *exports,
        *(warehouse[name] for name in ("quarantine", *table_specs)),
    ]
    if report.has(fingerprint) and is_same_transaction(*outputs):
        return report.read()

    checks = (
        partial(_check_file, spark, path, layout)
        for layout, path in delivery.paths().items()
    )
    files, file_stats = zip(*run_concurrently(spark, *checks))
    bad_lines = {source: bad_count for source, _, bad_count in file_stats if bad_count}
    if strict and bad_lines:
        quarantine(warehouse["refused_lines"], *files)
        raise DeliveryRefused(
            bad_lines,
            create_literal_df(
                spark, [(*row, False, 0) for row in file_stats], REPORT_SCHEMA
            ),
        )

    def stage_table(name: str, df: DataFrame, key: str | None = None) -> dict:
        return asdict(
            warehouse[name].stage(
                df, keyed_by=key, buckets=key and buckets, mark=fingerprint
            )
        )

    records = {file.layout.source: file.records() for file in files}
    report_rows = [
        (source, total, bad_count, True, total - bad_count)
        for source, total, bad_count in file_stats
    ]
    writes = {
        warehouse[name]: partial(stage_table, name, records[source], key)
        for name, (source, key) in table_specs.items()
    }
    writes[warehouse["quarantine"]] = partial(
        stage_table, "quarantine", _union_rejects(files)
    )
    writes[report] = partial(
        stage_table,
        "load_report",
        create_literal_df(spark, report_rows, REPORT_SCHEMA).coalesce(1),
    )
    for export in exports:
        writes[export] = partial(
            export.stage, with_tags(records["movies"], records["tags"]), index=index
        )
    staged = dict(zip(writes, run_concurrently(spark, *writes.values())))
    commit_atomically(
        staged
        | {warehouse[name]: None for name in DERIVED_TABLES if warehouse[name].exists()}
    )
    return report.read()


def search_export(warehouse: Warehouse) -> BulkExport:
    return BulkExport(warehouse.spark, warehouse.path("search_export"))


def quarantine(table: Table, *files: ValidatedLines) -> Table:
    """Overwrite ``table`` with the invalid lines from the given files."""
    return table.replace(_union_rejects(files))


def with_quarantine(
    lines: DataFrame,
    layout: LineFormat,
    warehouse: Warehouse,
    process: Callable[[ValidatedLines], Result],
) -> Result:
    """Parse a file's lines and call ``process``, concurrently overwriting ``<source>_quarantine`` with invalid ones."""
    validated = delimited.validate_lines(
        repartition_small_scan(lines), layout
    ).parsed_once()
    write_quarantine = partial(
        quarantine, warehouse[f"{layout.source}_quarantine"], validated
    )
    return run_concurrently(
        warehouse.spark, partial(process, validated), write_quarantine
    )[0]


def store_keyed(
    tables: Mapping[str, DataFrame],
    key: str,
    warehouse: Warehouse,
    buckets: int | None = None,
) -> list[DataFrame]:
    """Overwrite the named tables, keyed by the ``key`` column, and return the stored data."""
    writes = [
        partial(warehouse[name].replace, df, keyed_by=key, buckets=buckets)
        for name, df in tables.items()
    ]
    return [table.read() for table in run_concurrently(warehouse.spark, *writes)]


def _keyed_copies(delivery: Delivery) -> dict[str, tuple[str, str]]:
    """Map table names to ``(source, key)``. Every source is keyed by movie, and also by user if it has a ``uid``."""
    return {
        layout.source + suffix: (layout.source, key)
        for layout in delivery.paths()
        for key, suffix in (("mid", ""), ("uid", "_by_user"))
        if key in layout.schema.names
    }


def _union_rejects(files: Sequence[ValidatedLines]) -> DataFrame:
    return reduce(DataFrame.unionByName, (file.rejects() for file in files))


def _check_file(
    spark: SparkSession, path: str, layout: LineFormat
) -> tuple[ValidatedLines, tuple[str, int, int]]:
    """Validate a file and return its parsed lines with ``(source, line count, invalid line count)``."""
    validated = delimited.validate_lines(
        delimited.read_lines(spark, path), layout
    ).parsed_once()
    return validated, (
        layout.source,
        *validated.rows.selectExpr("count(*)", "count(reason)").first(),
    )
