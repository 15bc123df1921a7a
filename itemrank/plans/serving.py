"""Serve stored results through warehouse lookups by id, or export whole tables to an external store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from itemrank.runtime import run_concurrently
from itemrank.sources.connectors import Connector, replace_table
from itemrank.sources.tables import Warehouse


def fetch(warehouse: Warehouse, table: str, ids: Iterable[int]) -> DataFrame:
    """Look up rows by id in a keyed table, reading only the row groups that may contain them."""
    return warehouse[table].lookup(*sorted(set(ids)))


def export_tables(warehouse: Warehouse, output: Connector | None, *tables: str) -> None:
    """Overwrite the named tables in the ``output`` store, if one is given; see ``Connector.for_table``."""
    if output:
        writes = (
            partial(replace_table, warehouse[name].read(), output.for_table(name))
            for name in tables
        )
        run_concurrently(warehouse.spark, *writes)
