from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from itemrank import queries
from itemrank.runtime import build_session
from itemrank.sources.tables import Warehouse
from tests import odd_site
from tests.comparing import as_tuples, run_duckdb

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a non-UTC session whose workers cannot import the package; jobs must not rely on UTC or that import."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("itemrank-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def text_file(tmp_path) -> Callable[..., str]:
    """Return a function that writes the given lines to a new file and returns its path."""
    paths = (tmp_path / f"file-{index}.txt" for index in itertools.count())

    def write_lines(*lines: str) -> str:
        path = next(paths)
        path.write_text("".join(f"{line}\n" for line in lines))
        return str(path)

    return write_lines


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    odd_site.write(folder, odd_site.tables())
    return str(folder)


class QueryResultCache:
    """Caches query results for a directory of tables. Each query runs once, in its own Spark session."""

    def __init__(
        self, spark: SparkSession, name: str, folder: Path, pool: ThreadPoolExecutor
    ):
        self.is_generated = name.startswith("sf")
        self.folder = str(folder)
        self._spark, self._pool = spark, pool
        self._results: dict[str, Future] = {}

    def start(self, query_name: str) -> Future:
        if query_name not in self._results:
            query_fn = queries.get_queries()[query_name]
            self._results[query_name] = self._pool.submit(
                lambda: query_fn(self._spark.newSession(), self.folder).toArrow()
            )
        return self._results[query_name]

    def result(self, query_name: str) -> pa.Table:
        return self.start(query_name).result()

    def sql(self, sql_text: str) -> pa.Table:
        return run_duckdb(sql_text, self.folder)

    def rows(self, query_name: str) -> list[tuple]:
        return as_tuples(self.result(query_name))

    def sql_rows(self, sql_text: str) -> list[tuple]:
        return as_tuples(self.sql(sql_text))


@pytest.fixture(scope="session", params=["sf0.01", "odd", "empty"])
def site(request, spark, odd_folder, tmp_path_factory) -> Iterator[QueryResultCache]:
    """Yield a query result cache for each dataset: generated, edge-case and empty.

    Small queries mostly wait on the scheduler, so the queries of all selected tests are submitted concurrently.
    """
    if request.param == "sf0.01":
        folder = Path(os.environ["TEST_DATA_DIR"]) / request.param
    elif request.param == "odd":
        folder = Path(odd_folder)
    else:
        folder = tmp_path_factory.mktemp("empty")
        odd_site.write(folder, {})
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    cache = QueryResultCache(spark, request.param, folder, pool)
    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if parameters.get("site") == request.param and "query" in parameters:
            cache.start(parameters["query"])
    yield cache
    pool.shutdown(cancel_futures=True)
