"""Access to the Parquet input tables used by the queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itemrank.functions.vectors import is_valid_vector
from itemrank.plans.loading import Delivery
from itemrank.runtime import (
    run_concurrently,
    scratch_folder,
    repartition_small_scan,
    tune_session,
)
from itemrank.sources import schemas
from itemrank.sources.connectors import read_table
from itemrank.sources.feeds import Feed, replay
from itemrank.sources.tables import Warehouse

TABLES = {
    "movies": schemas.MOVIE,
    "ratings": schemas.RATING,
    "movie_tags": schemas.TAG,
    "genre_labels": schemas.GENRE_LABEL,
    "movie_lines": schemas.NUMBERED_LINE,
    "rating_lines": schemas.NUMBERED_LINE,
    "tag_lines": schemas.NUMBERED_LINE,
    "rating_events": schemas.EVENT,
    "rating_messages": schemas.MESSAGE,
    "movie_vectors": schemas.MOVIE_VECTOR,
    "older_movie_vectors": schemas.MOVIE_VECTOR,
    "user_vectors": schemas.USER_VECTOR,
}


class SiteDataset:
    """Exposes a rating site's ``<folder>/<table>.parquet`` tables as batch, text file or streaming job inputs.

    ``warehouse`` holds job output. It starts empty and is located in shared scratch space.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = tune_session(spark)
        self.folder = folder
        self.warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def checked(self, name: str) -> DataFrame:
        """Read a table and validate it against its declared schema. Triggers a job to read a Parquet footer."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def usable(self, name: str) -> DataFrame:
        """Read a table of precomputed vectors, filtering out invalid vectors."""
        return self[name].filter(is_valid_vector())

    def text_files(self, name: str) -> str:
        """Export a table of raw lines as text files and return the output folder."""
        output_folder = f"{scratch_folder(self.spark, 'delivery')}/{name}"
        repartition_small_scan(self[name].select("line")).write.text(output_folder)
        return output_folder

    def delivery(self, with_tags: bool = True) -> Delivery:
        table_names = ["movie_lines", "rating_lines"] + (
            ["tag_lines"] if with_tags else []
        )
        return Delivery(
            *run_concurrently(
                self.spark, *(partial(self.text_files, name) for name in table_names)
            )
        )

    def feed(self, name: str) -> Feed:
        """Return a stream source that replays a table in several micro-batches."""
        return replay(self[name])

    def stream(self, name: str) -> DataFrame:
        return self.feed(name).records(self.spark, TABLES[name])
