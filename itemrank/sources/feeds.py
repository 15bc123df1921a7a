"""File-based streaming sources, and replay of an archived table as a file stream."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from itemrank.runtime import cores, scratch_folder
from itemrank.sources import files
from itemrank.sources.delimited import as_lines

# Target rows per replay file. Files grow larger if a batch would otherwise need more than one file per core.
_REPLAY_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class Feed:
    """Streaming source that watches a folder for new files. ``files_per_batch`` caps the files per micro-batch."""

    path: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def records(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files as a stream of records with the given schema."""
        return self._reader(spark).schema(schema).load(self.path, self.format)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the files as a text stream of ``(file, line)``."""
        return as_lines(self._reader(spark).text(self.path))

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)


def replay(df: DataFrame, file_format: str = "parquet", num_batches: int = 3) -> Feed:
    """Return a source that streams all of ``df``, unchanged, in roughly ``num_batches`` micro-batches."""
    spark = df.sparkSession
    folder = f"{scratch_folder(spark, 'replay')}/files"
    rows_per_batch = max(1, math.ceil(df.count() / num_batches))
    files_per_batch = min(
        cores(spark), math.ceil(rows_per_batch / _REPLAY_ROWS_PER_FILE)
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).save(folder, file_format)
    num_files = files.count_glob_matches(spark, f"{folder}/part-*")
    return Feed(folder, file_format, max(1, math.ceil(num_files / num_batches)))
