"""Export search documents as bulk index request files: an action line followed by a single-line document."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.sources.commits import VersionedFolder

DEFAULT_INDEX = "movies"
DOCUMENTS_PER_FILE = 10_000

# Prefix of every request. Quotes inside JSON strings are escaped, so a document's text can never match it.
_BULK_ACTION_PREFIX = '{"index":{'


class BulkExport(VersionedFolder):
    """A versioned folder of bulk request files, fully replaced on each run."""

    def replace(self, rows: DataFrame, **options: object) -> BulkExport:
        """Export one document per row. ``options`` are passed to ``stage``."""
        self.write_commit({**self.stage(rows, **options), "number": self.next_number()})
        return self

    def stage(
        self,
        rows: DataFrame,
        *,
        index: str = DEFAULT_INDEX,
        id_column: str = "mid",
        documents_per_file: int = DOCUMENTS_PER_FILE,
    ) -> dict:
        """Write the request files and return their commit record. Documents have IDs, so indexing is idempotent."""
        metadata = F.struct(
            F.lit(index).alias("_index"), F.col(id_column).cast("string").alias("_id")
        )
        request = F.concat_ws(
            "\n",
            F.to_json(F.struct(metadata.alias("index"))),
            F.to_json(F.struct(*rows.columns)),
        )
        name = uuid.uuid4().hex
        rows.select(request).write.option("maxRecordsPerFile", documents_per_file).text(
            self.data_folder(name)
        )
        return {"files": name}

    def folder(self) -> str:
        """Return the folder containing the latest committed request files."""
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"Nothing has been exported to {self.path}")
        return self.data_folder(commit["files"])

    def read(self) -> DataFrame:
        """Read the exported requests as ``(index, doc_id, doc)``."""
        requests = self.spark.read.text(
            self.folder(), lineSep=_BULK_ACTION_PREFIX
        ).filter(F.col("value") != "")
        lines = F.split("value", "\n")
        action = F.from_json(
            F.concat(F.lit(_BULK_ACTION_PREFIX), lines[0]),
            "index struct<_index:string, _id:string>",
        )
        parsed = requests.select(action["index"].alias("target"), lines[1].alias("doc"))
        return parsed.select(
            F.col("target._index").alias("index"),
            F.col("target._id").alias("doc_id"),
            "doc",
        )
