"""Remove lines shared by many documents, using an incremental index of line counts.

The index consists of a few identically bucketed, sorted runs of ``(line hash, document count)``. Each new batch is
sort-merge anti-joined with every run to skip lines already known to be common, and the rest is written as a level-0
run. A full level is compacted into a single run in the next level. Adding a batch shuffles only that batch, never
the existing runs.

Texts are split on line feeds. Lines are compared after stripping leading and trailing ASCII whitespace and
lowercasing A-Z. Lines that are empty after normalization are never counted or removed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.llm.frames import document_key, alias_columns, per_text
from itemrank.runtime import materialize, partitions, scratch_folder
from itemrank.sources import files

_RUN_SCHEMA = "line binary, documents long"
_LINES = pa.list_(pa.struct([("line", pa.binary()), ("places", pa.list_(pa.int32()))]))


class LineIndex:
    """An index of line counts stored under ``folder``. A line is common once it occurs in ``min_documents`` documents.

    Each batch is committed by writing one small file, so an interruption loses no data. An existing index keeps
    its original threshold and bucket count. Runs replaced by compaction are no longer read, but are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        runs_per_level: int = 2,
    ):
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "A common line needs a document, and a level needs room for two runs."
            )
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        commits = [
            name
            for name in files.list_names(spark, f"{folder}/commits")
            if name.isdigit()
        ]
        if commits:
            self._state = json.loads(
                files.read_small_file(spark, f"{folder}/commits/{commits[-1]}")
            )
        else:
            self._state = {
                "min_documents": min_documents,
                "buckets": partitions(spark),
                "batches": [],
                "levels": [],
            }

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs in each level, newest level first."""
        return [list(level) for level in self._state["levels"]]

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Add a batch's ``hash_document_lines`` output to the counts. No-op if ``batch_id`` is already committed."""
        if batch_id in self._state["batches"]:
            return
        counts = (
            lines.groupBy("line")
            .agg(F.count("*").alias("documents"))
            .repartition(self._state["buckets"], "line")
        )
        for run in sum(self.levels, []):
            counts = counts.join(
                self._only_common(self._read(run)).hint("merge"), "line", "left_anti"
            )
        levels = self._compacted(self.levels, self._write(counts))
        state = self._state | {
            "batches": [*self._state["batches"], batch_id],
            "levels": levels,
        }
        files.create_small_file(
            self._spark,
            f"{self._folder}/commits/{len(state['batches']):012d}",
            json.dumps(state),
        )
        self._state = state

    def common_lines(self) -> DataFrame:
        """Return the hashes of lines whose total count over all committed batches meets the threshold."""
        if not self.levels:
            return self._spark.range(0).select(F.lit(None).cast("binary").alias("line"))
        return self._only_common(self._merged(sum(self.levels, [])))

    def _compacted(self, levels: list[list[str]], run: str) -> list[list[str]]:
        """Return the levels after adding ``run`` to the first level and compacting any that become full."""
        lowest_level, *higher_levels = levels or [[]]
        if len(lowest_level) + 1 < self._runs_per_level:
            return [[*lowest_level, run], *higher_levels]
        return [
            [],
            *self._compacted(
                higher_levels, self._write(self._merged([*lowest_level, run]))
            ),
        ]

    def _only_common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self._state["min_documents"]).select(
            "line"
        )

    def _merged(self, runs: list[str]) -> DataFrame:
        """Sum the counts across runs, smallest run first. Unlike a union, a sort-merge join preserves bucketing."""

        def merge_counts(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.join(
                older.withColumnRenamed("documents", "earlier").hint("merge"),
                "line",
                "full",
            )
            return joined.select(
                "line",
                (F.zeroifnull("documents") + F.zeroifnull("earlier")).alias(
                    "documents"
                ),
            )

        return reduce(merge_counts, map(self._read, runs))

    def _write(self, counts: DataFrame) -> str:
        """Write ``counts`` as a bucketed run and return its name.

        Spark supports bucketing only for catalog tables, so the run is briefly registered as an external table.
        Dropping the table leaves its files in place.
        """
        run = f"line_run_{uuid.uuid4().hex}"
        writer = counts.write.bucketBy(self._state["buckets"], "line").sortBy("line")
        writer.saveAsTable(run, format="parquet", path=self._location(run))
        self._spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        location = self._location(run).replace("'", r"\'")
        bucket_spec = f"CLUSTERED BY (line) SORTED BY (line) INTO {self._state['buckets']} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        counts = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return counts

    def _location(self, run: str) -> str:
        return f"{self._folder}/runs/{run}"


def hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_hash, line, places)``: the 128-bit hash and positions of each distinct line per row."""
    hashed = docs.select(
        *alias_columns(document_key()), per_text(_hash_lines, _LINES).alias("lines")
    )
    return hashed.select(*document_key(), F.inline("lines"))


def dedup_batch(index: LineIndex, batch_id: str, docs: DataFrame) -> DataFrame:
    """Add a batch to the index and remove its common lines, counted over this batch and all earlier ones.

    The output schema matches ``dedup_corpus``. Replaying a ``batch_id`` filters its lines without counting them twice.
    """
    lines = materialize(hash_document_lines(docs))
    index.add(batch_id, lines)
    return _drop_common_lines(docs, lines, index)


def dedup_corpus(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_dropped)`` per row, removing lines found in ``min_documents`` or more rows.

    The corpus is loaded into a new index in ``batches`` batches before any filtering, so a common line is also
    removed from the first documents that contain it. Null or empty text counts as one empty line and is returned as
    an empty string. Duplicate rows count as separate documents, ids may be null, texts are never truncated, and
    empty input returns an empty result.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "lines")
    batched_lines = hash_document_lines(docs).withColumn(
        "batch", F.pmod(F.xxhash64(*document_key()), F.lit(batches))
    )
    batched_lines.write.partitionBy("batch").parquet(f"{folder}/batches")
    lines = spark.read.schema(batched_lines.schema).parquet(f"{folder}/batches")
    index = LineIndex(spark, f"{folder}/index", min_documents)
    for batch_id in range(batches):
        index.add(str(batch_id), lines.filter(F.col("batch") == batch_id))
    return _drop_common_lines(docs, lines, index)


def _hash_lines(texts: list[str]) -> list[list[tuple[bytes, list[int]]]]:
    hashed = []
    for text in texts:
        positions_by_line: dict[bytes, list[int]] = {}
        # Work on bytes so that lower() and strip() affect only ASCII letters and whitespace.
        for pos, line in enumerate(text.encode().lower().split(b"\n")):
            positions_by_line.setdefault(line.strip(), []).append(pos)
        hashed.append(
            [
                (xxhash.xxh3_128_digest(line), positions)
                for line, positions in positions_by_line.items()
                if line
            ]
        )
    return hashed


def _drop_common_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    join_key = F.struct(*document_key()).alias("row")
    # Materialize the common lines without bucketing so that a skewed line's documents can be joined in several tasks.
    matched_lines = lines.join(materialize(index.common_lines()), "line", "left_semi")
    dropped_by_doc = matched_lines.groupBy(join_key).agg(
        F.flatten(F.collect_set("places")).alias("dropped")
    )
    texts = docs.select(
        *alias_columns(document_key()),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    split_docs = (
        texts.select(join_key, "text")
        .join(dropped_by_doc, "row", "left")
        .withColumn("lines", F.split("text", "\n"))
    )
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions
    )
    return split_docs.select(
        "row.doc_id",
        F.array_join(
            F.transform(retained_positions, lambda pos: F.get("lines", pos)), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
    )
