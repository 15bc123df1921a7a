"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from itemrank.llm.text import iter_text_slices
from itemrank.operators.joins import broadcast_if_small
from itemrank.runtime import PERFORMANCE_SETTINGS

# These settings bound memory and disk usage; they do not affect results.
CORPUS_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text lengths vary by a factor of 1,000, so a row limit does not bound the batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_CLASSES = 512

_MAX_BROADCAST_DECISIONS = 500_000


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``CORPUS_SETTINGS`` to the session without overriding user-configured values."""
    for name, value in CORPUS_SETTINGS.items():
        if spark.conf.get(name, None) in (None, PERFORMANCE_SETTINGS.get(name)):
            spark.conf.set(name, value)
    return spark


def per_text(
    func: Callable[[list[str]], pa.Array | list],
    dtype: pa.DataType,
    text_col: str = "text",
) -> Column:
    """Apply ``func`` to batches of complete texts as an Arrow UDF. It must return one value per text."""

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [pa.array(func(texts), dtype) for texts in iter_text_slices(column)], dtype
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into each filter on its result.
    return F.arrow_udf(process_batch, from_arrow_type(dtype)).asNondeterministic()(
        F.col(text_col).cast("string")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even if ids are null or duplicated."""
    return {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Join documents with their materialized, fixed-width decisions, appended as a single struct column.

    The join is null-safe. Decisions are counted and, if few enough, broadcast to avoid shuffling the text.
    """
    name = unique_column_name(docs, "decision")
    packed = broadcast_if_small(
        decisions.select(F.struct("*").alias(name)),
        decisions.count(),
        _MAX_BROADCAST_DECISIONS,
    )
    conditions = [
        value.eqNullSafe(F.col(name)[field]) for field, value in join_keys.items()
    ]
    return docs.join(packed, reduce(operator.and_, conditions), how)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). The value is deterministic, so task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def count_by_class(labelled: DataFrame, label_col: str) -> dict[str, int]:
    """Count rows per non-null label, sorted by label. Raise ValueError for more than ``MAX_CLASSES`` labels."""
    counts = (
        labelled.where(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values; merge the rare ones first."
        )
    return dict(sorted(map(tuple, counts)))


def stratified_sample(
    labelled: DataFrame, label_col: str, counts: Mapping[str, int], per_class: int
) -> DataFrame:
    """Sample the label and text of at most ``per_class`` rows per class, selected by a hash of all columns.

    Prefiltering based on the class ``counts`` keeps the shuffle close to the sample size.
    """
    rates = F.create_map(
        *(
            F.lit(x)
            for label, count in counts.items()
            for x in (label, (per_class + 30) / count)
        )
    )
    hashed = labelled.select(
        label_col, "text", uniform(*labelled.columns).alias("draw")
    )
    candidates = hashed.where(F.col("draw") < F.try_element_at(rates, F.col(label_col)))
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    return (
        candidates.withColumn("place", row_number)
        .where(F.col("place") <= per_class)
        .select(label_col, "text")
    )


def numbered(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add zero-based row numbers per group, ordered by ``bucket_col`` then ``order_by``. Buckets sort separately."""
    window = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = df.groupBy(group_col, bucket_col).count()
    offsets = counts.select(
        group_col,
        bucket_col,
        (F.sum("count").over(window) - F.col("count")).alias(output_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(*order_by)
    )
    return df.join(offsets, [group_col, bucket_col]).withColumn(
        output_col, F.col(output_col) + row_number - 1
    )
