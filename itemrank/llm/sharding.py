"""Assign documents to shards balanced by bytes, tokens and row count, keeping each group in one shard.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): in descending size order, each group
is assigned to the shard whose remaining capacity best aligns with its load. The few heavy groups, which take up a
significant fraction of a shard, are packed together. The rest are packed in parallel in bounded batches ("lanes"),
each using its share of the remaining capacity. With hundreds of shards, each lane targets only a subset of them
(a "rack"), so the cost per group does not grow with the shard count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.llm.frames import (
    WORD_PATTERN,
    document_key,
    join_decisions,
    alias_columns,
    numbered,
    unique_column_name,
)
from itemrank.operators.joins import lookup_join
from itemrank.runtime import materialize, partitions, release, repartition_for_compute

ROW_OVERHEAD = 16
LANE_GROUPS = 20_000
RACK_SHARDS = 256

_LOADS = ("size", "tokens", "rows")
# A group is heavy if it exceeds 1/N of a shard, so there are fewer than N heavy groups per shard and load dimension.
_HEAVY_PER_SHARD = 256
# Minimum number of groups that fit in a lane's share of a shard. Groups too large for this get separate lanes.
_LEAST_PER_LANE_PART = 8
# Overfill tolerance. Without it, the smallest groups would all end up in the last shard with spare byte capacity.
_LEEWAY = 0.0003
# Load weights: when not all dimensions can be balanced, byte imbalance counts four times as much as tokens or rows.
_EMPHASIS = (4, 1, 1)
_PAGE_ROWS = 500_000


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | str = "text",
    tokens: Column | None = None,
    groups_per_lane: int = LANE_GROUPS,
) -> DataFrame:
    """Assign each row to a shard, returning ``(doc_id, text_hash, size, tokens, text_crc32, shard, slot)``.

    ``size`` is the text's UTF-8 byte length plus ``ROW_OVERHEAD``, ``tokens`` defaults to the word count, and slots
    are contiguous from 0 within each shard. Rows with the same ``group`` value go to the same shard, unless the group
    exceeds the target shard size in bytes, in which case it is split to keep the shards balanced.

    Null text is treated as empty, and null group keys form a single group. Duplicate rows each get a slot, ids may be
    null, and ties go to the lower shard. Empty input produces empty output. The result is independent of row order.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    group_key = F.coalesce(
        (F.col(group) if isinstance(group, str) else group).cast("string"), F.lit("")
    )
    tokens = (
        F.regexp_count(text, F.lit(WORD_PATTERN))
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    metric_columns = {
        "size": F.octet_length(text).cast("long") + ROW_OVERHEAD,
        "tokens": tokens.cast("long"),
        "rows": F.lit(1).cast("long"),
        "text_crc32": F.crc32(text.cast("binary")),
        "group": F.xxhash64(group_key),
    }
    doc_metrics = materialize(
        docs.select(*alias_columns(document_key() | metric_columns))
    )
    totals = np.array(
        [total or 0 for total in doc_metrics.agg(*_sum_loads()).first()], float
    )
    rows = _split_oversized_groups(doc_metrics, totals[0] / shards)
    groups = materialize(rows.groupBy("group").agg(*_sum_loads()))
    assigned = materialize(
        lookup_join(
            rows, _assign_shards(groups, totals, shards, groups_per_lane), ["group"]
        )
    )
    release(doc_metrics, groups)
    pages_per_shard = (
        max(int(totals[2]) // _PAGE_ROWS, partitions(docs.sparkSession)) // shards + 1
    )
    paged = assigned.withColumn(
        "page", F.pmod(F.xxhash64(*document_key()), F.lit(pages_per_shard))
    )
    with_slots = numbered(paged, "shard", "page", list(document_key()), "slot")
    return with_slots.select(
        *document_key(), "size", "tokens", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write the documents to a new ``folder`` as Parquet, partitioned by assigned shard."""
    doc_shards = materialize(
        assignment.groupBy(*document_key()).agg(F.min("shard").alias("shard"))
    )
    joined = join_decisions(docs, doc_shards, "inner", document_key())
    shard_col = unique_column_name(docs, "shard")
    decision_col = joined.columns[-1]
    assigned = joined.withColumn(shard_col, F.col(decision_col)["shard"]).drop(
        decision_col
    )
    assigned.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(folder)
    release(doc_shards)


def _sum_loads() -> list[Column]:
    return [F.sum(load).alias(load) for load in _LOADS]


def _split_oversized_groups(rows: DataFrame, share: float) -> DataFrame:
    """Salt groups over ``share`` bytes into splits of about half that size. There are fewer such groups than shards."""
    oversized = (
        rows.groupBy("group")
        .agg(F.sum("size").alias("total"))
        .filter(F.col("total") > share)
    )
    split_counts = oversized.select(
        "group", F.ceil(2 * F.col("total") / share).alias("pieces")
    )
    salted_key = F.xxhash64(
        "group", F.pmod(F.xxhash64(*document_key()), F.col("pieces"))
    )
    group_key = F.when(F.col("pieces").isNull(), F.col("group")).otherwise(salted_key)
    return (
        rows.join(F.broadcast(materialize(split_counts)), "group", "left")
        .withColumn("group", group_key)
        .drop("pieces")
    )


def _assign_shards(
    groups: DataFrame, totals: np.ndarray, shards: int, groups_per_lane: int
) -> DataFrame:
    """Return the ``(group, shard)`` assignment for every group."""
    share = np.maximum(totals, 1) / shards
    shard_fraction = F.greatest(
        *(F.col(load) / target for load, target in zip(_LOADS, share.tolist()))
    )
    is_heavy = shard_fraction > 1 / _HEAVY_PER_SHARD
    capacities = np.ones((shards, len(_LOADS)))
    heavy_groups = groups.filter(is_heavy).withColumns(
        {"lane": F.lit("heavy"), "rack": F.lit(0)}
    )
    heavy_assignments = materialize(
        _pack_lanes(heavy_groups, capacities, share, racks=1)
    )
    remaining = capacities.copy()
    for shard, *load in heavy_assignments.groupBy("shard").agg(*_sum_loads()).collect():
        remaining[shard] -= np.array(load) / share

    racks = math.ceil(shards / RACK_SHARDS)
    base_fraction = (
        groups_per_lane * racks / _LEAST_PER_LANE_PART / max(float(totals[2]), 1)
    )
    light_groups = groups.filter(~is_heavy).withColumn(
        "scale",
        F.greatest(F.ceil(F.log2(shard_fraction / base_fraction) / 2), F.lit(0)),
    )
    # Small enough to broadcast: one row per power-of-four size class.
    lane_counts = F.broadcast(
        light_groups.groupBy("scale").agg(
            F.ceil(F.count("*") / (groups_per_lane * racks)).alias("lanes")
        )
    )
    with_rack = light_groups.join(lane_counts, "scale").withColumn(
        "rack", F.pmod(F.xxhash64("group"), F.lit(shards)) % racks
    )
    with_lane = with_rack.withColumn(
        "lane", F.xxhash64("scale", "rack", F.pmod("group", F.col("lanes")))
    )
    return heavy_assignments.union(
        _pack_lanes(with_lane, remaining, share, racks)
    ).select("group", "shard")


def _pack_lanes(
    groups: DataFrame, capacities: np.ndarray, share: np.ndarray, racks: int
) -> DataFrame:
    """Bin-pack each lane independently, spreading its load over its rack's shards in proportion to ``capacities``."""
    available = np.maximum(capacities, 1e-12)

    def pack_lane(lane: pa.Table) -> pa.Table:
        shard_ids = np.arange(
            lane["rack"][0].as_py(), len(available), racks, dtype=np.int32
        )
        loads = np.column_stack([lane[load].to_numpy() for load in _LOADS]) / share
        order = np.lexsort((lane["group"].to_numpy(), -loads.sum(axis=1)))
        weighted = loads[order] * _EMPHASIS
        bins = bin_pack(
            weighted,
            available[shard_ids]
            / available[shard_ids].sum(axis=0)
            * weighted.sum(axis=0),
        )
        return (
            lane.select(["group", *_LOADS])
            .take(order)
            .append_column("shard", pa.array(shard_ids[bins]))
        )

    schema = "group long, size long, tokens long, rows long, shard int"
    return (
        repartition_for_compute(groups, "lane")
        .groupBy("lane")
        .applyInArrow(pack_lane, schema)
    )


def bin_pack(loads: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Assign each load, in order, to the feasible bin whose remaining capacity has the highest dot product with it.

    Only the first dimension is a hard limit. If no bin fits, the one with the most capacity left in it is used.
    """
    remaining = capacities.astype(float)
    bins = np.zeros(len(loads), np.int32)
    limit = remaining[:, 0]
    tolerance = _LEEWAY * capacities[:, 0].mean()
    for i, load in enumerate(loads):
        fits = limit >= load[0] - tolerance
        best_bin = np.where(fits, remaining @ load, -np.inf).argmax()
        bins[i] = best_bin = best_bin if fits[best_bin] else limit.argmax()
        remaining[best_bin] -= load
    return bins
