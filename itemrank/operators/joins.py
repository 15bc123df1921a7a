"""Helpers for joining a large, possibly skewed table to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.runtime import materialize

_SLOTS_PER_LIMIT = 16


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join keys, without sending all rows of a skewed key to one task.

    Spark splits a skewed join partition only if both sides come straight from a shuffle, and an aggregate's
    result does not. Rebalancing provides that shuffle. It also gives Spark runtime statistics for the lookup side,
    so it can be broadcast if it turns out to be small.
    """
    return df.join(lookup.hint("rebalance"), list(join_keys), how)


def find_skewed_keys(
    df: DataFrame, key_col: str, threshold: int, total_rows: int
) -> DataFrame | None:
    """Return materialized ``(key_col, count)`` for keys with more than ``threshold`` rows, or None if there are none.

    Counting a few hash buckets first is much cheaper than counting keys, and usually rules out skew.
    """
    if total_rows <= threshold:
        return None
    bucket = F.pmod(
        F.xxhash64(key_col), F.lit(_SLOTS_PER_LIMIT * total_rows // threshold)
    )
    if df.groupBy(bucket).count().agg(F.max("count")).first()[0] <= threshold:
        return None
    skewed_keys = materialize(
        df.groupBy(key_col).count().filter(F.col("count") > threshold)
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def broadcast_if_small(lookup: DataFrame, size: int, threshold: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` is within ``threshold``; otherwise the join shuffles."""
    return F.broadcast(lookup) if size <= threshold else lookup
