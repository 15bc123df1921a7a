"""Each user's latest ratings, stored as arrays of fixed-size records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from itemrank.kernels.arrays import as_lists, coalesce_chunks, concat_ranges, runs

# Field order defines the sort order. On a timestamp tie, a live event sorts after a stored rating.
# Checkpoints store this binary layout, so changing it requires a new checkpoint directory.
RECORD = np.dtype(
    [
        ("uid", "<i8"),
        ("micros", "<i8"),
        ("is_live", "?"),
        ("event_id", "<i8"),
        ("mid", "<i8"),
        ("score", "<f8"),
    ]
)

# Batch sizes that bound memory usage.
_RECORDS_PER_TRIM = 250_000
_CHUNKS_PER_READ = 500


def from_bytes(chunks: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(chunks), RECORD)


def latest(records: np.ndarray, max_per_user: int) -> np.ndarray:
    """Return each user's latest ``max_per_user`` distinct records, newest first. The input need not be sorted."""
    sorted_records = records.take(
        np.lexsort([records[name] for name in reversed(RECORD.names)])[::-1]
    )
    distinct = sorted_records.take(
        runs(*(sorted_records[name] for name in RECORD.names))[0]
    )
    starts, lengths = runs(distinct["uid"])
    return distinct.take(concat_ranges(starts, np.minimum(lengths, max_per_user)))


def serialize_per_user(records: np.ndarray) -> list[bytes]:
    """Serialize the output of ``latest`` into one chunk per user. Empty input produces one empty chunk."""
    buffer = records.tobytes()
    offsets = runs(records["uid"])[0][1:] * RECORD.itemsize
    return [
        buffer[start:end]
        for start, end in pairwise([0, *offsets.tolist(), len(buffer)])
    ]


def trim_to_latest(
    batches: Iterable[pa.RecordBatch], max_per_user: int, num_buckets: int | None
) -> Iterator[pa.RecordBatch]:
    """Serialize ``RECORD`` rows as ``(group, records)``, dropping those that cannot be among a user's latest.

    The group key is the user id, or its hash bucket if ``num_buckets`` is set.
    """
    for records in _iter_latest_records(batches, max_per_user):
        group_keys = records["uid"]
        if num_buckets:
            group_keys = (
                (group_keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32)
                % num_buckets
            ).astype(np.int64)
        order = np.argsort(group_keys, kind="stable")
        starts, _ = runs(group_keys[order])
        serialized = [part.tobytes() for part in np.split(records[order], starts[1:])]
        yield pa.record_batch(
            {"group": group_keys[order[starts]], "records": serialized}
        )


def newest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the latest ``RECORD`` row per user within each chunk. A user may still appear in several chunks."""
    for records in _iter_latest_records(batches, 1):
        yield pa.record_batch({name: records[name].copy() for name in RECORD.names})


def as_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize a ``records`` column of ``latest`` results into one row of arrays per user."""
    column_to_field = {
        "mids": "mid",
        "scores": "score",
        "event_ids": "event_id",
        "micros": "micros",
    }
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_CHUNKS_PER_READ)
    )
    deserialized = ([from_bytes(chunk["records"].to_pylist())] for chunk in chunks)
    for (records,) in coalesce_chunks(deserialized, _RECORDS_PER_TRIM):
        starts, lengths = runs(records["uid"])
        arrays = {
            column: as_lists(records[field].copy(), lengths)
            for column, field in column_to_field.items()
        }
        yield pa.record_batch({"uid": records["uid"][starts], **arrays})


def _iter_latest_records(
    batches: Iterable[pa.RecordBatch], max_per_user: int
) -> Iterator[np.ndarray]:
    for (records,) in coalesce_chunks(
        ([_as_records(batch)] for batch in batches), _RECORDS_PER_TRIM
    ):
        yield latest(records, max_per_user)


def _as_records(batch: pa.RecordBatch) -> np.ndarray:
    records = np.empty(len(batch), RECORD)
    for name in RECORD.names:
        records[name] = batch[name]
    return records
