"""Conversions between Arrow columns and NumPy arrays, and helpers for runs of equal values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return (
        flatten_lists(vectors).astype(np.float64, copy=False).reshape(len(vectors), -1)
    )


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integers. Small values are downcast to sort in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def numbered(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``ids``, returning the sorted unique ids and each input id's index into them."""
    encoded = ids.combine_chunks().dictionary_encode()
    unique_ids, inverse = np.unique(encoded.dictionary, return_inverse=True)
    return unique_ids, inverse[encoded.indices]


def group_by_key(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Group by ``key``, a non-negative integer column, and collect the other columns into lists."""
    sorted_batch = batch.take(stable_argsort(np.asarray(batch[key])))
    starts, lengths = runs(np.asarray(sorted_batch[key]))
    list_columns = {
        name: as_lists(sorted_batch[name], lengths)
        for name in batch.column_names
        if name != key
    }
    return pa.record_batch({key: sorted_batch[key].take(starts), **list_columns})


def serialize_table(table: pa.Table, compression: str | None = "zstd") -> bytes:
    """Serialize a table to Arrow IPC bytes, so Spark can transfer it as one opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def lookup_sorted(
    sorted_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find ids by binary search, returning the indices of the matches in ``lookup_ids`` and in ``sorted_ids``."""
    positions = np.minimum(np.searchsorted(sorted_ids, lookup_ids), len(sorted_ids) - 1)
    matched_idx = np.flatnonzero(sorted_ids[positions] == lookup_ids)
    return matched_idx, positions[matched_idx]


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def split_by_cost(
    values: np.ndarray, costs: np.ndarray, budget: int
) -> list[np.ndarray]:
    """Split ``values`` into consecutive, non-empty chunks with a total cost of about ``budget`` each."""
    return np.split(values, runs(np.cumsum(costs) // budget)[0])[1:]


def coalesce_chunks(
    chunks: Iterable[Sequence[np.ndarray]], min_rows: float = math.inf
) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks of equal-length columns into batches of at least ``min_rows``. The last may be smaller."""
    buffer, num_rows = [], 0
    for columns in chunks:
        buffer.append(columns)
        num_rows += len(columns[0])
        if num_rows >= min_rows:
            yield [np.concatenate(column_chunks) for column_chunks in zip(*buffer)]
            buffer, num_rows = [], 0
    if buffer:
        yield [np.concatenate(column_chunks) for column_chunks in zip(*buffer)]
