"""Inverted file (IVF) vector search, which probes only the cells whose centroids are most similar to the query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from itemrank.functions.numbers import RANKING_SCALE
from itemrank.kernels import arrays
from itemrank.kernels.arrays import flatten_lists, list_lengths, runs, stable_argsort
from itemrank.kernels.dense import SearchSpec
from itemrank.kernels.selection import as_recs, best_per_query

# High-norm vectors dominate dot-product rankings, so centroid fitting weights each vector by its norm to this power.
NORM_WEIGHT_EXPONENT = 5

# Limits on the number of scores, cell probes and queries (with their matches) held in memory at once.
_SCORES_PER_CHUNK = 250_000
_PROBES_PER_CHUNK = 250_000
_QUERIES_PER_CHUNK = 16_384


def to_unit_vectors(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return unit vectors as float32, which is precise enough for selecting cells."""
    return arrays.normalize_rows(arrays.as_matrix(features)).astype(np.float32)


def find_nearest_centroids(
    features: pa.Array, centres: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return a flat array of each vector's top ``k`` centroids by dot product, in index order per vector."""
    vectors = to_unit_vectors(features)
    chunk_size = max(1, _SCORES_PER_CHUNK // len(centres))
    nearest = []
    for offset in range(0, len(vectors), chunk_size):
        scores = vectors[offset : offset + chunk_size] @ centres.T
        top_idx = (
            scores.argmax(axis=1)
            if k == 1
            else np.sort(np.argpartition(scores, -k)[:, -k:])
        )
        nearest.append(top_idx.astype(np.int32).ravel())
    return np.concatenate(nearest)


def assign(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "nearest", pa.array(find_nearest_centroids(batch["features"], centres))
        )


def sums_per_centre(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray, search: SearchSpec
) -> Iterator[pa.RecordBatch]:
    """Yield ``(seed, total)``: the weighted sum of the vectors assigned to each centroid."""
    sums = np.zeros(centres.shape)
    has_vectors = np.zeros(len(centres), dtype=bool)
    for batch in batches:
        nearest = find_nearest_centroids(batch["features"], centres)
        vectors = search.vectors(batch)
        np.add.at(
            sums,
            nearest,
            vectors
            * np.linalg.norm(vectors, axis=1, keepdims=True)
            ** (NORM_WEIGHT_EXPONENT - 1),
        )
        has_vectors[nearest] = True
    yield pa.record_batch(
        {
            "seed": np.flatnonzero(has_vectors),
            "total": arrays.rows_as_lists(sums[has_vectors]),
        }
    )


@dataclass(frozen=True)
class CellLayout:
    """Centroids and sizes of the IVF cells, which are packed in this order into shards of ``shard_size`` movies."""

    centres: np.ndarray
    sizes: np.ndarray
    shard_size: int

    def depths(self) -> np.ndarray:
        """Return candidate probe counts, from one cell to all cells, in geometric steps of about 10%."""
        num_steps = math.ceil(math.log(len(self.sizes), 1.1)) + 1
        return np.unique(
            np.geomspace(1, len(self.sizes), num_steps).round().astype(np.int64)
        )

    def tally(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the matches ``found`` at each probe depth, given lists of each query's match ``count`` per ``cell``."""
        depths = self.depths()
        for batch in batches:
            found = []
            for vector, cells, counts in zip(
                to_unit_vectors(batch["features"]), batch["cell"], batch["count"]
            ):
                match_counts = np.zeros(len(self.sizes), dtype=np.int64)
                match_counts[cells.values] = counts.values
                found.append(
                    np.cumsum(match_counts[np.argsort(-self.centres @ vector)])[
                        depths - 1
                    ]
                )
            yield pa.record_batch({"found": found})

    def route(
        self, batches: Iterable[pa.RecordBatch], probes: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit each query once per ``shard`` that contains any of its nearest cells, with the ``cells`` to probe."""
        ends = np.cumsum(self.sizes)
        first_shard = (ends - self.sizes) // self.shard_size
        shard_count = (ends - 1) // self.shard_size - first_shard + 1
        chunk_size = max(1, _PROBES_PER_CHUNK // probes)
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(chunk_size)
        ):
            cells = find_nearest_centroids(batch["features"], self.centres, probes)
            rows = np.repeat(np.arange(len(cells)) // probes, shard_count[cells])
            shards = arrays.concat_ranges(first_shard[cells], shard_count[cells])
            starts, lengths = runs(rows, shards)
            routed = batch.take(rows[starts]).append_column(
                "shard", pa.array(shards[starts])
            )
            yield routed.append_column(
                "cells", arrays.as_lists(np.repeat(cells, shard_count[cells]), lengths)
            )


def probe_tile(
    queries: pa.Table, items: pa.Table, search: SearchSpec
) -> Iterator[pa.RecordBatch]:
    """Probe each query's cells and yield ``(id, recs)``. Both inputs have the columns ``(id, features, cells)``.

    ``cells`` holds an item's assigned cell, or the cells that a query probes. Scores are rounded to the ranking
    precision. If ``search.size`` is unset, matches are emitted in partial lists as they are found.
    """
    items = items.take(np.lexsort((items["id"], flatten_lists(items["cells"]))))
    for offset in range(0, len(queries), _QUERIES_PER_CHUNK):
        yield from _probe_chunk(
            queries.slice(offset, _QUERIES_PER_CHUNK), items, search
        )


def _probe_chunk(
    queries: pa.Table, items: pa.Table, search: SearchSpec
) -> Iterator[pa.RecordBatch]:
    query_ids = np.asarray(queries["id"])
    item_ids = np.asarray(items["id"])
    for query_idx, item_idx, scores in arrays.coalesce_chunks(
        _iter_candidates(queries, items, search), math.inf if search.size else 1
    ):
        if search.size:
            id_order = np.argsort(item_ids[item_idx])
            top_idx = id_order[
                best_per_query(query_idx[id_order], scores[id_order], search.size)
            ]
            query_idx = query_idx[top_idx]
            item_idx = item_idx[top_idx]
            scores = scores[top_idx]
        yield as_recs(
            query_ids[query_idx],
            mid=item_ids[item_idx],
            score=np.rint(scores * RANKING_SCALE) / RANKING_SCALE,
        )


def _iter_candidates(
    queries: pa.Table, items: pa.Table, search: SearchSpec
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, item indices and scores of matches, limited to the running top k if ``search.size`` is set."""
    query_ids = np.asarray(queries["id"])
    query_vectors = search.vectors(queries)
    item_ids = np.asarray(items["id"])
    item_vectors = search.vectors(items)
    top_scores = np.full((len(queries), search.size or 1), search.above)
    for query_idx, item_slice in _iter_cell_probes(
        queries, flatten_lists(items["cells"])
    ):
        scores = item_vectors[item_slice] @ query_vectors.take(query_idx, axis=0).T
        has_candidates = scores.max(axis=0) > top_scores[query_idx, 0]
        query_idx = query_idx[has_candidates]
        scores = scores.T[has_candidates]
        if search.skip_self:
            scores[query_ids[query_idx, None] == item_ids[item_slice]] = -np.inf
        if search.higher_ids_only:
            scores[query_ids[query_idx, None] >= item_ids[item_slice]] = -np.inf
        if search.size:
            merged_scores = np.concatenate([top_scores[query_idx], scores], axis=1)
            top_idx = np.argpartition(merged_scores, -search.size)[:, -search.size :]
            top_scores[query_idx] = np.take_along_axis(merged_scores, top_idx, axis=1)
            rows, slots = np.nonzero(
                (top_idx >= search.size) & (top_scores[query_idx] > search.above)
            )
            columns = top_idx[rows, slots] - search.size
        else:
            rows, columns = np.nonzero(scores > search.above)
        yield query_idx[rows], item_slice.start + columns, scores[rows, columns]


def _iter_cell_probes(
    queries: pa.Table, item_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each cell, yield the indices of the queries that probe it, in bounded chunks, with its slice of the items."""
    probed_cells = flatten_lists(queries["cells"])
    cell_order = stable_argsort(probed_cells)
    probed_cells, query_idx = (
        probed_cells[cell_order],
        np.repeat(np.arange(len(queries)), list_lengths(queries["cells"]))[cell_order],
    )
    cell_starts, cell_sizes = runs(item_cells)
    probe_starts, probe_ends = (
        np.searchsorted(probed_cells, item_cells[cell_starts], side)
        for side in ("left", "right")
    )
    for cell_start, cell_size, probe_start, probe_end in zip(
        cell_starts, cell_sizes, probe_starts, probe_ends
    ):
        chunk_size = max(1, _SCORES_PER_CHUNK // cell_size)
        for offset in range(probe_start, probe_end, chunk_size):
            yield query_idx[offset : min(offset + chunk_size, probe_end)], slice(
                cell_start, cell_start + cell_size
            )
