"""Top-k dot-product search between one block of queries and one block of items."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from itemrank.kernels import selection
from itemrank.kernels.arrays import (
    as_matrix,
    lookup_sorted,
    flatten_lists,
    coalesce_chunks,
    list_lengths,
    concat_ranges,
    runs,
    normalize_rows,
)
from itemrank.kernels.selection import ANY_SCORE, PANEL_CELLS, PANEL_QUERIES

# Size of the first item chunk, which holds the largest norms, and the maximum size of later chunks.
_LONGEST_FIRST = 512
_ITEMS_PER_STRETCH = 8_192
# Prefiltering in float32 is only worthwhile if at most one in this many cells passes.
_CELLS_PER_PASS = 100
# Number and bit width of the sums packed into a float64's 52-bit mantissa, and the item quantization scale.
_FIELDS, _FIELD_BITS = 4, 13
_ITEM_STEPS = 52
# Chunk sizes for prefiltering queries and for scoring candidate cells.
_STRIP_QUERIES = _FIELDS * PANEL_QUERIES
_SCORED_CELLS = 1_000


@dataclass(frozen=True)
class SearchSpec:
    """Search parameters: find the top ``size`` items per query with a score greater than ``above``.

    A cell-based search can set ``size`` to None to get all matches, and ``higher_ids_only`` to get each pair once.
    """

    size: int | None
    cosine: bool = False
    skip_self: bool = False
    above: float = ANY_SCORE
    higher_ids_only: bool = False

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(rows["features"])
        return normalize_rows(matrix) if self.cosine else matrix


def search_tile(
    queries: pa.Table,
    items: pa.Table,
    search: SearchSpec,
    earlier: Sequence[pa.RecordBatch] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield the top items per query as ``(id, recs)``. Both inputs have the columns ``(id, features)``.

    An optional ``excluded`` column lists the item ids to exclude for each query. Items may be pruned if they do not
    exceed the optional ``floor`` column, or cannot enter the query's top-k given the ``earlier`` results.

    A dot product is bounded by the product of the two norms (Teflioudi, Gemulla and Mykytiuk, LEMP, 2015). Items are
    therefore searched in chunks by descending norm. Each chunk raises the thresholds for the next, and a query stops
    once the norms are too small to reach its top-k. Cosine search only needs chunks to initialize the thresholds.
    """
    thresholds = selection.get_score_thresholds(
        earlier, np.asarray(queries["id"]), search.size
    )
    if "floor" in queries.column_names:
        thresholds = np.fmax(thresholds, np.asarray(queries["floor"]))
    is_single_chunk = search.cosine and (
        len(items) <= _ITEMS_PER_STRETCH or np.all(thresholds > ANY_SCORE)
    )
    if is_single_chunk or len(items) <= _LONGEST_FIRST:
        yield _to_recs_batch(
            queries, *_find_top_items(queries, items, search, thresholds)
        )
        return

    item_norms, query_norms = (
        np.linalg.norm(search.vectors(table), axis=1) for table in (items, queries)
    )
    top_scores = np.full((len(queries), search.size), ANY_SCORE)
    candidates = []
    for chunk in _iter_item_chunks(np.argsort(-item_norms)):
        active = np.flatnonzero(~(query_norms * item_norms[chunk[0]] < thresholds))
        if not len(active):
            break
        query_idx, mids, scores = _find_top_items(
            queries.take(active), items.take(chunk), search, thresholds[active]
        )
        _update_top_scores(top_scores, active[query_idx], scores)
        thresholds = np.fmax(thresholds, selection.tie_lower_bound(top_scores[:, 0]))
        query_idx, mids, scores = next(
            coalesce_chunks([*candidates, (active[query_idx], mids, scores)])
        )
        keep_mask = scores >= thresholds[query_idx]
        candidates = [(query_idx[keep_mask], mids[keep_mask], scores[keep_mask])]
    for query_idx, mids, scores in candidates:
        id_order = np.argsort(mids)
        top_idx = id_order[
            selection.best_per_query(query_idx[id_order], scores[id_order], search.size)
        ]
        yield _to_recs_batch(
            queries, query_idx[top_idx], mids[top_idx], scores[top_idx]
        )


def _iter_item_chunks(items: np.ndarray) -> Iterator[np.ndarray]:
    start, stop = 0, _LONGEST_FIRST
    while start < len(items):
        yield items[start:stop]
        start = stop
        stop = min(4 * stop, stop + _ITEMS_PER_STRETCH)


def _update_top_scores(
    top_scores: np.ndarray, query_idx: np.ndarray, scores: np.ndarray
) -> None:
    """Update each query's ascending top-k scores in place. Expects at most k new scores per query, sorted by query."""
    starts, counts = runs(query_idx)
    new_scores = np.full((len(starts), top_scores.shape[1]), ANY_SCORE)
    updated_idx = query_idx[starts]
    new_scores[np.repeat(np.arange(len(starts)), counts), concat_ranges(0, counts)] = (
        scores
    )
    top_scores[updated_idx] = np.sort(np.hstack([top_scores[updated_idx], new_scores]))[
        :, top_scores.shape[1] :
    ]


def _to_recs_batch(
    queries: pa.Table, query_idx: np.ndarray, mids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return selection.as_recs(
        np.asarray(queries["id"])[query_idx], mid=mids, score=scores
    )


def _find_top_items(
    queries: pa.Table, items: pa.Table, search: SearchSpec, thresholds: np.ndarray
) -> list[np.ndarray]:
    """Return the query index, item id and score of every top-k entry, sorted by query and rank."""
    items = items.sort_by("id")
    item_ids = np.asarray(items["id"])
    item_vectors = search.vectors(items)
    query_vectors = search.vectors(queries)
    excluded_query_idx, excluded_item_idx = _find_excluded_positions(
        queries, item_ids, search
    )
    candidate_filter = _CandidateFilter(item_vectors)
    entries = []
    for start in range(0, len(queries), _STRIP_QUERIES):
        chunk = query_vectors[start : start + _STRIP_QUERIES]
        chunk_slice = slice(
            *np.searchsorted(excluded_query_idx, [start, start + len(chunk)])
        )
        excluded = (
            excluded_item_idx[chunk_slice] * len(chunk)
            + excluded_query_idx[chunk_slice]
            - start
        )
        cells = candidate_filter.passing(
            chunk, thresholds[start : start + _STRIP_QUERIES]
        )
        if cells is None:
            panels = selection.product_panels(
                [(item_vectors, chunk)], excluded, [np.full(len(excluded), -np.inf)]
            )
            cells, scores = selection.shortlist(
                panels, (len(items), len(chunk)), search.size, search.above
            )
        else:
            batches = (
                np.divmod(batch, len(chunk))
                for batch in np.array_split(cells, len(cells) // _SCORED_CELLS + 1)
            )
            scores = np.concatenate(
                [
                    np.vecdot(item_vectors[rows], chunk[columns])
                    for rows, columns in batches
                ]
            )
            is_valid = (scores > search.above) & ~np.isin(cells, excluded)
            cells, scores = cells[is_valid], scores[is_valid]
        rows, columns = np.divmod(cells, len(chunk))
        top_idx = selection.best_per_query(columns, scores, search.size)
        entries.append(
            (columns[top_idx] + start, item_ids[rows[top_idx]], scores[top_idx])
        )
    return [np.concatenate(parts) for parts in zip(*entries)]


class _CandidateFilter:
    """Float32 prefilter for cells that may exceed a score threshold, with a margin for rounding error."""

    def __init__(self, items: np.ndarray):
        self._scale = np.linalg.norm(items, axis=1).max()
        self._items = (
            (items / self._scale).astype(np.float32)
            if 0 < self._scale < np.inf
            else None
        )
        self._margin = (items.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._coarse = (
            None
            if self._items is None
            else _QuantizedCandidateFilter(items / self._scale)
        )

    def passing(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray | None:
        """Return the sorted candidate cells, or None if there are too many to score individually."""
        max_scores = np.linalg.norm(queries, axis=1) * self._scale
        if self._items is None or not np.all(
            (thresholds > -max_scores) & (max_scores > 0) & (max_scores < np.inf)
        ):
            return None
        thresholds = np.minimum(thresholds, max_scores) / max_scores
        if (
            self._coarse is not None
            and (cells := self._coarse.passing(normalize_rows(queries), thresholds))
            is not None
        ):
            return cells
        self._coarse, cutoffs = None, (thresholds - self._margin).astype(np.float32)
        unit_queries = np.ascontiguousarray(normalize_rows(queries).T, np.float32)
        height = PANEL_CELLS // len(queries)
        cutoffs = np.tile(cutoffs, height)
        budget = len(self._items) * len(queries) // _CELLS_PER_PASS
        candidates = []
        for start_row in range(0, len(self._items), height):
            scores = np.dot(
                self._items[start_row : start_row + height], unit_queries
            ).ravel()
            candidates.append(
                np.flatnonzero(scores > cutoffs[: len(scores)])
                + start_row * len(queries)
            )
            budget -= len(candidates[-1])
            if budget < 0:
                return None
        return np.concatenate(candidates)


class _QuantizedCandidateFilter:
    """Quantized prefilter that scores several queries per multiplication. Vector norms must be at most 1.

    Items and queries are quantized to small integers, and several queries are packed into the bit fields of one
    float64, where the integer sums are exact. Each field is biased so that its top bit is set once the sum reaches
    the threshold minus the worst-case quantization error.
    """

    def __init__(self, items: np.ndarray):
        quantized = np.rint(items * _ITEM_STEPS)
        self._error = np.linalg.norm(quantized - items * _ITEM_STEPS, axis=1).max()
        self._items = np.c_[quantized, np.ones(len(items))]

    def passing(
        self, unit_queries: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray | None:
        """Return the sorted cells that may exceed their threshold, or None if there are too many."""
        top_bit = 2 ** (_FIELD_BITS - 1)
        max_norm = _ITEM_STEPS + self._error
        dimensions = unit_queries.shape[1]
        # Choose each query's scale so that a sum plus its bias cannot overflow the bit field.
        scales = (top_bit - 4 - dimensions**0.5 * max_norm) / (
            max_norm + np.abs(thresholds * _ITEM_STEPS - self._error)
        )
        if scales.min() <= 0:
            return None
        scaled = unit_queries * scales[:, None]
        errors = (
            np.linalg.norm(np.rint(scaled) - scaled, axis=1) * max_norm
            + scales * self._error
        )
        fields = np.c_[
            np.rint(scaled),
            top_bit + 1 - np.floor(thresholds * scales * _ITEM_STEPS - errors),
        ]
        fields = np.pad(fields, ((0, -len(fields) % _FIELDS), (0, 0))).T.reshape(
            dimensions + 1, -1, _FIELDS
        )
        multipliers = 1 << _FIELD_BITS * np.arange(_FIELDS)
        packed = fields @ multipliers.astype(np.float64)
        flags = multipliers * top_bit
        packed[-1] += 2.0 ** (_FIELDS * _FIELD_BITS)

        width = packed.shape[1]
        height = PANEL_CELLS // packed.shape[1] // 2
        mask = flags.sum()
        budget = len(self._items) * len(unit_queries) // _CELLS_PER_PASS
        candidates = []
        for start_row in range(0, len(self._items), height):
            words = (
                np.matmul(self._items[start_row : start_row + height], packed)
                .view(np.int64)
                .ravel()
            )
            flagged = np.flatnonzero(np.bitwise_and(words, mask, out=words) != 0)
            candidates.append((flagged + start_row * width, words[flagged]))
            budget -= len(flagged)
            if budget < 0:
                return None
        flagged, words = next(coalesce_chunks(candidates))
        word_idx, field_idx = np.nonzero(words[:, None] & flags)
        rows, columns = np.divmod(flagged[word_idx], width)
        return rows * len(unit_queries) + columns * _FIELDS + field_idx


def _find_excluded_positions(
    queries: pa.Table, item_ids: np.ndarray, search: SearchSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and item indices of the excluded pairs, sorted by query."""
    if search.skip_self:
        return lookup_sorted(item_ids, np.asarray(queries["id"]))
    if "excluded" not in queries.column_names:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    matched, item_idx = lookup_sorted(item_ids, flatten_lists(queries["excluded"]))
    return (
        np.repeat(np.arange(len(queries)), list_lengths(queries["excluded"]))[matched],
        item_idx,
    )
