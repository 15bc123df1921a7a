"""Top-k selection per query. All lists rank by descending score, rounded to six decimals, then by ascending id.

Scores form a matrix with one row per item, sorted by id, and one column per query. A *cell* is a row-major flat
index into that matrix. The matrix is never fully materialized: it is computed and filtered in *panels*, blocks of
rows that fit in the CPU cache.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from itemrank.functions.numbers import RANKING_SCALE
from itemrank.kernels.arrays import (
    as_lists,
    lookup_sorted,
    list_lengths,
    concat_ranges,
    runs,
    stable_argsort,
)

# Values for ``above``, the exclusive lower bound on scores. A mathematically zero cosine can be slightly positive
# due to floating-point error, so POSITIVE includes a small tolerance. NaN exceeds neither bound.
ANY_SCORE = -math.inf
POSITIVE = 1e-14

# Approximate cells per panel, and the number of queries needed for full matrix multiplication throughput.
PANEL_CELLS = 98_304
PANEL_QUERIES = 96
_LONGEST_SPAN = 64
_OWNERS_PER_MERGE = 2_048


def tie_lower_bound(scores: np.ndarray) -> np.ndarray:
    """Return a bound just below the lowest value that ties with each score."""
    return scores - 2 / RANKING_SCALE - np.abs(scores) * 1e-12


def product_panels(
    factors: Sequence[tuple[np.ndarray, np.ndarray]],
    cells: np.ndarray,
    additions: Sequence[np.ndarray],
) -> Iterator[list[np.ndarray]]:
    """Yield panels of ``items @ queries.T``, one layer per pair of ``factors``, adding ``additions`` at ``cells``."""
    factors = [(items, np.ascontiguousarray(queries.T)) for items, queries in factors]
    item_count = len(factors[0][0])
    query_count = factors[0][1].shape[1]
    height = _LONGEST_SPAN * math.ceil(PANEL_CELLS / query_count / _LONGEST_SPAN)
    start_rows = range(0, item_count, height)
    indices_by_panel = [slice(None)]
    if len(start_rows) > 1:
        panel = cells // (height * query_count)
        indices_by_panel = np.split(
            stable_argsort(panel),
            np.cumsum(np.bincount(panel, minlength=len(start_rows))),
        )
    for start_row, indices in zip(start_rows, indices_by_panel):
        layers = [
            np.dot(items[start_row : start_row + height], queries)
            for items, queries in factors
        ]
        local_cells = cells[indices] - start_row * query_count
        for layer, values in zip(layers, additions):
            np.add.at(layer.ravel(), local_cells, values[indices])
        yield layers


def shortlist(
    panels: Iterable[list[np.ndarray]], shape: tuple[int, int], size: int, above: float
) -> list[np.ndarray]:
    """Return sorted candidate cells that include each query's top ``size``, and each layer's values at those cells.

    The first layer of a panel holds the scores. Each column is split into spans, and a span is scanned only if its
    maximum is in the running top ``size``. Most cells are therefore read once, regardless of ties.
    """
    item_count, query_count = shape
    span_size = min(_LONGEST_SPAN, 2 ** int(math.log(max(1, item_count / size), 4)))
    top_scores = np.full((query_count, size), above)
    cell_offset = 0
    candidates = []
    for layers in panels:
        scores = _pad_scores(layers[0], span_size).reshape(span_size, -1)
        span_max = np.fmax.reduce(scores, initial=above).reshape(-1, query_count)
        prev_thresholds = top_scores[:, 0]
        top_scores = np.partition(
            np.concatenate([top_scores, span_max.T], axis=1), -size
        )[:, -size:]
        thresholds = np.maximum(prev_thresholds, tie_lower_bound(top_scores[:, 0]))

        spans = np.flatnonzero(span_max > thresholds)
        cells = np.arange(0, scores.size, span_max.size)[:, None] + spans
        cells = cells[scores.take(cells) > thresholds[spans % query_count]]
        candidates.append(
            [cell_offset + cells, *(layer.take(cells) for layer in layers)]
        )
        cell_offset += layers[0].size
    return [np.concatenate(parts) for parts in zip(*candidates)]


def _pad_scores(scores: np.ndarray, span_size: int) -> np.ndarray:
    pad_rows = -len(scores) % span_size
    return (
        np.concatenate([scores, np.full((pad_rows, scores.shape[1]), -np.inf)])
        if pad_rows
        else scores
    )


def best_per_query(queries: np.ndarray, scores: np.ndarray, size: int) -> np.ndarray:
    """Return the indices of each query's top ``size`` scores, sorted by query and rank. Ties keep input order."""
    dense_rank = np.unique(-np.rint(scores * RANKING_SCALE), return_inverse=True)[1]
    order = np.sort(dense_rank << 32 | np.arange(len(dense_rank))) & (2**32 - 1)
    order = order[stable_argsort(queries[order])]
    starts, lengths = runs(queries[order])
    return order[concat_ranges(starts, np.minimum(lengths, size))]


def as_recs(query_ids: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Build an ``(id, recs)`` batch from entries sorted by query and rank."""
    starts, lengths = runs(query_ids)
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.record_batch(
        {"id": query_ids[starts], "recs": as_lists(entries, lengths)}
    )


def merge_recs(
    batches: Sequence[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge ``(id, recs)`` rows into one top-``size`` list per id. An id's rows must contain disjoint items.

    Ids with a single row pass through unchanged, since most lists gain no items after a search's first few blocks.
    """
    ids, query_idx = np.unique(
        np.concatenate([batch["id"] for batch in batches]), return_inverse=True
    )
    all_recs = pa.concat_arrays([batch["recs"] for batch in batches])
    order = stable_argsort(query_idx)
    has_single_row = np.bincount(query_idx)[query_idx] == 1
    for chunk in np.split(order, runs(query_idx[order] // _OWNERS_PER_MERGE)[0][1:]):
        single_rows = chunk[has_single_row[chunk]]
        merge_rows = chunk[~has_single_row[chunk]]
        if len(single_rows):
            yield pa.record_batch(
                {"id": ids[query_idx[single_rows]], "recs": all_recs.take(single_rows)}
            )
        if not len(merge_rows):
            continue
        recs = all_recs.take(merge_rows)
        entries, entry_queries = recs.flatten(), np.repeat(
            query_idx[merge_rows], list_lengths(recs)
        )
        fields = {
            field.name: np.asarray(entries.field(field.name)) for field in entries.type
        }
        id_order = np.argsort(fields["mid"])
        top_idx = id_order[
            best_per_query(
                entry_queries[id_order] % _OWNERS_PER_MERGE,
                fields["score"][id_order],
                size,
            )
        ]
        yield as_recs(
            ids[entry_queries[top_idx]],
            **{name: values[top_idx] for name, values in fields.items()},
        )


def get_score_thresholds(
    earlier: Iterable[pa.RecordBatch], ids: np.ndarray, size: int
) -> np.ndarray:
    """Return the score an item must exceed to enter each id's top-k, given ``earlier`` rows of ``(id, recs)``."""
    thresholds = np.full(len(ids), ANY_SCORE)
    order = np.argsort(ids)
    sorted_ids = ids[order]
    for batch in earlier:
        lengths = list_lengths(batch["recs"])
        kth_scores = np.asarray(batch["recs"].flatten().field("score"))[
            np.cumsum(lengths)[lengths == size] - 1
        ]
        matched, positions = lookup_sorted(
            sorted_ids, np.asarray(batch["id"])[lengths == size]
        )
        thresholds[order[positions]] = tie_lower_bound(kth_scores[matched])
    return thresholds
