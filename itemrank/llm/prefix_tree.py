"""Exact Jaccard similarity join of two bounded blocks of ordered sets, using a prefix tree built from one block.

Sets with a common prefix share a path, so the overlap with that prefix is computed once for all of them. Each
symbol in a path encodes up to 64 consecutive vocabulary elements as a bitmask.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from itemrank.llm.text import lookup_sorted, run_starts

_PROBE_CELLS = 2**21


class Sets(NamedTuple):
    """A block of sets stored as flat arrays.

    ``elements`` concatenates each set's potentially shared elements, sorted ascending within the set. ``owners``
    holds each element's set index. ``sizes`` holds the full set sizes, including omitted elements.
    """

    elements: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray


class _Symbols(NamedTuple):
    owners: np.ndarray
    columns: np.ndarray
    masks: np.ndarray


def find_similar_sets(
    indexed: Sets, probes: Sets | None, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, probe indices)`` for pairs with at least ``percent`` Jaccard similarity.

    Each pair is emitted once. If ``probes`` is None, perform a self-join on ``indexed``.
    """
    vocabulary = _common_elements(indexed, probes)
    if not len(vocabulary):
        return
    symbols = _encode_symbols(indexed, vocabulary)
    tree = _PrefixTree(symbols, indexed.sizes)
    if probes is None:
        sizes = indexed.sizes
        path_limits = np.argsort(tree.members)
    else:
        symbols = _encode_symbols(probes, vocabulary)
        sizes = probes.sizes
        path_limits = np.full(len(probes.sizes), len(indexed.sizes))
    num_masks = len(vocabulary) // 64 + 1
    batch_size = max(_PROBE_CELLS // num_masks, 1)
    for offset in range(0, len(sizes), batch_size):
        batch = slice(offset, offset + batch_size)
        entries = slice(*np.searchsorted(symbols.owners, [batch.start, batch.stop]))
        bitsets = np.zeros((num_masks, len(sizes[batch])), np.uint64)
        bitsets[symbols.columns[entries], symbols.owners[entries] - offset] = (
            symbols.masks[entries]
        )
        for set_id, matches in tree.walk(
            bitsets, sizes[batch], path_limits[batch], percent
        ):
            yield set_id, matches + offset


def _common_elements(indexed: Sets, probes: Sets | None) -> np.ndarray:
    elements = np.sort(indexed.elements)
    if probes is None:
        common = elements[1:][elements[1:] == elements[:-1]]
    else:
        common = elements[lookup_sorted(np.sort(probes.elements), elements)[0]]
    return common[run_starts(common)]


def _encode_symbols(sets: Sets, vocabulary: np.ndarray) -> _Symbols:
    found, ranks = lookup_sorted(vocabulary, sets.elements)
    set_ids, columns = sets.owners[found], ranks >> 6
    starts = run_starts(set_ids, columns)
    masks = np.bitwise_or.reduceat(
        np.uint64(1) << (ranks & 63).astype(np.uint64), starts
    )
    return _Symbols(set_ids[starts], columns[starts], masks)


class _PrefixTree:
    """A path-compressed trie stored as sorted paths. Each node is a range of paths with a common prefix."""

    def __init__(self, symbols: _Symbols, sizes: np.ndarray):
        entries = np.column_stack([symbols.columns, symbols.masks.view(np.int64)])
        paths = np.split(
            entries, np.searchsorted(symbols.owners, np.arange(1, len(sizes)))
        )
        self.members = sorted(
            range(len(sizes)), key=lambda set_id: paths[set_id].tobytes()
        )
        self._paths = [paths[set_id] for set_id in self.members]
        self._forks = np.array(
            [
                _common_prefix_length(*pair)
                for pair in zip(self._paths, self._paths[1:])
            ],
            np.int64,
        )
        self._sizes = sizes[self.members]
        lengths = np.bincount(
            symbols.owners, np.bitwise_count(symbols.masks), len(sizes)
        )
        self._lengths = lengths.astype(np.int64)[self.members]

    def walk(
        self,
        bitsets: np.ndarray,
        sizes: np.ndarray,
        path_limits: np.ndarray,
        percent: int,
    ) -> Iterator[tuple]:
        """Traverse the tree with all probes (the columns of ``bitsets``) at once and yield the matches.

        Probe ``i`` is compared only with the first ``path_limits[i]`` paths. Its overlap is bounded above by the
        overlap so far plus the smaller of the remaining element counts of the probe and the subtree's longest path.
        The probe is pruned from a subtree when that bound is too low for the subtree's smallest set. At a leaf no
        elements remain, so the check is exact.
        """
        suffix_counts = np.zeros((len(bitsets) + 1, len(sizes)), np.int32)
        suffix_counts[:-1] = np.cumsum(
            np.bitwise_count(bitsets[::-1]), axis=0, dtype=np.int32
        )[::-1]
        stack = [
            (
                0,
                len(self._paths),
                0,
                0,
                np.arange(len(sizes)),
                np.zeros(len(sizes), np.int64),
            )
        ]
        while stack:
            start, end, depth, prefix_size, active, overlap = stack.pop()
            path = self._paths[start]
            branch_depths = self._forks[start : end - 1]
            branch_depth = branch_depths.min() if len(branch_depths) else len(path)
            columns = path[depth:branch_depth, :1]
            masks = path[depth:branch_depth, 1:].view(np.uint64)
            overlap = overlap + np.bitwise_count(bitsets[columns, active] & masks).sum(
                axis=0, dtype=np.int64
            )
            prefix_size += int(np.bitwise_count(masks).sum())
            probe_remaining = suffix_counts[
                path[branch_depth - 1, 0] + 1 if branch_depth else 0
            ][active]
            max_overlap = overlap + np.minimum(
                probe_remaining, self._lengths[start:end].max() - prefix_size
            )
            is_candidate = max_overlap * (100 + percent) >= percent * (
                sizes[active] + self._sizes[start:end].min()
            )
            is_candidate &= (path_limits[active] > start) & (max_overlap > 0)
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active) and len(branch_depths):
                bounds = [
                    start,
                    *(
                        start + 1 + np.flatnonzero(branch_depths == branch_depth)
                    ).tolist(),
                    end,
                ]
                stack.extend(
                    (*child, branch_depth, prefix_size, active, overlap)
                    for child in zip(bounds, bounds[1:])
                )
            elif len(active):
                yield self.members[start], active


def _common_prefix_length(path: np.ndarray, other: np.ndarray) -> int:
    min_length = min(len(path), len(other))
    mismatches = np.flatnonzero(path[:min_length] != other[:min_length])
    return mismatches[0] // 2 if len(mismatches) else min_length
