"""Detect test items in training documents, allowing for word substitutions, insertions and deletions.

An item with an edit budget of ``k`` is split into ``k + 1`` segments. By the pigeonhole principle, every match
contains at least one segment exactly. Only the windows around these hits are verified, using Myers' bit-parallel
edit distance (JACM 1999). The item index is sent to the executors, so the scan never shuffles the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.llm.frames import document_key, join_decisions, alias_columns, per_text
from itemrank.llm.text import (
    Characters,
    PhraseIndex,
    Words,
    offsets,
    concat_ranges,
    run_starts,
    iter_text_slices,
)
from itemrank.runtime import materialize

_MATCH = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "item_words", "edits", "start", "end")]
)


@dataclass(frozen=True)
class Settings:
    """Fuzzy matching settings.

    An item of ``n`` words allows ``n * error_percent // 100`` word edits, but at least ``least_words`` words must
    match, since shorter matches cause false positives. Items below that length only match a text with exactly the
    same words. Items are indexed in blocks of about ``block_bytes``, and the documents are scanned once per block.
    """

    error_percent: int = 25
    least_words: int = 6
    block_bytes: int = 16 * 2**20


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``(doc_id, item_id, item_words, edits, start, end)`` for each ``(item_id, text)`` found in a document.

    Words are case-insensitive alphanumeric runs, so punctuation and whitespace are ignored. The closest match is
    reported as a half-open range of code points, with ties broken by earliest position. Null and empty texts never
    match on either side. Duplicate items count once, duplicate documents are each reported, and ids may be null.
    Texts are never truncated, and an empty input produces no rows.
    """
    return _matches(docs, items, settings).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the documents for which ``find_contamination`` reports no match."""
    return join_decisions(
        docs,
        _matches(docs, items, settings).select(*document_key()),
        "left_anti",
        document_key(),
    )


def _matches(docs: DataFrame, items: DataFrame, settings: Settings) -> DataFrame:
    if not 0 <= settings.error_percent < 100 or settings.least_words < 1:
        raise ValueError("A match must keep at least one word of its item.")
    items = items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ) // settings.block_bytes + 1
    item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    match_dfs = []
    for block_id in range(num_blocks):
        index = ItemIndex(
            items.filter(item_block == block_id).distinct().toArrow(), settings
        )
        scanned = docs.select(
            *alias_columns(document_key()),
            per_text(index.matches, pa.list_(_MATCH)).alias("matches"),
        )
        match_dfs.append(
            materialize(scanned.select(*document_key(), F.inline("matches")))
        )
    return reduce(DataFrame.union, match_dfs)


class ItemIndex:
    """One block of test items, stored as word hashes and indexed by segment."""

    def __init__(self, items: pa.Table, settings: Settings):
        tokenized = [
            Characters(texts).plain_words()[2:]
            for texts in [[], *iter_text_slices(items["text"])]
        ]
        self._ids = items["item_id"].to_pylist()
        self._hashes = np.concatenate([hashes for hashes, _ in tokenized])
        self._sizes = np.concatenate([np.diff(bounds) for _, bounds in tokenized])
        self._bounds = offsets(self._sizes)
        self._is_short = self._sizes < settings.least_words
        self._budgets = np.clip(
            self._sizes - settings.least_words,
            0,
            self._sizes * settings.error_percent // 100,
        )
        num_segments = np.minimum(self._budgets + 1, self._sizes)
        self._piece_items = np.repeat(np.arange(len(num_segments)), num_segments)
        idx = concat_ranges(0, num_segments)
        size = self._sizes[self._piece_items]
        count = num_segments[self._piece_items]
        self._piece_offsets = idx * size // count
        lengths = (idx + 1) * size // count - self._piece_offsets
        self._pieces = PhraseIndex(
            self._hashes, self._bounds[self._piece_items] + self._piece_offsets, lengths
        )

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        """For each text, return the closest match of every item found within its edit budget."""
        characters = Characters(texts)
        words = characters.plain_words()
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item, window_start, window_end in self._windows(words):
            pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]].tolist()
            match = closest_match(
                pattern,
                words.hashes[window_start:window_end].tolist(),
                self._budgets[item],
            )
            if match:
                edits, start, stop = match
                candidate = (
                    edits,
                    *characters.span(
                        words, text_idx, window_start + start, window_start + stop - 1
                    ),
                )
                best_matches[text_idx][item] = min(
                    candidate, best_matches[text_idx].get(item, candidate)
                )
        return [
            [(self._ids[item], self._sizes[item], *by_item[item]) for item in by_item]
            for by_item in best_matches
        ]

    def _windows(self, words: Words) -> Iterator[list[int]]:
        """Yield ``(text, item, start, end)`` word ranges around segment hits, merging overlapping ranges."""
        word_to_text = words.owners()
        for positions, segments in self._pieces.hits(words):
            texts = word_to_text[positions]
            items = self._piece_items[segments]
            anchors = positions - self._piece_offsets[segments]
            order = np.lexsort((anchors, items, texts))
            texts = texts[order]
            items = items[order]
            anchors = anchors[order]
            starts = np.maximum(anchors - self._budgets[items], words.bounds[texts])
            ends = np.minimum(
                anchors + self._sizes[items] + self._budgets[items],
                words.bounds[texts + 1],
            )
            first_hits = run_starts(texts, items, offsets(starts[1:] > ends[:-1]))
            merged = [
                texts[first_hits],
                items[first_hits],
                starts[first_hits],
                np.maximum.reduceat(ends, first_hits),
            ]
            is_eligible = ~self._is_short[items] | (
                np.diff(words.bounds)[texts] == self._sizes[items]
            )
            yield from np.column_stack(merged)[is_eligible[first_hits]].tolist()


def closest_match(
    pattern: Sequence[int], window: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, end)`` for the best match of ``pattern`` in ``window``, or None if over ``max_edits``."""
    if sum(map(set(pattern).__contains__, window)) < len(pattern) - max_edits:
        return None
    edits, end = _find_best_match_end(pattern, window)
    if edits > max_edits:
        return None
    _, length = _find_best_match_end(pattern[::-1], window[:end][::-1])
    return edits, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], window: Sequence[int]
) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any slice of the window, and the end of the first such slice.

    Bit ``i`` of ``v_pos`` or ``v_neg`` marks a vertical delta of +1 or -1 at row ``i`` in the current column of the
    distance matrix. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    v_pos = column_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(window, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & column_mask
        v_neg = h_pos << 1 & diag_zero & column_mask
        if distance < best[0]:
            best = (distance, end)
            if not distance:
                break
    return best
