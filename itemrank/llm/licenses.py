"""Detect license texts and notices in documents by patience alignment against templates.

An index of template bigrams locates candidate windows. In each window, words that are unique in both the passage
and the template serve as anchors. The longest increasing subsequence of anchors is kept, and the gaps between them
are aligned the same way. Filled-in names, dates and addresses do not affect the alignment of surrounding words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.llm.frames import per_text
from itemrank.llm.license_templates import (
    CATEGORIES,
    RIGHTS_RESERVED,
    TEMPLATES,
    Template,
)
from itemrank.llm.text import Characters, PhraseIndex, Words, concat_ranges, run_starts

_FINDING = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, coverage: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, license, category, coverage, findings)`` for every row, without shuffling the texts.

    A passage is a finding if at least ``coverage`` of a template's words align with it, ignoring case and
    punctuation. When findings overlap, the one with the most aligned words is kept. ``findings`` lists them in
    document order with half-open code point ranges. The other columns come from the most restrictive finding, with
    ties going to the earliest; "all rights reserved" is chosen only if no other license is found.

    If there are no findings, as for null or empty text, the list is empty and those columns are null. Texts are
    never truncated, duplicate rows get the same result, ids may be null, and empty input returns an empty result.
    """
    findings = per_text(TemplateIndex(templates, coverage).findings, pa.list_(_FINDING))

    def precedence_key(finding, pos):
        restrictiveness = F.array_position(F.lit(list(CATEGORIES)), finding["category"])
        return F.struct(
            finding["license"] != RIGHTS_RESERVED.license,
            restrictiveness,
            -pos,
            finding.alias("finding"),
        )

    scanned = docs.select("doc_id", findings.alias("findings"))
    classified = scanned.withColumn(
        "main", F.array_max(F.transform("findings", precedence_key))["finding"]
    )
    return classified.select(
        "doc_id", "main.license", "main.category", "main.coverage", "findings"
    )


class _Match(NamedTuple):
    aligned: int
    coverage: float
    template: int
    first: int
    last: int


class TemplateIndex:
    """License templates stored as word hashes, with a bigram index for candidate lookup."""

    def __init__(self, templates: Sequence[Template], coverage: float):
        self._names = [(template.license, template.category) for template in templates]
        self._coverage = coverage
        words = Characters([template.text for template in templates]).plain_words()
        self._sizes = np.diff(words.bounds)
        self._words = _word_lists(words)
        if self._sizes.min(initial=2) < 2:
            raise ValueError("A template needs at least two words.")
        required = Characters(
            [template.required for template in templates]
        ).plain_words()
        self._required = [set(hashes) for hashes in _word_lists(required)]
        self._pair_templates = np.repeat(np.arange(len(templates)), self._sizes - 1)
        self._pair_offsets = concat_ranges(0, self._sizes - 1)
        starts = words.bounds[self._pair_templates] + self._pair_offsets
        self._pairs = PhraseIndex(words.hashes, starts, np.full(len(starts), 2))

    def findings(self, texts: list[str]) -> list[list[tuple]]:
        characters = Characters(texts)
        words = characters.plain_words()
        matches = [
            (match, text_id)
            for text_id, *window in self._windows(words)
            if (match := self._align(words, *window))
        ]
        is_covered = np.zeros(len(words.hashes), bool)
        findings_by_text: list[list[tuple]] = [[] for _ in texts]
        for match, text_id in sorted(
            matches, key=lambda pair: (-pair[0].aligned, -pair[0].coverage, pair[0])
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                span = characters.span(words, text_id, match.first, match.last)
                findings_by_text[text_id].append(
                    (*self._names[match.template], match.coverage, *span)
                )
        return [
            sorted(text_findings, key=lambda finding: finding[-1])
            for text_findings in findings_by_text
        ]

    def _windows(self, words: Words) -> Iterator[list[int]]:
        """Yield candidate windows ``(text_id, template_id, start, end)`` supported by enough bigram matches."""
        word_text_ids = words.owners()
        for positions, bigram_ids in self._pairs.hits(words):
            text_ids = word_text_ids[positions]
            template_ids = self._pair_templates[bigram_ids]
            estimated_starts = positions - self._pair_offsets[bigram_ids]
            order = np.lexsort((text_ids, estimated_starts, template_ids))
            text_ids = text_ids[order]
            template_ids = template_ids[order]
            estimated_starts = estimated_starts[order]
            sizes = self._sizes[template_ids]
            tolerance = sizes // 3 + 1
            keys = (template_ids << 40) + estimated_starts
            support = np.searchsorted(
                keys, keys + tolerance, side="right"
            ) - np.searchsorted(keys, keys - tolerance)
            # Each missing word breaks two bigrams. Allow insertions to break half of the remaining ones.
            has_support = 2 * support >= (2 * self._coverage - 1) * sizes - 1
            unique_indices = run_starts(keys, text_ids)
            # Also try without padding: a notice between two copies of itself has no unique word in the padded window.
            for padding in (tolerance, 0):
                starts = np.maximum(estimated_starts - padding, words.bounds[text_ids])
                ends = np.minimum(
                    estimated_starts + sizes + padding, words.bounds[text_ids + 1]
                )
                yield from np.column_stack([text_ids, template_ids, starts, ends])[
                    unique_indices[has_support[unique_indices]]
                ].tolist()

    def _align(
        self, words: Words, template_id: int, start: int, end: int
    ) -> _Match | None:
        passage = words.hashes[start:end].tolist()
        template_words = self._words[template_id]
        required = self._required[template_id]
        if not required.issubset(passage):
            return None
        pairs = patience_alignment(passage, template_words)
        coverage = len(pairs) / len(template_words)
        if (
            not pairs
            or coverage < self._coverage
            or not required.issubset(passage[pos] for pos, _ in pairs)
        ):
            return None
        return _Match(
            len(pairs), coverage, template_id, start + pairs[0][0], start + pairs[-1][0]
        )


def _word_lists(words: Words) -> list[list[int]]:
    return [
        words.hashes[start:end].tolist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


def patience_alignment(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return the ``(text, template)`` positions of aligned words, in increasing order in both sequences."""
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        # Matching words adjacent to an aligned word need not be unique. The text boundaries have no such neighbour.
        while (
            0 < text_start < text_end
            and template_start < template_end
            and text[text_start] == template[template_start]
        ):
            pairs.append((text_start, template_start))
            text_start = text_start + 1
            template_start = template_start + 1
        while (
            text_start < text_end < len(text)
            and template_start < template_end
            and text[text_end - 1] == template[template_end - 1]
        ):
            text_end = text_end - 1
            template_end = template_end - 1
            pairs.append((text_end, template_end))
        if text_start == text_end or template_start == template_end:
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_start, text_end
        ), _unique_word_positions(template, template_start, template_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_start - 1, template_start - 1),
                *anchors,
                (text_end, template_end),
            ]
            gaps += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def _unique_word_positions(words: Sequence, start: int, end: int) -> dict:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    backpointers: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        backpointers[pile + 1 : pile + 2] = [(pair, backpointers[pile])]
    subsequence, node = [], backpointers[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
