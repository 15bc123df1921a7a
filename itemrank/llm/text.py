"""Vectorized tokenization of a slice of texts into flat arrays of characters, words and word n-grams.

Words and n-grams are compared by 64-bit hashes. Memory scales with the slice, which is small unless one text is huge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_SLICE_BYTES = 2**18
_SLICE_ROWS = 256
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Code point ranges of scripts written without spaces: Thai and Lao, kana, and CJK ideographs.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)


def iter_text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield CPU-cache-sized batches of whole texts. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    texts, n_bytes = [], 0
    for value in column.cast(pa.large_binary()).to_pylist():
        encoded = value or b""
        texts.append(encoded.decode(errors="replace"))
        n_bytes += len(encoded)
        if n_bytes >= _SLICE_BYTES or len(texts) == _SLICE_ROWS:
            yield texts
            texts, n_bytes = [], 0
    if texts:
        yield texts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the prefix sums of ``lengths``: the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.searchsorted(sorted_keys, values)
    matched_indices = np.flatnonzero(sorted_keys.take(positions, mode="clip") == values)
    return matched_indices, positions[matched_indices]


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, length):
        combined *= _NGRAM_HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return combined


class Words(NamedTuple):
    """Character spans and hashes of words. Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(offsets(values)[self.bounds])


class Characters:
    """Concatenated code points of texts, each followed by a newline. Text ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = offsets([len(text) + 1 for text in texts])
        self.alphabet = np.arange(
            self.codes.max(initial=127) + 1, dtype=np.uint32
        ).view("U1")

    def mapped(self, table: np.ndarray) -> np.ndarray:
        """Map each character through a lookup table aligned with ``alphabet``."""
        return table.take(self.codes, mode="clip")

    def lowered(self, mask: np.ndarray) -> np.ndarray:
        """Return lowercased code points, with zero for characters excluded by ``mask`` (aligned with ``alphabet``)."""
        table = np.where(mask, self.alphabet.view(np.uint32), np.uint32(0))
        uppercase_codes = np.flatnonzero(np.strings.isupper(self.alphabet) & mask)
        table[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes.tolist()
        ]
        return self.mapped(table)

    def spaced_words(self, lower_ascii: bool = False) -> Words:
        """Tokenize on ``ASCII_WHITESPACE``."""
        codes = self.codes
        is_word_char = (codes != ord(" ")) & (codes - ord("\t") > ord("\r") - ord("\t"))
        if lower_ascii:
            codes = codes | (codes - ord("A") < 26).view(np.uint8) * np.uint8(32)
        return self._words(codes, is_word_char, is_word_char)

    def plain_words(self) -> Words:
        """Tokenize into lowercased alphanumeric words. In scripts without spaces, each character is a word."""
        codes = self.lowered(np.strings.isalnum(self.alphabet))
        is_word_char = can_merge = codes != 0
        for start, end in _UNSPACED_SCRIPTS:
            if start < len(self.alphabet):
                can_merge = can_merge & ((codes < start) | (codes >= end))
        return self._words(codes, is_word_char, can_merge)

    def span(
        self, words: Words, text_id: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the code point range from ``first_word`` through ``last_word``, relative to the start of the text."""
        return int(words.starts[first_word] - self.bounds[text_id]), int(
            words.ends[last_word] - self.bounds[text_id]
        )

    def _words(
        self, codes: np.ndarray, is_word_char: np.ndarray, can_merge: np.ndarray
    ) -> Words:
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~(can_merge[:-1] & can_merge[1:])
        starts = np.flatnonzero(is_word_char & is_boundary[:-1])
        ends = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
        return Words(
            starts,
            ends,
            _word_hashes(codes, is_word_char, starts, ends),
            np.searchsorted(starts, self.bounds),
        )


def _word_hashes(
    codes: np.ndarray, is_word_char: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word by summing one term per 8-byte chunk of its low bytes and one per code point above 255."""
    low_bytes = np.zeros(len(codes) + 8, np.uint8)
    low_bytes[:-8] = codes
    chunks = np.ndarray(len(codes), "<u8", low_bytes, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (chunks[positions] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * _NGRAM_HASH_MULTIPLIER
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_ids] - 1) >> 3
    word_ids = np.repeat(long_word_ids, n_extra_chunks)
    positions = starts[word_ids] + 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(hashes, word_ids, hash_chunks(positions, ends[word_ids] - positions))
    positions = np.flatnonzero((codes > 255) & is_word_char)
    word_ids = np.searchsorted(ends, positions, side="right")
    np.add.at(
        hashes,
        word_ids,
        mix64((ends[word_ids] - positions << 32 | codes[positions]).view(np.uint64)),
    )
    return hashes


class PhraseIndex:
    """Index for finding all occurrences of many short phrases, each given as a range in an array of word hashes."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        keys = np.zeros(len(starts), np.uint64)
        self._lengths = sorted(set(lengths.tolist()))
        for length in self._lengths:
            keys[lengths == length] = hash_ngrams(hashes, length)[
                starts[lengths == length]
            ]
        self._phrases = np.argsort(keys, kind="stable")
        self._keys = keys[self._phrases]
        # Prefilter with a sparse bitmap of the keys' high bits so that most n-grams skip the binary search.
        self._shift = 58 - min(len(keys).bit_length(), 18)
        self._possible = np.zeros(2 ** (64 - self._shift), bool)
        self._possible[keys >> self._shift] = True

    def hits(
        self, words: Words, at_once: int = 2**20
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first-word and phrase indices of matches in batches of about ``at_once``, keeping texts whole."""
        text_ids = words.owners()
        positions = [np.zeros(0, np.int64)]
        keys = [np.zeros(0, np.uint64)]
        for length in self._lengths:
            ngram_hashes = hash_ngrams(words.hashes, length)
            candidates = np.flatnonzero(
                self._possible[(ngram_hashes >> self._shift).view(np.int64)]
            )
            positions.append(
                candidates[text_ids[candidates] == text_ids[candidates + length - 1]]
            )
            keys.append(ngram_hashes[positions[-1]])
        positions = np.concatenate(positions)
        keys = np.concatenate(keys)
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - key_starts
        batch_ids = (np.cumsum(np.bincount(text_ids[positions], counts)) // at_once)[
            text_ids[positions]
        ]
        for batch_id in np.unique(batch_ids[counts > 0]):
            in_batch = batch_ids == batch_id
            yield np.repeat(positions[in_batch], counts[in_batch]), self._phrases[
                concat_ranges(key_starts[in_batch], counts[in_batch])
            ]
