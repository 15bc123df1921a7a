"""Language-agnostic, document-level statistics for assessing text quality."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from itemrank.llm.frames import per_text
from itemrank.llm.text import ASCII_WHITESPACE, Characters, Words, hash_ngrams

COUNTS = {
    "n_words": "runs of characters other than ASCII blanks",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_marks": "ASCII punctuation, symbols included",
    "n_letter_words": "words that begin or end with a letter",
    "n_short_words": "such words of at most three characters",
    "n_sentence_ends": "words that end with one of SENTENCE_ENDS",
    "n_echoed_words": "words that equal the word before",
}
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?。！？।؟"

# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "letter_words": ("n_letter_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "sentence_ends": ("n_sentence_ends", "n_words"),
    "echoed_words": ("n_echoed_words", "n_words"),
}


def text_counts() -> Column:
    """Return a struct of the ``COUNTS`` for the ``text`` column. All counts are zero for null text."""
    return per_text(_compute_counts, pa.struct([(name, pa.int64()) for name in COUNTS]))


def ratio(counts: Column, name: str) -> Column:
    """Compute the named ratio in ``RATIOS`` from a struct of counts, returning zero when the denominator is zero."""
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _compute_counts(texts: list[str]) -> pa.Array:
    characters = Characters(texts)
    alphabet = characters.alphabet
    words = characters.spaced_words()
    text_ids = words.owners()
    lengths = words.ends - words.starts
    first_chars = characters.codes[words.starts]
    last_chars = characters.codes[words.ends - 1]

    def build_char_mask(chars: str) -> np.ndarray:
        return np.isin(
            alphabet.view(np.uint32), [ord(character) for character in chars]
        )

    char_masks = {
        "n_symbols": build_char_mask(SYMBOLS),
        "n_capitals": np.strings.isupper(alphabet),
        "n_digits": np.strings.isdigit(alphabet),
        "n_marks": build_char_mask(string.punctuation),
    }
    matched_indices = np.flatnonzero(
        characters.mapped(np.logical_or.reduce(list(char_masks.values())))
    )
    counts = {
        name: np.diff(
            np.searchsorted(
                matched_indices[mask[characters.codes[matched_indices]]],
                characters.bounds,
            )
        )
        for name, mask in char_masks.items()
    }
    is_letter = np.strings.isalpha(alphabet)
    is_letter_word = is_letter[first_chars] | is_letter[last_chars]
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(ASCII_WHITESPACE)]
        for text in texts
    ]
    counts |= {
        "n_words": np.diff(words.bounds),
        "word_chars": words.per_text(lengths),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.per_text(_in_repeated_window(words, text_ids)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_letter_words": words.per_text(is_letter_word),
        "n_short_words": words.per_text(is_letter_word & (lengths <= 3)),
        "n_sentence_ends": words.per_text(build_char_mask(SENTENCE_ENDS)[last_chars]),
        "n_echoed_words": np.bincount(
            text_ids[1:][repeats_previous], minlength=len(texts)
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], list(COUNTS)
    )


def _in_repeated_window(words: Words, text_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    keys = hash_ngrams(words.hashes, 3)[starts] + text_ids[starts].view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    in_repeated_trigram = np.zeros(len(text_ids), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return in_repeated_trigram
