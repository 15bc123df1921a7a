"""Vectorised tokenisation and phrase matching agree with plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from itemrank.llm.text import Characters, PhraseIndex, iter_text_slices
from tests.llm.corpus import spaced_words

TEXTS = st.lists(st.text("aAbéÉ1\x00 \n\t. 😀漢", max_size=25), max_size=6)


def extract_words_by_span(texts, characters, words) -> list[list[str]]:
    return [
        [
            text[slice(*characters.span(words, text_idx, word_idx, word_idx))]
            for word_idx in range(*words.bounds[text_idx : text_idx + 2])
        ]
        for text_idx, text in enumerate(texts)
    ]


def assert_hashes_match_spellings(words, spellings: list[str]):
    pairs = set(zip(words.hashes.tolist(), spellings, strict=True))
    assert len(pairs) == len(set(spellings)) == len(set(words.hashes.tolist()))


@settings(deadline=None)
@given(TEXTS)
def test_spaced_words_ignore_only_ascii_case(texts):
    characters = Characters(texts)
    words = characters.spaced_words(lower_ascii=True)
    expected = [spaced_words(text) for text in texts]

    assert extract_words_by_span(texts, characters, words) == expected
    assert_hashes_match_spellings(
        words, [word.encode().lower() for text_words in expected for word in text_words]
    )


@settings(deadline=None)
@given(TEXTS)
def test_plain_words_ignore_case_and_punctuation(texts):
    characters = Characters(texts)
    words = characters.plain_words()
    expected = [re.findall("漢|[aAbéÉ1]+", text) for text in texts]

    assert extract_words_by_span(texts, characters, words) == expected
    assert_hashes_match_spellings(
        words, [word.lower() for text_words in expected for word in text_words]
    )


def test_phrase_matches_do_not_cross_text_or_batch_boundaries():
    phrases = Characters(["a b a b c"]).plain_words()
    index = PhraseIndex(phrases.hashes, np.array([0, 2, 2]), np.array([2, 2, 3]))

    batches = list(
        index.hits(Characters(["a b c a", "b", "a b"]).plain_words(), at_once=2)
    )

    assert [sorted(zip(*batch)) for batch in batches] == [
        [(0, 0), (0, 1), (0, 2)],
        [(5, 0), (5, 1)],
    ]


def test_handles_nulls_and_invalid_utf8():
    # The invalid UTF-8 byte is deliberate test data.
    assert list(iter_text_slices(pa.array([None, b"a\xffb"]).view(pa.string()))) == [
        ["", "a�b"]
    ]
