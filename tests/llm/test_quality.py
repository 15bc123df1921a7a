"""Text statistics match a plain Python reference, and both quality models separate synthetic junk from prose."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from itemrank.llm import quality_rules
from itemrank.llm.quality_classifier import (
    FourierMap,
    Settings,
    fit,
    fit_isotonic,
    score_quality,
)
from itemrank.llm.quality_rules import RULES, Rule
from itemrank.runtime import create_literal_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
    spaced_words,
)


def junk(seed: int) -> str:
    words = prose(seed).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def make_mixed_quality_rows() -> list[tuple]:
    return [
        (doc_id, junk(doc_id) if doc_id % 5 == 0 else prose(doc_id))
        for doc_id in range(300)
    ]


def base_counts(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * repeated_word_count > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                "a b c\n\n \n \na b c\r\na b c\n<é>",
                "a a a a",
                "b c",
                "a b c",
                "A b c a b c",
            ]
        ),
    ]

    scored = quality_rules.score_documents(documents(spark, rows))

    assert collect_row_counts(scored, *scored.columns[:7]) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    assert scored.filter(
        "(base_failed AND kept) OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.6, 0.97])
    specificity = np.array([0.6, 0.9, 0.8, 0.55, 0.7])
    is_good = rng.random((200_000, 1)) < 0.8
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, sensitivity, specificity
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )

    model = quality_rules.expectation_maximisation(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )

    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert np.r_[model.right_on_good, model.right_on_bad] == pytest.approx(
        np.r_[sensitivity, specificity], abs=0.02
    )


def test_filters_junk_and_outvotes_noisy_rule(spark):
    noisy_rule = Rule("word_length", usual=(0, 5.5), tolerable=(0, 5.5))
    docs = documents(spark, [*make_mixed_quality_rows(), (None, prose(1)), (-1, None)])

    scored = quality_rules.score_documents(docs, [*RULES, noisy_rule])
    filtered = quality_rules.keep_good(docs, [*RULES, noisy_rule])

    expected = Counter([(None,), *((doc_id,) for doc_id in range(300) if doc_id % 5)])
    assert scored.filter("kept AND size(objections) > 0").count() > 20
    assert (
        collect_row_counts(scored.filter("kept"), "doc_id")
        == collect_row_counts(filtered, "doc_id")
        == expected
    )
    assert filtered.columns == docs.columns


def test_keeps_all_clean_corpus_and_drops_all_junk_corpus(spark):
    for make_text, expected_count in ((prose, 60), (junk, 0)):
        assert (
            quality_rules.keep_good(
                documents(spark, [(seed, make_text(seed)) for seed in range(60)])
            ).count()
            == expected_count
        )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))

    features = FourierMap.draw(np.ones(4), Settings(features=20_000, bandwidth=2))(
        pa.array(list(points))
    )[:, :-1]

    squared_distances = np.square(points[:, None] - points).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.04
    )


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    points = np.random.default_rng(1).normal(size=(500, 13))
    labels = (np.abs(points[:, 0]) < 0.7).astype(float)
    examples = create_literal_df(
        spark, zip(points, labels), "statistics array<double>, label double"
    ).repartition(5)

    model = fit(examples, Settings(features=40))

    features = model.features(pa.array(list(points)))
    expected_weights = np.linalg.solve(
        features.T @ features + Settings.ridge * np.eye(41), features.T @ labels
    )
    assert model.weights == pytest.approx(expected_weights)
    assert np.all(np.diff(model.probabilities) >= 0)


def test_isotonic_regression_pools_violators_by_weight():
    centres, levels = fit_isotonic(
        np.arange(4.0), np.array([0.1, 0.9, 0.1, 1.0]), np.array([1.0, 1.0, 3.0, 1.0])
    )
    assert (centres, levels) == (
        pytest.approx([0, 1.75, 3]),
        pytest.approx([0.1, 0.3, 1]),
    )


def test_unlabelled_documents_are_classified(spark):
    label_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(150)]
    labels = create_literal_df(
        spark,
        [*label_rows, *label_rows[:9], (None, 1), (151, None), (9999, 0)],
        "doc_id bigint, quality int",
    )

    scored = score_quality(
        documents(spark, make_mixed_quality_rows() + make_edge_case_rows()), labels
    ).collect()

    assert len(scored) == 300 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all(
        row.predicted == (row.doc_id % 5 > 0)
        for row in scored
        if row.doc_id in range(150, 300)
    )
    assert len({row.score for row in scored if row.doc_id in (-1, -2)}) == 1


def test_scores_default_to_one_half_without_labels(spark):
    scored = score_quality(
        documents(spark, make_edge_case_rows()),
        create_literal_df(spark, [], "doc_id bigint, quality int"),
    )
    assert collect_row_counts(scored, "score") == {(0.5,): len(make_edge_case_rows())}
