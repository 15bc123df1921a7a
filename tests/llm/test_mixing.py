"""Fitted sampling rates meet each domain's and source's target token share without running Python on executors."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from itemrank.llm.mixing import (
    UNKNOWN_DOMAIN,
    Targets,
    mix,
    compute_mixing_rates,
    train_classifier,
)
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
    spaced_words,
)


@pytest.fixture(scope="module")
def docs(spark):
    languages = ["en", "en", "en", "fr", "de"]
    sources = ["hot", "hot", "hot", "a", "b", "c", None]
    rows = [
        (i, prose(i, 20 + i % 50, languages[i % 5]), languages[i % 5], sources[i % 7])
        for i in range(2100)
    ]
    bilingual_row = (5000, f"{prose(1, 6, 'en')} {prose(2, 6, 'fr')}", None, "a")
    edge_case_rows = [
        (doc_id, text, None, "b")
        for doc_id, text in make_edge_case_rows()
        if doc_id != -6
    ]
    return documents(
        spark, [*rows, bilingual_row, *edge_case_rows], ", domain string, source string"
    )


@pytest.fixture(scope="module")
def classifier(docs):
    return train_classifier(docs.where("doc_id < 1000"), rows_per_domain=150)


def expected_tokens(rates: list) -> dict:
    totals = defaultdict(float)
    for row in rates:
        for name, share in [(row.source, 1), *row.memberships]:
            totals[name] += share * row.rate * row.tokens
    return totals


def source_share_errors(rates: list) -> list[float]:
    """Return each non-empty source's relative error against its square-root-weighted target share."""
    totals = expected_tokens(rates)
    source_tokens = Counter()
    for row in rates:
        source_tokens[row.source] += row.tokens
    scale = sum(totals[name] for name in source_tokens) / sum(
        tokens**0.5 for tokens in source_tokens.values()
    )
    return [
        abs(totals[name] / (scale * tokens**0.5) - 1)
        for name, tokens in source_tokens.items()
        if tokens
    ]


def test_mixture_matches_explicit_weights(docs, classifier):
    targets = Targets(
        {"en": 1, "fr": 2, "de": 1, "absent": 5},
        {"hot": 2, "a": 1, "b": 1},
        tokens=40_000,
    )

    rates = compute_mixing_rates(docs, classifier, targets)
    mixture = mix(docs, classifier, targets)

    rows = rates.collect()
    target_tokens = {
        "en": 10_000,
        "fr": 20_000,
        "de": 10_000,
        "hot": 20_000,
        "a": 10_000,
        "b": 10_000,
        "c": 0,
        None: 0,
    }
    assert expected_tokens(rows) == pytest.approx(target_tokens, abs=40)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.tokens for row in rows) == pytest.approx(
        40_000, rel=0.06
    )
    assert mixture.columns == docs.columns
    assert collect_row_counts(mixture, "doc_id") == Counter(
        (row.doc_id,) for row in rows for _ in range(row.copies)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_query_plan(rates) + get_query_plan(mixture),
    )


def test_default_weights_are_square_roots_and_memberships_are_soft(docs, classifier):
    rows = compute_mixing_rates(docs, classifier, Targets(most_copies=1)).collect()

    true_domains = {
        row.doc_id: row.domain
        for row in docs.where("doc_id BETWEEN 1000 AND 2099").collect()
    }
    assert sum(
        row.domain == true_domains.get(row.doc_id) for row in rows
    ) >= 0.99 * len(true_domains)
    assert Counter((row.doc_id, row.tokens) for row in rows) == Counter(
        (row.doc_id, len(spaced_words(row.text))) for row in docs.collect()
    )
    [memberships] = (dict(row.memberships) for row in rows if row.doc_id == 5000)
    assert min(memberships["en"], memberships["fr"]) > 10 * memberships["de"] and sum(
        memberships.values()
    ) == pytest.approx(1)
    assert all(row.copies <= 1 and (row.rate > 0) == (row.tokens > 0) for row in rows)

    assert source_share_errors(rows) == pytest.approx([0] * 5, abs=0.001)


@pytest.mark.parametrize("most_copies", [1, 4])
def test_high_cardinality_sources_meet_target_shares(spark, classifier, most_copies):
    sizes = {"hot": 1500, None: 3, "": 2} | {f"site{i}": 1 + i % 3 for i in range(300)}
    sources = [name for name, size in sizes.items() for _ in range(4 * size)]
    rows = [
        (i, prose(i, 30, ["en", "en", "fr", "de"][i % 4]), name)
        for i, name in enumerate(sources)
    ]
    df = documents(spark, [*rows, (-1, "", "wordless")], ", source string")

    rates = compute_mixing_rates(
        df, classifier, Targets(most_copies=most_copies)
    ).collect()

    errors = source_share_errors(rates)
    totals = expected_tokens(rates)
    assert len(errors) == len(sizes) and max(errors) <= 0.001
    assert totals["en"] / totals["fr"] == pytest.approx(2**0.5, rel=0.01)
    assert len(rates) == len(rows) + 1 and all(
        0 <= row.rate <= most_copies for row in rates
    )


def test_source_smaller_than_tolerance_meets_target_share(spark):
    rows = [(i, prose(i, 16 if i else 1), None, f"site{i}") for i in range(3000)]
    df = documents(spark, rows, ", domain string, source string")

    rates = compute_mixing_rates(
        df, train_classifier(df), Targets(most_copies=1)
    ).collect()

    assert {row.doc_id: row.rate for row in rates} == pytest.approx(
        {0: 1} | dict.fromkeys(range(1, 3000), 0.25), 0.001
    )


def test_rates_are_capped_for_infeasible_targets(docs, classifier):
    rates = compute_mixing_rates(docs, classifier, Targets(tokens=1e9, most_copies=2))
    assert collect_row_counts(rates.where("tokens > 0"), "rate", "copies").keys() == {
        (2.0, 2)
    }


def test_unlabelled_corpus_falls_back_to_unknown_domain(spark):
    unlabelled = documents(spark, make_edge_case_rows()).withColumns(
        {"domain": F.lit(None), "source": F.lit(None)}
    )

    rates = compute_mixing_rates(unlabelled, train_classifier(unlabelled))

    assert collect_row_counts(rates, "domain", "copies") == {
        (UNKNOWN_DOMAIN, 1): 10,
        (UNKNOWN_DOMAIN, 0): 4,
    }
