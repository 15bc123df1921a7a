"""Quality filtering by weak supervision: heuristic rules vote, and their accuracies are estimated from the corpus.

No labels are needed. Spark counts how often each vote pattern occurs, and expectation-maximisation on those
counts (Dawid and Skene, 1979) estimates every rule's accuracy on good and on bad documents. Documents are then
classified by their posterior, so a rule that often disagrees with all the others cannot reject one on its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.llm.frames import unique_column_name
from itemrank.llm.text_statistics import ratio, text_counts
from itemrank.runtime import materialize

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_RULES = 13

_FIRST_ACCURACY = 0.9
# Weight of the prior as a fraction of the corpus, so its effect is independent of corpus size.
_PRIOR_SHARE = 0.002
# Pseudo-documents with all-positive votes. Without them, an entirely low-quality corpus would be partly labelled good.
_SPOTLESS_SHARE = 0.01
# For the same reason, cap the ratio of good documents with a negative vote to documents with no negative votes.
_MOST_OPPOSED_PER_UNOPPOSED = 5
_MOST_SWEEPS = 500


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes 1 if a ratio is within ``usual``, -1 if outside ``tolerable``, else abstains."""

    ratio: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, counts: Column) -> Column:
        value = ratio(counts, self.ratio)
        label = (
            F.when(value.between(*self.usual), 1)
            .when(value.between(*self.tolerable), 0)
            .otherwise(-1)
        )
        return F.when(counts["n_words"] > 0, label).otherwise(0)


RULES = (
    Rule("word_length", usual=(3, 8), tolerable=(2, 12)),
    Rule("symbols", usual=(0, 0.03), tolerable=(0, 0.15)),
    Rule("duplicate_lines", usual=(0, 0.1), tolerable=(0, 0.4)),
    Rule("repeated_words", usual=(0, 0.2), tolerable=(0, 0.5)),
    Rule("capitals", usual=(0, 0.15), tolerable=(0, 0.4)),
    Rule("digits", usual=(0, 0.05), tolerable=(0, 0.3)),
    Rule("marks", usual=(0, 0.08), tolerable=(0, 0.2)),
    Rule("letter_words", usual=(0.9, 1), tolerable=(0.7, 1)),
    Rule("short_words", usual=(0.15, 0.7), tolerable=(0.08, 0.9)),
    Rule("sentence_ends", usual=(0.02, 0.25), tolerable=(0.002, 0.5)),
    Rule("echoed_words", usual=(0, 0.05), tolerable=(0, 0.2)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's accuracy on good and on bad documents, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and each rule's log-likelihood ratios for positive and negative votes.

        The ratios are clipped at 0, so a positive vote never lowers the odds and a negative vote never raises them.
        """
        pos_llr = np.log(self.right_on_good / (1 - self.right_on_bad))
        neg_llr = np.log((1 - self.right_on_good) / self.right_on_bad)
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.maximum(pos_llr, 0),
            np.minimum(neg_llr, 0),
        )

    def posterior(self, counts: Column) -> Column:
        """Return the probability that a document with these counts is good."""
        prior, pos_llr, neg_llr = self.log_odds()
        logit = F.lit(prior)
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_llr.tolist(), neg_llr.tolist()
        ):
            logit += F.get(F.lit([neg_weight, 0.0, pos_weight]), rule.vote(counts) + 1)
        return 1 / (1 + F.exp(-logit))


def fit(counts_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the ``counts`` column. At most 3 ** len(rules) vote patterns are collected."""
    if not 0 < len(rules) <= MOST_RULES:
        raise ValueError(f"Give from 1 to {MOST_RULES} rules.")
    pattern = sum(
        (rule.vote(F.col("counts")) + 1) * 3**i for i, rule in enumerate(rules)
    )
    pattern_counts = (
        counts_df.groupBy(pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(rules)) % 3
        - 1
    )
    return expectation_maximisation(rules, votes, pattern_counts["count"].to_numpy())


def expectation_maximisation(
    rules: Sequence[Rule], votes: np.ndarray, frequencies: np.ndarray
) -> LabelModel:
    """Fit the label model to vote patterns (1 positive, -1 negative, 0 abstain).

    A pattern is initially labelled good only if it has no negative votes.
    """
    weights = np.append(frequencies / max(frequencies.sum(), 1), _SPOTLESS_SHARE)
    votes = np.vstack([votes, np.ones(len(rules), int)])
    positive = votes > 0
    negative = votes < 0
    voted = votes != 0

    def smooth_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + _PRIOR_SHARE * _FIRST_ACCURACY) / (trials + _PRIOR_SHARE)

    flagged = negative.any(axis=1)
    posterior = 1.0 - flagged
    unflagged_weight = weights[:-1][~flagged[:-1]].sum()
    for _ in range(_MOST_SWEEPS):
        good = weights * posterior
        good[flagged] *= min(
            1.0,
            _MOST_OPPOSED_PER_UNOPPOSED
            * unflagged_weight
            / max(good[flagged].sum(), 1e-12),
        )
        bad = weights - good
        model = LabelModel(
            rules,
            float(smooth_rate(good.sum(), weights.sum())),
            smooth_rate(good @ positive, good @ voted),
            smooth_rate(bad @ negative, bad @ voted),
        )
        prior, pos_llr, neg_llr = model.log_odds()
        previous = posterior
        posterior = 1 / (1 + np.exp(-(prior + positive @ pos_llr + negative @ neg_llr)))
        if np.abs(posterior - previous).max(initial=0) < 1e-9:
            break
    return model


def score_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's id, five base counts, ``base_failed``, ``kept``, posterior ``quality`` and ``objections``.

    ``base_failed`` flags texts with fewer than ``LEAST_WORDS`` words (including null and empty texts) and texts that
    are mostly repetition. These are always rejected; other rows are kept if their quality is at least ``threshold``.
    ``objections`` lists the rules that cast a negative vote. All rules abstain on texts with no words. Texts are
    never truncated, duplicate rows get the same result, ids may be null, and empty input gives empty output.
    """
    counts_df = materialize(docs.select("doc_id", text_counts().alias("counts")))
    counts = F.col("counts")
    quality = fit(counts_df, rules).posterior(counts)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote(counts) < 0, rule.ratio) for rule in rules))
    )
    return counts_df.withColumn("quality", quality).select(
        "doc_id",
        *(
            counts[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        _fails_base_checks(counts).alias("base_failed"),
        (~_fails_base_checks(counts) & (F.col("quality") >= threshold)).alias("kept"),
        "quality",
        failed_rules.alias("objections"),
    )


def keep_good(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_documents`` marks as ``kept``. Texts are scanned twice but never shuffled."""
    model = fit(docs.select(text_counts().alias("counts")), rules)
    counts_col = unique_column_name(docs, "counts")
    passes_filter = ~_fails_base_checks(F.col(counts_col)) & (
        model.posterior(F.col(counts_col)) >= threshold
    )
    return (
        docs.withColumn(counts_col, text_counts())
        .filter(passes_filter)
        .drop(counts_col)
    )


def _fails_base_checks(counts: Column) -> Column:
    word_count = counts["n_words"]
    return (word_count < LEAST_WORDS) | (
        100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * word_count
    )
