"""Resample a corpus so that its tokens divide among domains and sources as wanted. Only built-in functions run.

A document's source is known, but its domain is not: a naive Bayes classifier, learned from a labelled table, gives
it a soft membership in each. Every document then gets a rate, its expected number of copies. The rates minimise the
squared misses of the expected token totals by projected gradient descent, at one pass over the memberships per step.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.llm.frames import (
    WHITESPACE_PATTERN,
    count_by_class,
    document_key,
    join_decisions,
    alias_columns,
    stratified_sample,
    uniform,
)
from itemrank.operators.joins import lookup_join
from itemrank.runtime import (
    materialize,
    release,
    create_literal_df,
    repartition_for_compute,
)

UNKNOWN_DOMAIN = "unknown"

_WORD_BUCKETS = 2**15
_SMOOTHING = 0.1
# Each document belongs to the domains and to one source, so steps below 1 converge.
_STEP = 0.8


@dataclass(frozen=True)
class Targets:
    """What the mixture should look like.

    ``domains`` and ``sources`` are weights by name, and what they leave out gets none. Where they are not given,
    weights follow the tokens on hand raised to ``flattening``: 1 keeps the shares and 0 evens them. Every source
    has a target of its own, however many there are, and so has the null source.

    ``tokens`` is the size of the mixture. By default it is that of the corpus, or less if the scarcest documents
    would need more than ``most_copies``, so one tiny source can make it much smaller. The fit ends when no domain
    misses by more than ``tolerance`` of the size and no source by more than ``tolerance`` of its own target, when
    targets that cannot be met come no closer, or after ``most_steps``.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str, float] | None = None
    flattening: float = 0.5
    tokens: float | None = None
    most_copies: float = 4.0
    tolerance: float = 0.0005
    most_steps: int = 100
    seed: int = 0


@dataclass(frozen=True)
class DomainClassifier:
    """``likelihoods`` has a row per word bucket, with the bucket's log-probability in domain ``i`` as ``d<i>``."""

    domains: Sequence[str]
    likelihoods: DataFrame


def train_classifier(
    labelled: DataFrame, rows_per_domain: int = 2_000
) -> DomainClassifier:
    """Learn from at most ``rows_per_domain`` rows of each domain of ``(doc_id, text, domain)``.

    Rows with a null domain are ignored. If none is left, there is the one domain ``UNKNOWN_DOMAIN``.
    """
    labelled = labelled.select("doc_id", "text", F.col("domain").cast("string"))
    sizes = count_by_class(labelled, "domain") or {UNKNOWN_DOMAIN: 1}
    sample = repartition_for_compute(
        stratified_sample(labelled, "domain", sizes, rows_per_domain)
    )
    words = sample.select("domain", F.explode(_words()).alias("word")).filter(
        F.col("word") != ""
    )
    columns = {f"d{place}": domain for place, domain in enumerate(sizes)}
    per_domain = [
        F.count_if(F.col("domain") == domain).alias(name)
        for name, domain in columns.items()
    ]
    counts = materialize(words.groupBy(_word_bucket().alias("bucket")).agg(*per_domain))
    totals = counts.agg(*map(F.sum, columns)).first()
    shares = {name: F.col(name) / (total or 1) for name, total in zip(columns, totals)}
    smoothed = {
        name: F.log((1 - _SMOOTHING) * share + _SMOOTHING / _WORD_BUCKETS)
        for name, share in shares.items()
    }
    return DomainClassifier(
        list(sizes), counts.select("bucket", *alias_columns(smoothed))
    )


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, targets: Targets = Targets()
) -> DataFrame:
    """``(doc_id, source, tokens, domain, memberships, rate, copies)`` for every row of ``(doc_id, text, source)``.

    Tokens are blank-separated words. ``memberships`` lists each domain's posterior, and ``domain`` is the likeliest,
    the first of equals. ``copies`` is the rate rounded up or down by a hash of the row, so reruns agree.

    A null or wordless text belongs to all domains alike and has rate 0. Repeated rows each count and get the same
    result, ids and sources may be null, texts of any length are read whole, and no rows give no rows.
    """
    rated = _with_sampling_rates(docs, classifier, targets)
    names = F.lit(list(classifier.domains))
    likeliest = F.get(
        names, (F.array_position("posterior", F.array_max("posterior")) - 1).cast("int")
    )
    memberships = F.arrays_zip(names.alias("domain"), F.col("posterior").alias("share"))
    return rated.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "doc_id",
        "source",
        "tokens",
        likeliest.alias("domain"),
        memberships.alias("memberships"),
        "rate",
        "copies",
    )


def mix(
    docs: DataFrame, classifier: DomainClassifier, targets: Targets = Targets()
) -> DataFrame:
    """The mixture itself: every row as many times as ``mixing_rates`` gives it copies."""
    source = F.xxhash64(F.col("source").cast("string"))
    drawn = _with_sampling_rates(docs, classifier, targets).filter(F.col("copies") > 0)
    decisions = materialize(
        drawn.select(*document_key(), source.alias("source_hash"), "copies")
    )
    joined = join_decisions(
        docs, decisions, "inner", document_key() | {"source_hash": source}
    )
    decision = joined.columns[-1]
    return joined.withColumn(
        decision, F.explode(F.sequence(F.lit(1), F.col(decision)["copies"]))
    ).drop(decision)


def _words() -> Column:
    return F.split(
        F.coalesce(F.col("text").cast("string"), F.lit("")), WHITESPACE_PATTERN
    )


def _word_bucket() -> Column:
    return F.when(F.col("word") != "", F.xxhash64("word").bitwiseAND(_WORD_BUCKETS - 1))


def _compute_memberships(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """``(doc_id, text_hash, source, repeats, tokens, posterior)`` per distinct row.

    A document's words are summed up in the task that split them, so only that sum is shuffled.
    """
    key = [*document_key(), "source"]
    columns = classifier.likelihoods.columns[1:]
    split = docs.select(
        *alias_columns(document_key()),
        F.col("source").cast("string"),
        _words().alias("words"),
    )
    words = split.select(
        *key, F.posexplode_outer("words").alias("place", "word")
    ).withColumn("bucket", _word_bucket())
    # The classifier has at most _WORD_BUCKETS rows.
    weighed = words.join(F.broadcast(classifier.likelihoods), "bucket", "left")
    summed = weighed.groupBy(*key).agg(
        F.count_if(F.col("place") == 0).alias("repeats"),
        F.count("bucket").alias("words"),
        *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in columns),
    )
    tokens = (F.col("words") / F.col("repeats")).cast("long")
    # Words are far from independent. Letting n of them count as √n keeps a mixed text's membership mixed.
    damping = F.col("repeats") * F.sqrt(F.greatest(tokens, F.lit(1)))
    peaked = summed.withColumn("peak", F.array_max(F.array(*columns)))
    odds = F.array(
        *(F.exp((F.col(name) - F.col("peak")) / damping) for name in columns)
    )
    weighted = peaked.select(
        *key, "repeats", tokens.alias("tokens"), odds.alias("odds")
    )
    totalled = weighted.withColumn(
        "total", F.aggregate("odds", F.lit(0.0), lambda total, value: total + value)
    )
    posterior = F.transform("odds", lambda value: value / F.col("total"))
    return totalled.select(*key, "repeats", "tokens", posterior.alias("posterior"))


def _with_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, targets: Targets
) -> DataFrame:
    members = materialize(_compute_memberships(docs, classifier)).withColumn(
        "source_key", _source_key()
    )
    rated = _fit_rates(members, classifier.domains, targets)
    draw = uniform(F.lit("mixing"), F.lit(targets.seed), *document_key())
    return rated.withColumn("copies", F.floor(F.col("rate") + draw))


def _source_key() -> Column:
    """A join key that is never null and tells the null source from every name, even the empty one."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _fit_rates(
    members: DataFrame, domains: Sequence[str], targets: Targets
) -> DataFrame:
    """Add ``rate`` by descending on the sum of ``(expected - wanted)² / supply`` over all domains and sources.

    There may be as many sources as documents, so their targets and steps stay in a table with a row for each.
    """
    columns = [f"d{place}" for place in range(len(domains))]
    domain_totals = [F.coalesce(F.sum(name), F.lit(0.0)) for name in columns]
    unmixed = _expected_tokens(
        members.withColumn("rate", F.lit(1.0)), columns
    ).withColumnRenamed("expected", "supply")
    stored = materialize(_with_source_weights(unmixed, targets))
    scarcity = F.try_divide("weight", "supply")
    *supply, weight, scarcest = stored.agg(
        *domain_totals, F.sum("weight"), F.max(scarcity)
    ).first()
    on_hand, weight = sum(supply), weight or 1
    if not on_hand:
        release(stored)
        return members.withColumn("rate", F.lit(0.0))
    by_domain = _target_shares(domains, supply, targets.domains, targets.flattening)
    lift = _max_upsampling_factor(by_domain, supply) * max(
        1.0, scarcest * on_hand / weight
    )
    size = (
        on_hand * min(1.0, targets.most_copies / lift)
        if targets.tokens is None
        else targets.tokens
    )
    wanted = [size * share for share in by_domain]

    start = min(size / on_hand, targets.most_copies)
    expected, steps = [start * tokens for tokens in supply], []
    sources = stored.withColumns(
        {
            "wanted": F.col("weight") * (size / weight),
            "expected": F.col("supply") * start,
            "source_steps": F.array().cast("array<double>"),
        }
    )
    [miss] = sources.agg(_max_source_deviation("wanted", start)).first()
    tolerance = targets.tolerance
    while len(steps) < targets.most_steps and (
        miss > tolerance or _max_abs_difference(expected, wanted) > tolerance * size
    ):
        steps.append(
            [
                _STEP * (have - want) / max(tokens, 1)
                for have, want, tokens in zip(expected, wanted, supply)
            ]
        )
        stepped = _append_source_gradients(sources)
        totals = _expected_tokens(
            _replay_gradient_steps(members, stepped, start, steps, targets.most_copies),
            columns,
        )
        sources = materialize(stepped.join(totals, "source_key"))
        release(stored)
        stored, previous = sources, expected
        distances = (
            _max_source_deviation(other, start) for other in ("wanted", "previous")
        )
        *expected, miss, moved = sources.agg(*domain_totals, *distances).first()
        if (
            moved <= tolerance / 20
            and _max_abs_difference(expected, previous) <= tolerance * size / 20
        ):
            break
    return _replay_gradient_steps(members, sources, start, steps, targets.most_copies)


def _with_source_weights(sources: DataFrame, targets: Targets) -> DataFrame:
    """Add each source's ``weight``, which is 0 unless it has at least a token on hand."""
    weight = F.pow("supply", F.lit(targets.flattening))
    if targets.sources is not None:
        weights = [(name, float(value)) for name, value in targets.sources.items()]
        if any(value < 0 for _, value in weights):
            raise ValueError("A target weight cannot be negative.")
        given = create_literal_df(
            sources.sparkSession, weights, "source string, weight double"
        )
        sources = sources.join(
            given.select(_source_key().alias("source_key"), "weight"),
            "source_key",
            "left",
        )
        weight = F.coalesce("weight", F.lit(0.0))
    return sources.withColumn(
        "weight", F.when(F.col("supply") >= 1, weight).otherwise(0.0)
    )


def _append_source_gradients(sources: DataFrame) -> DataFrame:
    """Append each source's slope to its ``source_steps``. What it was expected to get becomes ``previous``."""
    slope = (
        _STEP * (F.col("expected") - F.col("wanted")) / F.greatest("supply", F.lit(1.0))
    )
    steps = F.array_append("source_steps", F.round(slope, 9)).alias("source_steps")
    return sources.select(
        "source_key", "supply", "wanted", F.col("expected").alias("previous"), steps
    )


def _max_source_deviation(other: str, start: float) -> Column:
    """The widest gap between ``expected`` and ``other``, as a part of the source's target or else of its start."""
    scale = F.when(F.col("wanted") > 0, F.col("wanted")).otherwise(
        F.col("supply") * start
    )
    return F.coalesce(
        F.max(F.try_divide(F.abs(F.col("expected") - F.col(other)), scale)), F.lit(0.0)
    )


def _replay_gradient_steps(
    members: DataFrame,
    sources: DataFrame,
    start: float,
    steps: list[list[float]],
    most_copies: float,
) -> DataFrame:
    """Add ``rate``. A document's gradient depends only on its own memberships, so steps are replayed for it."""
    domains = len(steps[0]) if steps else 0

    def slope_of(by_domain: Column, by_source: Column) -> Column:
        return sum(
            (F.col("posterior")[place] * by_domain[place] for place in range(domains)),
            by_source,
        )

    def descend(rate: Column, slope: Column) -> Column:
        return F.least(F.greatest(rate - slope, F.lit(0.0)), F.lit(float(most_copies)))

    rounded = [[round(slope, 9) for slope in step] for step in steps]
    slopes = F.zip_with(
        _typed_literal(rounded, "array<array<double>>"), "source_steps", slope_of
    )
    rate = F.aggregate(slopes, F.lit(round(float(start), 9)), descend)
    joined = lookup_join(
        members, sources.select("source_key", "source_steps"), ["source_key"]
    )
    return joined.withColumn(
        "rate", F.when(F.col("tokens") > 0, rate).otherwise(0.0)
    ).drop("source_steps")


def _expected_tokens(rated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A row per source: the tokens ``expected`` at these rates, and in ``columns`` each domain's part of them."""
    weighted = rated.withColumn(
        "expected", F.col("rate") * F.col("tokens") * F.col("repeats")
    )
    parts = {
        name: F.sum(F.col("expected") * F.col("posterior")[place])
        for place, name in enumerate(columns)
    }
    return weighted.groupBy("source_key").agg(
        F.sum("expected").alias("expected"), *alias_columns(parts)
    )


def _target_shares(
    names: Sequence, supply: Sequence[float], given: Mapping | None, flattening: float
) -> list[float]:
    """Weights that sum to one over the names that have at least a token on hand."""
    weights = [
        tokens ** flattening if given is None else given.get(name, 0)
        for name, tokens in zip(names, supply)
    ]
    if min(weights) < 0:
        raise ValueError("A target weight cannot be negative.")
    weights = [weight if tokens >= 1 else 0 for weight, tokens in zip(weights, supply)]
    return [weight / (math.fsum(weights) or 1) for weight in weights]


def _max_upsampling_factor(shares: Sequence[float], supply: Sequence[float]) -> float:
    """How many times its present share the scarcest domain is to get. Those wanted at under 1% do not set the size."""
    return max(
        [
            1.0,
            *(
                share * sum(supply) / tokens
                for share, tokens in zip(shares, supply)
                if share >= 0.01
            ),
        ]
    )


def _max_abs_difference(first: Sequence[float], second: Sequence[float]) -> float:
    return max(abs(one - other) for one, other in zip(first, second))


def _typed_literal(values: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), schema)
