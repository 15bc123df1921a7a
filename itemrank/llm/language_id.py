"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear SVMs over hashed character n-grams. Training an SVM on just two
closely related languages concentrates its weights on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.llm.frames import count_by_class, per_text, stratified_sample
from itemrank.llm.text import Characters
from itemrank.runtime import repartition_for_compute

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_HASH_BITS = 12
_NUM_FEATURES = 2**_FEATURE_HASH_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SVM_PENALTY = 2.0
_EPOCHS = 8
# Sigmoid slope that maps a decision value of 1 (the SVM margin boundary) to 95% confidence.
_MARGIN_SLOPE = 3.0
_PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``, each a column of ``weights``. Positive scores favour the first class."""

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray) -> OneVsOneClassifier:
        classes = sorted(set(labels.tolist()))
        svm_weights = []
        for first, second in combinations(classes, 2):
            targets = (labels == first).astype(int) - (labels == second)
            svm_weights.append(fit_linear_svm(features, targets))
        return cls(
            classes, np.array(svm_weights, np.float32).reshape(-1, _NUM_FEATURES).T
        )

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and its minimum pairwise probability, which also breaks ties."""
        pairwise_probs = (
            1 + np.tanh(_MARGIN_SLOPE / 2 * (features @ self.weights).astype(float))
        ) / 2
        votes = np.zeros((len(self.classes), len(features)))
        min_probs = np.ones((len(self.classes), len(features)))
        for (first, second), prob in zip(
            combinations(range(len(self.classes)), 2), pairwise_probs.T
        ):
            for class_idx, class_prob in ((first, prob), (second, 1 - prob)):
                votes[class_idx] += class_prob > 0.5
                min_probs[class_idx] = np.minimum(min_probs[class_idx], class_prob)
        predicted = (votes + min_probs / 2).argmax(axis=0)
        return (
            np.array(self.classes, object)[predicted],
            min_probs[predicted, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: list[str]) -> pa.Array:
        features = extract_ngram_features(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            families, family_scores = self.families.play(features)
            has_letters = features.any(axis=1)
            for family in set(families[has_letters]):
                in_family = has_letters & (families == family)
                labels[in_family], language_scores = self.languages[family].play(
                    features[in_family]
                )
                scores[in_family] = family_scores[in_family] * language_scores
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores.round(4)], fields=list(_PREDICTION)
        )


def train(
    labelled: DataFrame,
    sample_size: int = 4_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on ``(doc_id, text, lang)``, ignoring rows with a null language or no letters.

    Uses at most ``sample_size`` rows, with an equal quota per language. Their features (8 KB per row) are collected
    to the driver.
    """
    labelled = labelled.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    class_counts = count_by_class(labelled, "lang") or {UNDETERMINED: 1}
    stratified = stratified_sample(
        labelled, "lang", class_counts, max(sample_size // len(class_counts), 1)
    )
    sample = repartition_for_compute(stratified.filter(F.col("text").rlike(r"\p{L}")))
    featurized = sample.select(
        "lang",
        F.xxhash64("text").alias("order"),
        per_text(_serialize_features, pa.binary()).alias("packed"),
    )
    rows = featurized.toArrow().sort_by([("order", "ascending"), ("lang", "ascending")])
    packed = np.frombuffer(b"".join(rows["packed"].to_pylist()), np.float16)
    features = packed.reshape(-1, _NUM_FEATURES).astype(np.float32)
    languages = np.array(rows["lang"].to_pylist(), object)
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )
    language_classifiers = {
        family: OneVsOneClassifier.train(
            features[family_labels == family], languages[family_labels == family]
        )
        for family in set(family_labels)
    }
    return LanguageModel(
        OneVsOneClassifier.train(features, family_labels), language_classifiers
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full text. Scores range from 0 to 1.

    Null texts and texts without letters are ``UNDETERMINED`` with score 0, as is every text if the model has no
    languages. Duplicate rows get the same prediction, ids may be null, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id", per_text(model.predict, _PREDICTION).alias("found")
    ).select("doc_id", "found.*")


def extract_ngram_features(texts: list[str]) -> np.ndarray:
    """Return the square roots of each text's hashed 1- to 3-gram frequencies (a unit vector, or zero if no letters).

    Non-letter characters are separators. An n-gram may start or end with a separator, but never spans one.
    """
    characters = Characters([f" {text}" for text in texts])
    letters = characters.lowered(np.strings.isalpha(characters.alphabet))
    is_letter = letters != 0
    ngram_masks = [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
    # Masked n-grams go to hash bucket 0, which is dropped from the features.
    buckets = np.zeros((len(ngram_masks), len(letters)), np.uint16)
    hashes = np.ones(len(letters), np.uint32)
    for shift, mask in enumerate(ngram_masks):
        hashes = hashes[: len(mask)]
        hashes ^= hashes >> 15
        hashes += letters[shift:]
        hashes *= _HASH_FACTOR
        buckets[shift, : len(hashes)] = (
            (hashes >> 32 - _FEATURE_HASH_BITS).astype(np.uint16) + 1
        ) * mask
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, start, end in zip(
        counts, characters.bounds.tolist(), characters.bounds[1:].tolist()
    ):
        row[:] = np.bincount(
            buckets[:, start:end].ravel(), minlength=_NUM_FEATURES + 1
        )[1:]
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _serialize_features(texts: list[str]) -> list[bytes]:
    return [row.tobytes() for row in extract_ngram_features(texts).astype(np.float16)]


def fit_linear_svm(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit hinge-loss SVM weights by dual coordinate descent (Hsieh et al., 2008).

    Feature rows must have unit norm. Targets are +1 or -1; a target of 0 excludes the row.
    """
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(np.flatnonzero(targets)).tolist():
            target = int(targets[row])
            dual = min(
                max(duals[row] + 1 - target * float(features[row] @ weights), 0.0),
                _SVM_PENALTY,
            )
            if dual != duals[row]:
                weights += target * (dual - duals[row]) * features[row]
                duals[row] = dual
    return weights
