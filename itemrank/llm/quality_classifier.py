"""Document quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to a fixed-size
linear system accumulated from each partition's labelled rows. The sums are tracked per fold, which gives each
labelled row an out-of-fold score. Isotonic regression then maps those scores to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.llm.text_statistics import RATIOS, ratio, text_counts
from itemrank.runtime import materialize, release

_FOLDS = 3
_CALIBRATION_STEPS = 200
_LENGTH_FEATURES = ("n_words", "n_lines")
_DIMENSIONS = len(RATIOS) + len(_LENGTH_FEATURES)


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters. ``bandwidth`` is the kernel width in standard deviations of the statistics."""

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to features whose dot products approximate a Gaussian kernel, plus a trailing intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: Settings) -> FourierMap:
        rng = np.random.default_rng(settings.seed)
        bandwidths = settings.bandwidth * np.where(stddevs > 0, stddevs, 1)
        frequencies = (
            rng.normal(size=(len(bandwidths), settings.features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, settings.features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and a monotonic calibration curve from ridge scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column) -> Column:
        def predict_proba(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(batch) @ self.weights, self.scores, self.probabilities
                ).round(9)
            )

        return F.arrow_udf(predict_proba, "double")(statistics)


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Train on ``labels (doc_id, quality)``, where 1 means good, and return ``(doc_id, score, predicted)`` per row.

    Scores depend only on the text, and null text is treated as empty. Labels that are null or have a null or unknown
    id are ignored, and multiple labels for one id are averaged. With no usable labels, every score is 0.5. Texts are
    never truncated, duplicate rows get the same score, and empty input gives empty output.
    """
    stats_df = materialize(extract_statistics(docs))
    labels_df = labels.groupBy("doc_id").agg(
        F.avg((F.col("quality").cast("int") == 1).cast("double")).alias("label")
    )
    train_df = materialize(
        stats_df.join(labels_df.dropna(), "doc_id").select("statistics", "label")
    )
    model = fit(train_df, settings)
    release(train_df)
    scored_df = stats_df.select(
        "doc_id", model.probability(F.col("statistics")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_statistics(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)`` with each text's ratios and lengths, log-scaled to limit outlier influence."""
    counts = F.col("counts")
    values = [
        *(ratio(counts, name) for name in RATIOS),
        *(counts[name] for name in _LENGTH_FEATURES),
    ]
    counts_df = docs.select("doc_id", text_counts().alias("counts"))
    return counts_df.select(
        "doc_id", F.array(*map(F.log1p, values)).alias("statistics")
    )


def fit(train_df: DataFrame, settings: Settings = Settings()) -> QualityModel:
    """Fit the model on all rows of ``(statistics, label)``. Only fixed-size aggregates are collected to the driver."""
    stddevs = [
        F.round(F.stddev_pop(F.col("statistics")[i]), 6) for i in range(_DIMENSIONS)
    ]
    feature_map = FourierMap.draw(
        np.array([value or 0 for value in train_df.agg(*stddevs).first()]), settings
    )
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
    folds_df = train_df.withColumn(
        "fold", F.pmod(F.xxhash64("statistics"), F.lit(_FOLDS))
    )
    fold_systems = _normal_equations(folds_df, feature_map)

    def solve_ridge(system: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            system[:, :-1] + settings.ridge * np.eye(len(system)), system[:, -1]
        )

    full_system = fold_systems.sum(axis=0)
    cv_weights = np.stack(
        [solve_ridge(full_system - fold_system) for fold_system in fold_systems]
    )
    return QualityModel(
        feature_map,
        solve_ridge(full_system),
        *_fit_calibration(folds_df, feature_map, cv_weights),
    )


def _normal_equations(df: DataFrame, feature_map: FourierMap) -> np.ndarray:
    """Compute the augmented matrix ``[Z'Z | Z'y]`` per fold, aggregating within and then across partitions."""
    size = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS, size, size + 1))
        for batch in batches:
            rows = np.column_stack(
                [feature_map(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            yield pa.record_batch(
                {
                    "line": np.arange(_FOLDS * size),
                    "terms": list(sums.reshape(-1, size + 1)),
                }
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = _sum_matrix_rows(batches, size)
        row_indices = np.flatnonzero(sums.any(axis=1))
        if len(row_indices):
            yield pa.record_batch(
                {"line": row_indices, "terms": list(sums[row_indices])}
            )

    schema = "line long, terms array<double>"
    sums_df = (
        df.mapInArrow(sum_partition, schema)
        .repartition("line")
        .mapInArrow(merge_partial_sums, schema)
    )
    return _sum_matrix_rows(sums_df.toArrow().to_batches(), size).reshape(
        _FOLDS, size, size + 1
    )


def _sum_matrix_rows(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    sums = np.zeros((_FOLDS * size, size + 1))
    for batch in batches:
        np.add.at(
            sums,
            batch["line"].to_numpy(),
            batch["terms"].flatten().to_numpy().reshape(-1, size + 1),
        )
    return sums


def _fit_calibration(
    df: DataFrame, feature_map: FourierMap, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = feature_map(statistics) @ cv_weights.T
        return pa.array(scores[np.arange(len(scores)), folds.to_numpy()].clip(0, 1))

    score_bin = F.round(
        F.arrow_udf(score_out_of_fold, "double")("statistics", "fold")
        * _CALIBRATION_STEPS
    )
    scored_df = df.select((score_bin / _CALIBRATION_STEPS).alias("score"), "label")
    bins = sorted(
        map(
            tuple,
            scored_df.groupBy("score").agg(F.avg("label"), F.count("*")).collect(),
        )
    )
    return fit_isotonic(*np.array(bins or [(0.5, 0.5, 1)]).T)


def fit_isotonic(
    scores: np.ndarray, means: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ``means`` using the pool adjacent violators algorithm.

    ``scores`` must be sorted. Return the weighted mean score and fitted value of each pooled block.
    """
    blocks: list[np.ndarray] = []
    for block in np.column_stack([scores * weights, means * weights, weights]):
        while blocks and blocks[-1][1] / blocks[-1][2] > block[1] / block[2]:
            block = block + blocks.pop()
        blocks.append(block)
    score_sums, label_sums, weight_sums = np.array(blocks).T
    return score_sums / weight_sums, label_sums / weight_sums
