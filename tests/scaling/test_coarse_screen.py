"""The quantized filter packs several queries into one multiplication and keeps every pair that meets its threshold."""

import numpy as np
import pytest

from itemrank.kernels import dense
from itemrank.kernels.arrays import normalize_rows


@pytest.mark.parametrize("dimensions", [1, 3, 32, 300])
def test_filter_has_no_false_negatives(monkeypatch, dimensions):
    monkeypatch.setattr(dense, "_CELLS_PER_PASS", 1)
    rng = np.random.default_rng(0)
    queries = normalize_rows(rng.normal(size=(95, dimensions)))
    items = np.r_[
        queries,
        -queries,
        normalize_rows(rng.normal(size=(3000, dimensions))) * rng.random((3000, 1)),
    ]
    scores = items @ queries.T

    for thresholds in (
        np.linspace(-1, 1, 95),
        scores.max(axis=0),
        scores.min(axis=0),
        scores[500],
    ):
        candidate_indices = dense._QuantizedCandidateFilter(items).passing(
            queries, thresholds
        )

        assert np.isin(np.flatnonzero(scores >= thresholds), candidate_indices).all()
        assert (
            np.all(np.diff(candidate_indices) > 0)
            and candidate_indices[-1] < scores.size
        )


def test_filter_has_few_false_positives():
    items = normalize_rows(np.random.default_rng(0).normal(size=(20_000, 32)))

    assert (
        len(
            dense._QuantizedCandidateFilter(items).passing(
                items[:96], np.full(96, 0.65)
            )
        )
        < 20_000 * 96 / 1000
    )
