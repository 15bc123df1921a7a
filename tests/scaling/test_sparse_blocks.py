"""Multi-block sparse searches do not shuffle a block copy or a result list per tile."""

import numpy as np
import pytest

from itemrank.kernels import selection
from itemrank.runtime import create_literal_df


def rated(spark):
    rng = np.random.default_rng(0)
    rows = [
        (uid, mid, rng.integers(1, 6) / 1)
        for uid in range(60)
        for mid in range(40)
        if rng.random() < 0.2
    ]
    return create_literal_df(spark, rows, "uid bigint, mid bigint, score double")


def test_query_without_block_overlap_does_not_affect_other_thresholds():
    previous_recs = selection.as_recs(
        np.array([1, 3, 9]), mid=np.zeros(3, int), score=np.array([0.9, 0.5, 0.7])
    )

    assert selection.get_score_thresholds(
        [previous_recs], np.array([3, 2]), 1
    ) == pytest.approx([0.5, -np.inf], abs=1e-5)
