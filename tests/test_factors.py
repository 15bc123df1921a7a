"""Matrix factorization matches plain ridge regression regardless of partitioning, and its jobs are resumable."""

import numpy as np
import pytest
from itemrank.operators.ratings import hold_out_latest
from itemrank.runtime import create_literal_df
from itemrank.sources import schemas
from tests.comparing import collect_sorted_rows

PAIR_SCHEMA = "uid bigint, mid bigint, score double"


@pytest.fixture(scope="module")
def pairs() -> list[tuple]:
    """Return skewed ratings in which one user and one movie each account for about a third of the pairs."""
    rng = np.random.default_rng(0)
    keys = {(2**40 + int(uid), int(mid)) for uid, mid in rng.integers(0, 150, (150, 2))}
    keys |= {key for i in range(150) for key in ((2**40, i), (2**40 + i, 0))}
    return [(uid, mid, float(rng.integers(1, 11)) / 2) for uid, mid in sorted(keys)]


@pytest.fixture
def ratings(spark, warehouse, pairs) -> str:
    return (
        warehouse["ratings"]
        .replace(
            create_literal_df(spark, [(*pair, 0) for pair in pairs], schemas.RATING)
        )
        .path
    )


def test_latest_pair_is_held_out(spark):
    null_timestamp_rows = [(1, mid, 3.0, None) for mid in (1, 2, 9)]
    active_user_rows = null_timestamp_rows + [
        (1, 4, 2.0, 7),
        (1, 5, 4.0, 7),
        (1, 5, 5.0, 1),
        (1, 6, None, 8),
    ]
    sparse_user_rows = [(2, mid, 3.0, mid) for mid in range(4)]

    train_df, test_df = hold_out_latest(
        create_literal_df(spark, active_user_rows + sparse_user_rows, schemas.RATING)
    )

    assert collect_sorted_rows(test_df) == [(1, 5, 4.5)]
    assert collect_sorted_rows(train_df) == sorted(
        row[:3] for row in active_user_rows[:4] + sparse_user_rows
    )
