"""Finding each user's latest distinct ratings takes a single shuffle."""

from itemrank.operators import live
from itemrank.runtime import create_literal_df
from itemrank.sources import schemas
from tests.comparing import get_query_plan, collect_sorted_rows


def test_deduplicates_within_single_shuffle(spark):
    ratings = [(1, mid, 3.0, mid) for mid in range(5) for _ in range(mid + 1)]

    recent_df = live.recent_ratings(
        create_literal_df(spark, ratings, schemas.RATING), 3
    )

    assert get_query_plan(recent_df).count(") Exchange") == 1
    assert collect_sorted_rows(recent_df.select("rank", "mid")) == [
        (1, 4),
        (2, 3),
        (3, 2),
    ]
