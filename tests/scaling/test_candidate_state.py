"""The unseen-candidates stream scales its state partition count with the number of stored ratings."""

from datetime import datetime

from itemrank.runtime import partitions, create_literal_df
from itemrank.sources import schemas
from itemrank.sources.feeds import replay
from itemrank.streaming import running
from itemrank.streaming.recommendations import (
    start_unseen_candidates_stream,
    get_unseen_candidates,
)
from tests.comparing import collect_sorted_rows


def test_state_partitions_scale_with_stored_ratings(spark, warehouse, monkeypatch):
    monkeypatch.setattr(running, "ENTRIES_PER_STATE_PARTITION", 10)
    default_partitions = partitions(spark)
    ratings = create_literal_df(
        spark,
        [(1, mid, 3.0, 0) for mid in range(15 * default_partitions)],
        schemas.RATING,
    )
    neighbour_rows = [(-1, [(0, 0.9), (-2, 0.5)])]
    warehouse["neighbours"].replace(
        create_literal_df(
            spark,
            neighbour_rows,
            "mid long, recs array<struct<mid:long, score:double>>",
        )
    )
    feed = replay(
        create_literal_df(spark, [(7, 1, -1, 4.0, datetime(2024, 1, 1))], schemas.EVENT)
    )

    running.await_termination(
        query := start_unseen_candidates_stream(
            feed.records(spark, schemas.EVENT), ratings, warehouse, 2
        )
    )

    assert (
        query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        > 1.5 * default_partitions
    )
    assert partitions(spark) == default_partitions
    assert collect_sorted_rows(
        get_unseen_candidates(warehouse["candidate_slots"].read())
    ) == [(1, -2, -1, 0.5)]
