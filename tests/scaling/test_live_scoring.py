"""Rating windows are not shuffled once per candidate when neighbour lists are too large to broadcast."""

import numpy as np

from itemrank.operators import live
from itemrank.runtime import create_literal_df
from tests.brute_force import assert_same_lists, collect_lists
from tests.comparing import get_query_plan


def test_windows_are_not_replicated_even_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(live, "WINDOWS_PER_PART", 10)
    rng = np.random.default_rng(0)
    neighbour_rows = [
        (
            mid,
            [(other_mid, rng.random()) for other_mid in rng.permutation(30)[: mid % 9]],
        )
        for mid in range(25)
    ]
    neighbours_df = create_literal_df(
        spark,
        neighbour_rows,
        "mid bigint, recs array<struct<mid:bigint, score:double>>",
    )
    window_rows = [
        (
            uid,
            [uid if uid < 30 else 8, *rng.integers(0, 30, 5)],
            rng.integers(1, 6, 6) / 1,
        )
        for uid in range(90)
    ]
    windows_df = create_literal_df(
        spark, window_rows, "uid bigint, mids array<bigint>, scores array<double>"
    )

    shuffled_df = live.recommend_for_windows(
        windows_df, live.build_neighbour_lookup(neighbours_df, broadcast_entries=0)
    )

    generate_nodes = [
        node
        for node in get_query_plan(shuffled_df).split("\n\n")
        if ") Generate" in node
    ]
    assert generate_nodes and not any("scores#" in node for node in generate_nodes)
    assert_same_lists(
        collect_lists(shuffled_df),
        collect_lists(
            live.recommend_for_windows(
                windows_df, live.build_neighbour_lookup(neighbours_df)
            )
        ),
    )


def test_prunes_candidate_neighbours_absent_from_all_windows(spark):
    neighbour_rows = [
        (mid, [((mid * 7 + rank) % 500, 1 / rank) for rank in range(1, 9)])
        for mid in range(500)
    ]
    neighbours_df = create_literal_df(
        spark,
        neighbour_rows,
        "mid bigint, recs array<struct<mid:bigint, score:double>>",
    )
    window_rows = [
        (uid, [uid, (uid * 49 + 16) % 500], [2.0, 5.0]) for uid in range(40)
    ] + [(40, [], [])]
    windows_df = create_literal_df(
        spark, window_rows, "uid bigint, mids array<int>, scores array<double>"
    )

    shuffled_df = live.recommend_for_windows(
        windows_df, live.build_neighbour_lookup(neighbours_df, broadcast_entries=0)
    )

    assert "filter(arrays_zip(" in get_query_plan(shuffled_df)
    broadcast_recs = collect_lists(
        live.recommend_for_windows(
            windows_df, live.build_neighbour_lookup(neighbours_df)
        )
    )
    assert any(broadcast_recs.values())
    assert_same_lists(collect_lists(shuffled_df), broadcast_recs | {40: []})
