"""Streaming genre rankings stay exact as averages change and need a full scan only when the reserve is exhausted."""

import itertools
from unittest import mock

from itemrank.runtime import create_literal_df
from itemrank.sources import schemas
from itemrank.sources.feeds import Feed
from itemrank.sources.tables import Table
from itemrank.streaming.genre_lists import start_genre_top_stream
from itemrank.streaming.running import await_termination
from tests.comparing import collect_sorted_rows

STORED_SCORES = {1: 5.0, 2: 4.5, 3: 4.0, 4: 4.0, 5: 3.5, 6: 3.0, 7: None}
GENRES = {"Drama": [1, 2, 3, 4, 5, 6, 7], "War": [6, 7]}


def test_rankings_reflect_score_and_catalogue_changes(spark, warehouse, tmp_path):
    source = Feed(str(tmp_path / "events"))
    event_ids = itertools.count()
    ratings_df = create_literal_df(
        spark,
        [(1, mid, score, 0) for mid, score in STORED_SCORES.items()],
        schemas.RATING,
    )

    def run_stream(
        scores: dict[int, float], genres: dict[str, list[int]] = GENRES
    ) -> tuple[dict, bool]:
        """Ingest the scores, then return the rankings and whether the run scanned all movies."""
        events = [
            (next(event_ids), 1, mid, score, None) for mid, score in scores.items()
        ]
        create_literal_df(spark, events, schemas.EVENT).coalesce(1).write.parquet(
            source.path, "append"
        )
        pairs = [(genre, mid) for genre, mids in genres.items() for mid in mids]
        movie_genres_df = create_literal_df(spark, pairs, "genre string, mid bigint")
        stream_df = source.records(spark, schemas.EVENT)
        with mock.patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        ) as read_spy:
            await_termination(
                start_genre_top_stream(
                    stream_df, ratings_df, movie_genres_df, warehouse, size=2, reserve=1
                )
            )
        did_full_scan = any(
            call.args[0] == warehouse["live_genre_scores"]
            for call in read_spy.call_args_list
        )
        return (
            dict(
                collect_sorted_rows(
                    warehouse["live_genre_top"].read().select("genres", "recs.mid")
                )
            ),
            did_full_scan,
        )

    assert run_stream({}) == ({"Drama": [1, 2], "War": [6]}, False)
    assert run_stream({1: 0.5, 7: 3.5}) == ({"Drama": [2, 3], "War": [7, 6]}, False)
    assert run_stream({2: 3.0}) == ({"Drama": [3, 4], "War": [7, 6]}, True)
    assert run_stream({5: 5.0}, {"Drama": [1, 2, 4, 5], "Crime": [1]}) == (
        {"Drama": [5, 4], "Crime": [1]},
        False,
    )
