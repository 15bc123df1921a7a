"""A job restarted after a failure produces the same result as an uninterrupted run."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from itemrank.plans import refresh
from itemrank.queries import site as site_module
from itemrank.queries.site import SiteDataset
from itemrank.sources import delimited, schemas
from itemrank.sources.commits import VersionedFolder
from itemrank.sources.feeds import Feed
from itemrank.streaming import ingest
from itemrank.streaming.running import await_termination
from tests.comparing import (
    all_queries,
    assert_same_table,
    collect_sorted_rows,
    run_duckdb,
)
from tests.odd_site import MESSAGE
from tests.stopping import InjectedFailure, inject_failure


@pytest.fixture
def same_places(monkeypatch, tmp_path):
    """Make every run of a query reuse the first run's warehouse, text files and stream source."""
    monkeypatch.setattr(
        site_module, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    for name in ("text_files", "feed"):
        monkeypatch.setattr(
            SiteDataset, name, _memoize_per_table(getattr(SiteDataset, name))
        )


def _memoize_per_table(func):
    cache = {}

    def wrapper(site, table):
        if table not in cache:
            cache[table] = func(site, table)
        return cache[table]

    return wrapper


def stop_before_checkpoint_commit(failing_batch_id: int):
    """Fail streams between writing the given batch and committing it to the checkpoint, so a restart replays it."""
    original = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InjectedFailure("after storing")

        return original(writer, write_then_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize("name", ["load_job", "statistics_job", "content_recs_job"])
def test_batch_job_recovers_from_failure_between_commits(
    spark, odd_folder, same_places, name
):
    run, statement = all_queries()[name]
    with inject_failure(VersionedFolder, "write_commit", call=3), pytest.raises(
        InjectedFailure
    ):
        run(spark, odd_folder)

    assert_same_table(
        run(spark, odd_folder).toArrow(), run_duckdb(statement, odd_folder)
    )


def test_statistics_resume_without_reloading(spark, odd_folder, same_places):
    run, statement = all_queries()["load_then_statistics_job"]
    with inject_failure(refresh, "run_statistics"), pytest.raises(InjectedFailure):
        run(spark, odd_folder)

    with inject_failure(delimited, "read_lines"):
        assert_same_table(
            run(spark, odd_folder).toArrow(), run_duckdb(statement, odd_folder)
        )


@pytest.mark.parametrize(
    "name",
    [
        "stream_recent_ratings",
        "stream_recs_with_history",
        "stream_unseen_candidates",
        "stream_upsert_ratings",
        "stream_movie_statistics",
        "stream_monthly_most_rated",
        "stream_genre_top_movies",
        "stream_tags_per_movie",
        "load_merge_statistics_job",
    ],
)
def test_stream_recovers_from_failure_before_checkpoint_commit(
    spark, odd_folder, same_places, name
):
    run, statement = all_queries()[name]
    with stop_before_checkpoint_commit(1), pytest.raises(
        StreamingQueryException, match="after storing"
    ):
        run(spark, odd_folder)

    assert_same_table(
        run(spark, odd_folder).toArrow(), run_duckdb(statement, odd_folder)
    )


def test_subsequent_run_loads_only_new_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    for name in ("monday.csv", "tuesday.csv"):
        # The truncated line is synthetic test data.
        (landing_dir / name).write_text("1,2,3.5,0\n1,2\n")
        await_termination(
            *ingest.load_rating_files(
                Feed(str(landing_dir), "text").lines(spark), warehouse
            )
        )

    assert collect_sorted_rows(ingest.read_loaded_ratings(warehouse)) == 2 * [
        (1, 2, 3.5, 0, "197001")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("lines_quarantine")).select("line")
    ) == 2 * [("1,2",)]


def test_redelivered_message_is_deduplicated_after_restart(spark, warehouse, tmp_path):
    source = Feed(str(tmp_path / "queue"))

    for offset in (0, 10):
        spark.createDataFrame(
            [(offset, MESSAGE), (offset + 1, None)], schemas.MESSAGE
        ).write.parquet(source.path, "append")
        await_termination(
            *ingest.ingest_messages(source.records(spark, schemas.MESSAGE), warehouse)
        )

    assert ingest.read_ingested_events(warehouse).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("messages_quarantine"))
    ) == [(1, None), (11, None)]
