"""End-to-end CLI tests for a small site. All input files are synthetic."""

import json

import pytest

from itemrank.cli import COMMANDS, main
from itemrank.queries.site import SiteDataset
from itemrank.sources.connectors import Connector, open_table
from tests.comparing import collect_sorted_rows


def movie_line(mid: int, plot: str, genre: str) -> str:
    return f"{mid}^Movie {mid}^{plot}^^^^^{genre}^^"


@pytest.fixture
def run(warehouse):
    return lambda command, *options: main(
        [command, "--warehouse", warehouse.root, *options]
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--warehouse" in capsys.readouterr().out


def test_pipeline_from_files_to_live_recommendations(
    spark, warehouse, run, text_file, tmp_path, capsys
):
    catalogue = [(1, "ship sinks", "Drama"), (2, "ship flies", "War"), (3, "x", "War")]
    movies_path = text_file(*(movie_line(*movie) for movie in catalogue))
    ratings_path = text_file(
        *(f"{uid},{mid},{mid + 1},0" for uid in (10, 11) for mid in (1, 2, 3))
    )
    (tmp_path / "events").mkdir()
    event = {
        "event_id": 1,
        "uid": 12,
        "mid": 1,
        "score": 5.0,
        "ts": "2025-01-01T00:00:00",
    }
    (tmp_path / "events" / "first.json").write_text(json.dumps(event))

    assert (
        run(
            "load",
            "--movies",
            movies_path,
            "--ratings",
            ratings_path,
            "--tags",
            text_file("10,1,wet,0"),
            "--strict",
        )
        == 0
    )
    assert run("merge-movies", "--file", text_file(movie_line(3, "x", "Drama"))) == 0
    assert run("statistics", "--list-size", "1") == 0
    assert collect_sorted_rows(warehouse["genre_top"].read()) == [
        ("Drama", [(3, 4.0)]),
        ("War", [(2, 3.0)]),
    ]

    assert run("content") == 0
    assert collect_sorted_rows(
        warehouse["content_similar_movies"].read().select("mid", "recs.mid")
    ) == [(1, [2]), (2, [1])]

    assert run("offline", "--factors", "1", "--sweeps", "1") == 0
    assert collect_sorted_rows(
        warehouse["user_recs"].read().select("uid", "recs.mid")
    ) == [(10, [3, 2, 1]), (11, [3, 2, 1])]

    assert run("live", "--path", str(tmp_path / "events"), "--format", "json") == 0
    sink_options = json.dumps({"path": f"{tmp_path}/out"})
    assert (
        run(
            "send", "--table", "live_recs", "--format", "orc", "--options", sink_options
        )
        == 0
    )
    assert collect_sorted_rows(
        open_table(spark, Connector("orc", json.loads(sink_options)))
    ) == [(12, [(2, 5.0), (3, 5.0)])]
    assert run("fetch", "--table", "live_recs", "--ids", "12,13") == 0
    assert "{2, 5.0}" in capsys.readouterr().out

    updates_path = text_file("12,2,0.0,0")
    output_options = {"path": f"{tmp_path}/{{table}}"}
    assert (
        run("merge-ratings", "--file", updates_path)
        == run("statistics")
        == run("add-to-statistics", "--file", updates_path)
        == 0
    )
    assert run("add-to-statistics", "--file", text_file("13,1,2.0,0")) == 0
    assert collect_sorted_rows(warehouse["rating_counts"].read()) == [
        (1, 3),
        (2, 3),
        (3, 2),
    ]
    assert (
        run("statistics", "--output", json.dumps({"format": "orc", **output_options}))
        == 0
    )
    assert collect_sorted_rows(
        open_table(spark, Connector("orc", output_options).for_table("rating_counts"))
    ) == [(1, 3), (2, 3), (3, 2)]

    assert run("offline", "--factors", "1", "--sweeps", "1", "--recall", "0.9") == 0
    assert collect_sorted_rows(
        warehouse["user_recs"].lookup(13).selectExpr("size(recs)")
    ) == [(3,)]
    assert run("likely-next", "--factors", "1", "--sweeps", "1") == 0
    assert collect_sorted_rows(
        warehouse["user_recs"].read().selectExpr("uid", "size(recs)")
    ) == [(12, 2), (13, 2)]

    assert run("sql", "--text", "SELECT year_month(max(timestamp)) FROM ratings") == 0
    assert "197001" in capsys.readouterr().out


def test_incremental_files_and_streams_populate_tables(
    spark, warehouse, run, text_file, odd_folder
):
    site = SiteDataset(spark, odd_folder)
    delivery = site.delivery()
    event_args = ["--path", site.feed("rating_events").path]
    assert (
        run(
            "load",
            "--movies",
            delivery.movies,
            "--ratings",
            delivery.ratings,
            "--tags",
            delivery.tags,
        )
        == 0
    )
    commands_by_table = {
        "current_ratings": ["merge-ratings", "--file", text_file("1,1,5.0,0")],
        "search_documents": ["merge-tags", "--file", text_file("1,1,fresh,0")],
        "neighbours": ["neighbours", "--vectors", site.path("movie_vectors")],
        "live_recs": ["backfill-live"],
        "live_genre_top": ["live-statistics", *event_args],
        "latest_ratings": ["live-ratings", *event_args],
        "candidate_slots": ["live-unseen", *event_args],
        "live_movie_tags": ["live-tags", "--path", site.feed("movie_tags").path],
        "recent_ratings": ["compact", "--table", "recent_ratings"],
        "most_rated_movies": [
            "query",
            "--name",
            "most_rated_movies",
            "--folder",
            odd_folder,
        ],
    }

    for table, args in commands_by_table.items():
        assert run(*args) == 0
        assert not warehouse[table].read().isEmpty(), table


def test_validation_errors_return_nonzero_exit_code(warehouse, run, text_file, capsys):
    assert (
        run(
            "load",
            "--movies",
            text_file(),
            "--ratings",
            text_file("not a rating"),
            "--strict",
        )
        == 1
    )
    assert "Invalid lines: 1 in ratings" in capsys.readouterr().err

    assert run("content", "--movies", warehouse.path("refused_lines")) == 1
    assert "mid is missing" in capsys.readouterr().err

    assert run("audit") == 1
    assert "No table has been stored" in capsys.readouterr().err
