"""Input files are parsed according to their formats, and loads and merges are idempotent.

All input lines, including the corrupt ones, are synthetic.
"""

import pytest
from pyspark.errors import PySparkException

from itemrank.operators import genres
from itemrank.plans import deliveries, loading, search, similarity, statistics
from itemrank.plans.loading import Delivery, DeliveryRefused
from itemrank.runtime import create_literal_df
from itemrank.sources import delimited, files, schemas
from itemrank.sources.tables import Table
from tests import odd_site
from tests.brute_force import assert_same_lists, collect_lists
from tests.comparing import collect_sorted_rows
from tests.stopping import InjectedFailure, inject_failure

MOVIE_LINE = (
    '7^ "Up" (2009)\t^A house flies.^96 minutes^^2009^English^Animation|Comedy^Ann Lee^'
)
MOVIE = (
    7,
    '"Up" (2009)',
    "A house flies.",
    "96 minutes",
    "",
    "2009",
    "English",
    "Animation|Comedy",
    "Ann Lee",
    "",
)


@pytest.fixture
def lines(spark):
    return lambda *raw_lines: create_literal_df(
        spark, enumerate(raw_lines), schemas.NUMBERED_LINE
    )


def test_preserves_quotes_and_empty_fields(spark, text_file):
    records_df = delimited.read_records(
        spark,
        text_file(MOVIE_LINE, MOVIE_LINE + "^extra"),
        delimited.MOVIES,
        strict=True,
    )
    assert collect_sorted_rows(records_df) == [MOVIE, MOVIE]


def test_reports_first_matching_rejection_reason(lines):
    reasons = {
        "": "too_few_fields",
        "guest,x,y": "too_few_fields",
        "1,12.0,NaN,late": "bad_id",
        '1,2,"3",late': "bad_score",
        "1,2,3,1704067200000": "bad_timestamp",
    }

    validated = delimited.validate_lines(
        lines(*reasons, " +1,\t2 ,-3.5e0,4,extra"), delimited.RATINGS
    ).parsed_once()

    assert dict(validated.rejects().select("line", "reason").collect()) == reasons
    assert collect_sorted_rows(validated.records()) == [(1, 2, -3.5, 4)]


def test_strict_read_fails_on_invalid_line(spark, text_file):
    path = text_file("1,7,funny,5", "1,7,sad, but funny,5")

    assert collect_sorted_rows(delimited.read_records(spark, path, delimited.TAGS)) == [
        (1, 7, "funny", 5)
    ]
    with pytest.raises(
        PySparkException,
        match=r"Invalid line in tags \(bad_timestamp\): 1,7,sad, but funny,5",
    ):
        delimited.read_records(spark, path, delimited.TAGS, strict=True).count()


def test_lines_are_numbered_across_file_splits(spark, text_file):
    session = spark.newSession()
    raw_lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 500)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    numbered_df = delimited.read_numbered_lines(session, text_file(*raw_lines))

    assert collect_sorted_rows(numbered_df.select("line_no", "line")) == list(
        enumerate(raw_lines, 1)
    )


def test_rejected_delivery_preserves_previous_load(warehouse, text_file):
    valid_delivery = Delivery(
        text_file(MOVIE_LINE), text_file("1,7,4.5,5", "1,7,4.5,5"), text_file()
    )
    invalid_delivery = Delivery(
        valid_delivery.movies,
        text_file("2,7,1.0,5"),
        text_file("uid,mid,tag,timestamp", "1,7,funny,5"),
    )

    report_df = loading.load(valid_delivery, warehouse, strict=True)
    with pytest.raises(DeliveryRefused, match="1 in tags") as exc_info:
        loading.load(invalid_delivery, warehouse, strict=True)

    assert collect_sorted_rows(report_df) == [
        ("movies", 1, 0, True, 1),
        ("ratings", 2, 0, True, 2),
        ("tags", 0, 0, True, 0),
    ]
    assert collect_sorted_rows(exc_info.value.report)[2] == ("tags", 2, 1, False, 0)
    assert collect_sorted_rows(warehouse["refused_lines"].read().select("line")) == [
        ("uid,mid,tag,timestamp",)
    ]
    assert collect_sorted_rows(warehouse["ratings"].lookup(7)) == 2 * [(1, 7, 4.5, 5)]
    assert collect_sorted_rows(warehouse["ratings_by_user"].lookup(1)) == 2 * [
        (1, 7, 4.5, 5)
    ]
    with inject_failure(Table, "stage"):
        assert collect_sorted_rows(
            loading.load(valid_delivery, warehouse, strict=True)
        ) == collect_sorted_rows(report_df)


@pytest.fixture
def delivery_of(text_file):
    """Return a factory for deliveries in which every record and one invalid line use the given movie ID."""
    return lambda mid: Delivery(
        text_file(f"{mid}^^^^^^^^^"),
        text_file(f"1,{mid},4.0,5", str(mid)),
        text_file(f"1,{mid},good,5"),
    )


def get_loaded_movie_ids(warehouse) -> set[str]:
    table_names = ("movies", "ratings", "ratings_by_user", "tags", "tags_by_user")
    table_dfs = [warehouse[name].read().select("mid") for name in table_names]
    side_output_dfs = [
        warehouse["quarantine"].read().select("line"),
        loading.search_export(warehouse).read().select("doc_id"),
    ]
    return {
        str(mid)
        for df in table_dfs + side_output_dfs
        for (mid,) in collect_sorted_rows(df)
    }


@pytest.mark.parametrize("files_written", [0, 1, 8])
def test_interrupted_load_leaves_outputs_unchanged(
    warehouse, delivery_of, files_written
):
    first, second = delivery_of(1), delivery_of(2)
    loading.load(first, warehouse)

    with inject_failure(
        files, "create_small_file", call=files_written + 1
    ), pytest.raises(InjectedFailure):
        loading.load(second, warehouse)

    with inject_failure(delimited, "read_lines"):
        loading.load(first, warehouse)
    assert get_loaded_movie_ids(warehouse) == {"1"}
    loading.load(second, warehouse)
    assert get_loaded_movie_ids(warehouse) == {"2"}


def test_reload_reverts_merges_and_drops_derived_tables(warehouse, delivery_of, lines):
    delivery = delivery_of(1)
    loading.load(delivery, warehouse)
    deliveries.merge_movie_file(lines(MOVIE_LINE), warehouse)
    current_ratings = deliveries.store_current_ratings(
        warehouse["ratings"].read(), warehouse
    )

    loading.load(delivery, warehouse)

    assert collect_sorted_rows(warehouse["movies"].read().select("mid")) == [(1,)]
    assert (
        not current_ratings.exists()
        and "current_ratings" not in warehouse.table_names()
    )
    assert (
        deliveries.store_current_ratings(warehouse["ratings"].read(), warehouse)
        .read()
        .count()
        == 1
    )


def test_merge_movie_file_is_idempotent(spark, warehouse, lines):
    unchanged_row = (8, *[None] * 9)
    stale_row = (7, "old", *[""] * 8)
    warehouse["movies"].replace(
        create_literal_df(
            spark, [stale_row, stale_row, unchanged_row, unchanged_row], schemas.MOVIE
        )
    )

    for _ in range(2):
        merge_status_df = deliveries.merge_movie_file(
            lines("7^earlier^^^^^^^^", MOVIE_LINE, "7^cut"), warehouse
        )
        assert collect_sorted_rows(merge_status_df) == [(7, "replaced")]
        assert collect_sorted_rows(warehouse["movies"].read()) == [
            MOVIE,
            unchanged_row,
            unchanged_row,
        ]
    assert collect_sorted_rows(warehouse["movies_quarantine"].read()) == [
        ("movies", 2, "7^cut", "too_few_fields")
    ]


def test_merge_rating_file_is_idempotent(spark, warehouse, lines):
    existing_rows = [(1, 1, 5.0, 10), (1, 2, 5.0, 10), (1, 3, 5.0, None)]
    deliveries.store_current_ratings(
        create_literal_df(spark, existing_rows, schemas.RATING), warehouse
    )

    for _ in range(2):
        current_ratings = deliveries.merge_rating_file(
            lines("1,1,1.0,9", "1,2,1.0,10", "1,3,1.0,-5"), warehouse
        )
        assert collect_sorted_rows(current_ratings.read()) == [
            (1, 1, 5.0, 10, False),
            (1, 2, 1.0, 10, True),
            (1, 3, 1.0, -5, True),
        ]


def test_rating_file_is_added_to_statistics_only_once(spark, warehouse, lines):
    statistics.store_monthly_totals(
        create_literal_df(spark, [(1, 7, 1.0, 0), (2, 7, 2.0, None)], schemas.RATING),
        warehouse,
    )

    for raw_lines in (
        ["3,7,4.0,5", "3,7,4.0,5", "cut"],
        ["cut", "3,7,4.0,5", "3,7,4.0,5"],
        ["4,7,4.0,-5"],
    ):
        statistics.fold_in_rating_file(lines(*raw_lines), warehouse)
    movie_genres_df = genres.match_labels(
        create_literal_df(spark, [MOVIE], schemas.MOVIE), genres.default_labels(spark)
    )
    statistics.publish_statistics(movie_genres_df, warehouse)

    assert [
        collect_sorted_rows(warehouse[name].read())
        for name in statistics.PUBLISHED_TABLES
    ] == [
        [(7, 5)],
        [(7, 1, "196912"), (7, 3, "197001")],
        [(7, 3.0)],
        [("Animation", [(7, 3.0)]), ("Comedy", [(7, 3.0)])],
    ]


def test_apply_tag_file_is_idempotent(spark, warehouse, lines):
    movies_df = create_literal_df(spark, [MOVIE, (8, *MOVIE[1:])], schemas.MOVIE)
    documents = search.store_documents(
        movies_df, create_literal_df(spark, [(1, 7, "a|b", 0)], schemas.TAG), warehouse
    )
    tag_lines_df = lines("2,7,a,0", "2,7,a|b,0", "2,9,unknown,0")

    changed_df = search.apply_tag_file(tag_lines_df, warehouse, index="films")

    assert collect_sorted_rows(changed_df.select("mid", "added", "first_tags")) == [
        (7, 1, False)
    ]
    [(index, doc_id, doc)] = collect_sorted_rows(
        search.search_updates(warehouse).read()
    )
    assert (index, doc_id) == ("films", "7") and doc.endswith('"tags":"a|a|b"}')
    assert search.apply_tag_file(tag_lines_df, warehouse).isEmpty()
    assert collect_sorted_rows(documents.read().select("mid", "tag_set")) == [
        (7, ["a", "a|b"]),
        (8, None),
    ]


def test_incremental_similarity_update_matches_full_recompute(spark, warehouse):
    rows = [(mid, [1.0, float(mid % 9), -2.0 * (mid % 4)]) for mid in range(60)]
    vectors_df = create_literal_df(spark, rows, schemas.MOVIE_VECTOR)
    table = similarity.store_similar_movies(
        vectors_df.filter("mid > 5"), warehouse, size=3
    )

    changed_df = similarity.add_movies(vectors_df, warehouse, size=3)

    assert 6 < changed_df.count() < 60
    assert_same_lists(
        collect_lists(table.read()),
        collect_lists(similarity.similar_movies(vectors_df, 3)),
    )
    assert similarity.add_movies(vectors_df, warehouse, size=3).isEmpty()


def test_joined_and_inlined_label_matching_agree(spark):
    tables = odd_site.tables()
    movies_df = create_literal_df(spark, tables["movies"], schemas.MOVIE)
    labels_df = create_literal_df(spark, tables["genre_labels"], schemas.GENRE_LABEL)

    joined_df = genres.match_labels(movies_df, labels_df, inline_limit=2)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        genres.match_labels(movies_df, labels_df)
    )
