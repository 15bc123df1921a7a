"""Physical plans include the optimizations needed to scale."""

import re

import pytest

from itemrank.operators import genres, statistics, tags, vector_search
from itemrank.operators.joins import lookup_join
from itemrank.queries.site import SiteDataset
from tests.comparing import get_query_plan


@pytest.fixture
def tables(spark, odd_folder) -> SiteDataset:
    """Return the edge-case dataset in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return SiteDataset(session, odd_folder)


def get_read_schemas(plan: str) -> list[str]:
    return sorted(re.findall(r"ReadSchema: struct<(.*)>", plan))


def test_genre_lists_prune_columns_and_reduce_rows_before_each_shuffle(tables):
    movie_genres_df = genres.match_labels(tables["movies"], tables["genre_labels"])

    plan = get_query_plan(
        genres.genre_lists(
            movie_genres_df, statistics.average_scores(tables["ratings"])
        )
    )

    assert get_read_schemas(plan) == [
        "mid:bigint,genres:string",
        "mid:bigint,score:double",
    ]
    assert "partial_sum" in plan and re.search(r"row_number\(\), 10, Partial", plan)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


def test_latest_month_filter_is_pushed_down(tables):
    plan = get_query_plan(statistics.most_rated_in_latest_month(tables["ratings"]))
    assert "GreaterThanOrEqual(timestamp," in plan and "TakeOrderedAndProject" in plan


def test_tag_scan_prunes_user_and_timestamp_columns(tables):
    assert "mid:bigint,tag:string" in get_read_schemas(
        get_query_plan(tags.with_tags(tables["movies"], tables["movie_tags"]))
    )


def test_exact_search_avoids_broadcast_and_cartesian_joins(tables):
    users_df = tables.usable("user_vectors")
    movies_df = tables.usable("movie_vectors")
    plan = get_query_plan(
        vector_search.top_movies_per_user(
            users_df, movies_df, seen=tables["ratings"], block_size=10
        )
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan)


def test_lookup_join_splits_skewed_partition(tables):
    session = tables.spark
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7L, id) AS key", "xxhash64(id) AS value"
    )

    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)
