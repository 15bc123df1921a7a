"""Queries for movie popularity, average scores and genre rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.operators import genres, sketches, statistics
from itemrank.operators.ranking import flatten
from itemrank.plans import statistics as job
from itemrank.plans.adhoc import run_sql
from itemrank.plans.deliveries import add_rating_file
from itemrank.queries import shared_sql as sql
from itemrank.queries.site import SiteDataset
from itemrank.runtime import run_concurrently
from itemrank.sources.connectors import Connector, open_table
from itemrank.sources.delimited import read_lines
from itemrank.streaming.ingest import start_event_append_stream
from itemrank.streaming.running import await_termination

_ORDER_BY_COUNT = "count DESC, mid"


def movie_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count ratings per movie with Spark SQL, then store and return the result."""
    dataset = SiteDataset(spark, folder)
    counts = run_sql(
        spark,
        "SELECT mid, count(*) AS count FROM ratings GROUP BY mid",
        ratings=dataset["ratings"],
    )
    return dataset.warehouse["rating_counts"].replace(counts).read()


MOVIE_RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"


def monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count ratings per movie and UTC month with Spark SQL, then store and return the result."""
    dataset = SiteDataset(spark, folder)
    query = """
        SELECT mid, count(*) AS count, yearmonth
        FROM (SELECT mid, year_month(timestamp) AS yearmonth FROM ratings WHERE timestamp IS NOT NULL)
        GROUP BY mid, yearmonth"""
    return (
        dataset.warehouse["monthly_counts"]
        .replace(run_sql(spark, query, ratings=dataset["ratings"]))
        .read()
    )


MONTHLY_RATING_COUNTS_SQL = f"""
    SELECT mid, count(*) AS count, {sql.YEAR_MONTH} AS yearmonth FROM ratings WHERE timestamp IS NOT NULL
    GROUP BY ALL"""


def movie_average_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Average each rated movie's finite scores, then store and return the result."""
    dataset = SiteDataset(spark, folder)
    return (
        dataset.warehouse["average_scores"]
        .replace(statistics.average_scores(dataset["ratings"]))
        .read()
    )


MOVIE_AVERAGE_SCORES_SQL = (
    f"SELECT mid, {sql.FINITE_AVERAGE} AS avg FROM ratings GROUP BY mid"
)


def genre_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the top 10 movies by average score for each genre label."""
    dataset = SiteDataset(spark, folder)
    movie_genres = genres.match_labels(dataset["movies"], dataset["genre_labels"])
    genre_rankings = genres.genre_lists(
        movie_genres, statistics.average_scores(dataset["ratings"])
    )
    return flatten(
        dataset.warehouse["genre_top"].replace(genre_rankings).read()
    ).withColumnRenamed("genres", "genre")


GENRE_TOP_MOVIES_SQL = sql.genre_top(sql.match_genre_labels())


def statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the statistics job and return the union of its four tables as (statistic, scope, mid, value, rank)."""
    dataset = SiteDataset(spark, folder)
    job.run_statistics(
        dataset.path("ratings"),
        dataset.path("movies"),
        dataset.warehouse,
        labels=dataset.path("genre_labels"),
    )
    return _union_statistics(
        *(dataset.warehouse[name].read() for name in job.PUBLISHED_TABLES)
    )


def _union_statistics(
    counts: DataFrame,
    monthly_counts: DataFrame,
    averages: DataFrame,
    genre_rankings: DataFrame,
) -> DataFrame:
    def to_long_format(
        statistic: str, df: DataFrame, scope: Column, value_col: str
    ) -> DataFrame:
        rank = F.col("rank") if "rank" in df.columns else F.lit(None).cast("int")
        projected = df.select(
            F.lit(statistic), scope, "mid", F.col(value_col).cast("double"), rank
        )
        return projected.toDF("statistic", "scope", "mid", "value", "rank")

    dfs = [
        to_long_format("count", counts, F.lit("all"), "count"),
        to_long_format("monthly_count", monthly_counts, F.col("yearmonth"), "count"),
        to_long_format("average", averages, F.lit("all"), "avg"),
        to_long_format("genre_top", flatten(genre_rankings), F.col("genres"), "score"),
    ]
    return reduce(DataFrame.unionByName, dfs)


STATISTICS_JOB_SQL = f"""
    SELECT 'count' AS statistic, 'all' AS scope, mid, count::DOUBLE AS value, NULL::INT AS rank
    FROM ({MOVIE_RATING_COUNTS_SQL})
    UNION ALL SELECT 'monthly_count', yearmonth, mid, count, NULL FROM ({MONTHLY_RATING_COUNTS_SQL})
    UNION ALL SELECT 'average', 'all', mid, avg, NULL FROM ({MOVIE_AVERAGE_SCORES_SQL})
    UNION ALL SELECT 'genre_top', genre, mid, score, rank FROM ({GENRE_TOP_MOVIES_SQL})"""


def load_merge_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append file and streamed ratings to the stored ratings, write their statistics to ORC and read them back."""
    dataset = SiteDataset(spark, folder)
    warehouse = dataset.warehouse
    _, rating_files_path, events = run_concurrently(
        spark,
        lambda: warehouse["ratings"].version()
        or warehouse["ratings"].replace(dataset["ratings"], keyed_by="mid"),
        lambda: dataset.text_files("rating_lines"),
        lambda: dataset.stream("rating_events"),
    )
    ratings_table = add_rating_file(read_lines(spark, rating_files_path), warehouse)
    await_termination(start_event_append_stream(events, warehouse))
    sink = Connector("orc", {"path": warehouse.path("served/{table}")})
    job.run_statistics(
        ratings_table.path,
        dataset.path("movies"),
        warehouse,
        labels=dataset.path("genre_labels"),
        output=sink,
    )
    return _union_statistics(
        *(open_table(spark, sink.for_table(name)) for name in job.PUBLISHED_TABLES)
    )


LOAD_MERGE_STATISTICS_JOB_SQL = f"""
    WITH gathered AS (
        FROM ratings UNION ALL FROM {sql.PARSED_RATINGS}
        UNION ALL SELECT uid, mid, score, try_cast(floor(epoch_us(ts) / 1e6) AS INT)
        FROM (SELECT DISTINCT * FROM rating_events) WHERE uid IS NOT NULL AND mid IS NOT NULL)
    FROM (WITH ratings AS (FROM gathered) {STATISTICS_JOB_SQL})"""


def statistics_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge the rating file into the stored totals and return monthly counts and averages."""
    dataset = SiteDataset(spark, folder)
    job.store_monthly_totals(dataset["ratings"], dataset.warehouse)
    totals = job.fold_in_rating_file(dataset["rating_lines"], dataset.warehouse).read()
    monthly_totals = totals.filter(F.col("yearmonth").isNotNull())
    return monthly_totals.select(
        "yearmonth", "mid", "count", statistics.average(), "added"
    )


STATISTICS_INCREMENTAL_REFRESH_SQL = f"""
    SELECT {sql.YEAR_MONTH} AS yearmonth, mid, count(*) AS count, {sql.FINITE_AVERAGE} AS avg,
           count(*) FILTER (delivered) AS added
    FROM (SELECT *, false AS delivered FROM ratings UNION ALL SELECT *, true FROM {sql.PARSED_RATINGS})
    WHERE timestamp IS NOT NULL GROUP BY ALL"""


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by all-time rating count."""
    return statistics.most_rated(SiteDataset(spark, folder)["ratings"])


MOST_RATED_MOVIES_SQL = sql.top_n_per_group(
    MOVIE_RATING_COUNTS_SQL, "", _ORDER_BY_COUNT, 10
)


def monthly_most_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by rating count for each month."""
    return statistics.most_rated_per_month(SiteDataset(spark, folder)["ratings"])


MONTHLY_MOST_RATED_SQL = sql.top_n_per_group(
    f"SELECT yearmonth, mid, count FROM ({MONTHLY_RATING_COUNTS_SQL})",
    "yearmonth",
    _ORDER_BY_COUNT,
    10,
)


def latest_month_most_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by rating count in the latest month that has ratings."""
    return statistics.most_rated_in_latest_month(SiteDataset(spark, folder)["ratings"])


LATEST_MONTH_MOST_RATED_SQL = f"SELECT * FROM ({MONTHLY_MOST_RATED_SQL}) QUALIFY yearmonth = max(yearmonth) OVER ()"


def trending_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 movies whose rating count over the last 30 days most exceeds their baseline."""
    return statistics.trending(SiteDataset(spark, folder)["ratings"])


TRENDING_MOVIES_SQL = sql.top_n_per_group(
    """SELECT mid, count(*) FILTER (periods_ago = 0) AS count, count(*) FILTER (periods_ago > 0) / 3 AS usual_count,
              (count - usual_count) / sqrt(usual_count + 1) AS score
       FROM (SELECT mid, (max(timestamp) OVER () - timestamp::BIGINT) // (30 * 86400) AS periods_ago FROM ratings)
       WHERE periods_ago <= 3 GROUP BY mid HAVING score > 0""",
    "",
    "round(score, 6) DESC, mid",
    10,
)


def movies_with_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue rows of rated movies, joined with their average scores."""
    dataset = SiteDataset(spark, folder)
    return statistics.with_average_score(dataset["movies"], dataset["ratings"])


MOVIES_WITH_SCORE_SQL = (
    f"SELECT * FROM movies JOIN ({MOVIE_AVERAGE_SCORES_SQL}) USING (mid)"
)


def genre_label_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's matching genre labels, flagged as whole-token or substring matches."""
    dataset = SiteDataset(spark, folder)
    return genres.match_labels(dataset["movies"], dataset["genre_labels"])


_GENRE_TOKENS = (
    "list_transform(string_split(lower(genres), '|'), lambda piece: trim(piece, ' '))"
)

GENRE_LABEL_MATCHES_SQL = f"""
    SELECT genre, mid, bool_or(list_contains({_GENRE_TOKENS}, lower(genre))) AS whole_genre
    FROM movies JOIN genre_labels ON contains(lower(genres), lower(genre)) GROUP BY genre, mid"""


def genre_token_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by average score for each genre token in the catalogue."""
    dataset = SiteDataset(spark, folder)
    return genres.top_rated_per_genre(
        genres.explode_genres(dataset["movies"]),
        statistics.average_scores(dataset["ratings"]),
    )


GENRE_TOKEN_TOP_MOVIES_SQL = sql.genre_top(
    f"(SELECT DISTINCT * FROM (SELECT unnest({_GENRE_TOKENS}) AS genre, mid FROM movies) WHERE genre <> '')"
)


def genre_trusted_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies per genre label by Bayesian average, shrinking small samples towards the global mean."""
    dataset = SiteDataset(spark, folder)
    movie_genres = genres.match_labels(dataset["movies"], dataset["genre_labels"])
    return genres.top_rated_per_genre(
        movie_genres, statistics.damped_averages(dataset["ratings"])
    )


_BAYESIAN_AVERAGES = """(
    SELECT mid, (sum(score) + 20 * (sum(sum(score)) OVER () / sum(count(*)) OVER ())) / (count(*) + 20) AS score
    FROM ratings WHERE isfinite(score) GROUP BY mid)"""

GENRE_TRUSTED_TOP_MOVIES_SQL = sql.top_movies_per_genre(
    sql.match_genre_labels(), _BAYESIAN_AVERAGES
)


def genre_monthly_most_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by rating count for each genre label and month."""
    dataset = SiteDataset(spark, folder)
    movie_genres = genres.match_labels(dataset["movies"], dataset["genre_labels"])
    return genres.most_rated_per_genre_and_month(
        movie_genres, statistics.monthly_counts(dataset["ratings"])
    )


GENRE_MONTHLY_MOST_RATED_SQL = sql.top_n_per_group(
    f"SELECT genre, yearmonth, mid, count FROM ({MONTHLY_RATING_COUNTS_SQL}) JOIN {sql.match_genre_labels()} USING (mid)",
    "genre, yearmonth",
    _ORDER_BY_COUNT,
    10,
)


def most_rated_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy hitters (movies with at least 0.1% of all ratings) with approximate counts."""
    return sketches.find_heavy_hitters(SiteDataset(spark, folder)["ratings"])


def monthly_raters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each movie's distinct raters per month and overall, so repeat ratings do not inflate popularity."""
    return sketches.estimate_distinct_raters(SiteDataset(spark, folder)["ratings"])
