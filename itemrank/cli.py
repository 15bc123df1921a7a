"""Command-line interface with one subcommand per job. Each command's parameters become its options."""

import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from itemrank import queries
from itemrank.functions.vectors import SUPPLIED_DIMENSIONS
from itemrank.operators import genres, profiles
from itemrank.operators.als import Settings
from itemrank.operators.live import WINDOW_SIZE
from itemrank.operators.ratings import training_triples
from itemrank.options import call_with_options, parse_options
from itemrank.plans import deliveries, loading, refresh, search, serving
from itemrank.plans.adhoc import run_sql
from itemrank.plans.comparison import compare_methods
from itemrank.plans.content import run_content
from itemrank.plans.factors import (
    learn_model,
    publish_likely_next,
    run_offline,
    search_settings,
    train_until_converged,
)
from itemrank.plans.live import NEIGHBOURS_PER_MOVIE, backfill, refresh_neighbours
from itemrank.plans.loading import Delivery
from itemrank.plans.statistics import (
    fold_in_rating_file,
    publish_statistics,
    read_labels,
    run_statistics,
    store_monthly_totals,
)
from itemrank.runtime import build_session
from itemrank.sources import delimited, schemas
from itemrank.sources.connectors import (
    Connector,
    replace_table,
    write_bucketed,
    write_table,
)
from itemrank.sources.feeds import Feed
from itemrank.sources.messages import decode_messages
from itemrank.sources.search import DEFAULT_INDEX, DOCUMENTS_PER_FILE
from itemrank.sources.tables import Retention, Warehouse
from itemrank.streaming import ingest, recommendations
from itemrank.streaming import statistics as running_statistics
from itemrank.streaming.genre_lists import start_genre_top_stream
from itemrank.streaming.recent import start_recent_ratings_stream
from itemrank.streaming.running import await_termination

COMMANDS: dict[str, Callable] = {}

_STORED_SCHEMAS = {
    "movies": schemas.MOVIE,
    "ratings": schemas.RATING,
    "tags": schemas.TAG,
}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def load(
    warehouse: Warehouse,
    movies: str,
    ratings: str,
    tags: str | None = None,
    strict: bool = False,
    buckets: int | None = None,
    index: str = DEFAULT_INDEX,
):
    """Load the source text files into keyed tables, and export movies with their tags for the search index."""
    loading.load(
        Delivery(movies, ratings, tags),
        warehouse,
        strict=strict,
        buckets=buckets,
        index=index,
    ).show()


@command
def audit(warehouse: Warehouse):
    """Count duplicates, nulls and references to unknown movies in the loaded tables."""
    profiles.audit(*(_stored(warehouse, name) for name in _STORED_SCHEMAS)).show()


@command
def merge_movies(warehouse: Warehouse, file: str):
    """Merge a movie file into the loaded catalogue."""
    origins = deliveries.merge_movie_file(
        delimited.read_numbered_lines(warehouse.spark, file), warehouse
    )
    origins.groupBy("origin").count().show()


@command
def merge_ratings(warehouse: Warehouse, file: str):
    """Append a rating file to the shared ratings table, and upsert each user's current rating per movie."""
    lines = delimited.read_lines(warehouse.spark, file)
    if not warehouse["current_ratings"].exists():
        deliveries.store_current_ratings(_stored(warehouse, "ratings"), warehouse)
    deliveries.merge_rating_file(lines, warehouse)
    deliveries.add_rating_file(lines, warehouse)


@command
def merge_tags(warehouse: Warehouse, file: str, index: str = DEFAULT_INDEX):
    """Merge a tag file into the search documents, and export those that changed."""
    if not warehouse["search_documents"].exists():
        search.store_documents(
            _stored(warehouse, "movies"), _stored(warehouse, "tags"), warehouse
        )
    search.apply_tag_file(delimited.read_lines(warehouse.spark, file), warehouse, index)


@command
def export_search(
    warehouse: Warehouse,
    index: str = DEFAULT_INDEX,
    documents_per_file: int = DOCUMENTS_PER_FILE,
):
    """Export one search document per loaded movie as bulk index requests."""
    movies = _stored(warehouse, "movies")
    tags = _stored(warehouse, "tags")
    print(
        search.export_movies(
            movies, tags, warehouse, index=index, documents_per_file=documents_per_file
        ).folder()
    )


@command
def statistics(
    warehouse: Warehouse,
    ratings: str | None = None,
    movies: str | None = None,
    labels: str | None = None,
    list_size: int = 10,
    output: Connector | None = None,
):
    """Publish rating counts, monthly counts, average scores and the top movies per genre."""
    ratings = ratings or warehouse.path("ratings")
    movies = movies or warehouse.path("movies")
    run_statistics(
        ratings, movies, warehouse, labels=labels, list_size=list_size, output=output
    )


@command
def add_to_statistics(
    warehouse: Warehouse,
    file: str,
    labels: str | None = None,
    list_size: int = 10,
    output: Connector | None = None,
):
    """Append a rating file to the ratings table, and update statistics incrementally without rescanning old ratings."""
    lines = delimited.read_lines(warehouse.spark, file)
    ratings = warehouse["ratings"]
    if not warehouse["monthly_totals"].exists():
        store_monthly_totals(
            ratings.read(), warehouse, ratings.required_version().marks
        )
    deliveries.add_rating_file(lines, warehouse)
    fold_in_rating_file(lines, warehouse)
    publish_statistics(
        _load_genre_matches(warehouse, labels), warehouse, list_size, output
    )


@command
def offline(
    warehouse: Warehouse,
    settings: Settings,
    ratings: str | None = None,
    user_list_size: int = 10,
    movie_list_size: int = 20,
    recall: float | None = None,
    output: Connector | None = None,
):
    """Train the ALS model, and publish each user's top movies and each movie's similar movies."""
    sizes = {"user_list_size": user_list_size, "movie_list_size": movie_list_size}
    run_offline(
        ratings or warehouse.path("ratings"),
        warehouse,
        settings,
        recall=recall,
        output=output,
        **sizes,
    )


@command
def likely_next(
    warehouse: Warehouse,
    settings: Settings,
    list_size: int = 10,
    output: Connector | None = None,
):
    """Publish each user's top unrated movies, ranked by ALS score adjusted for popularity."""
    model = learn_model(warehouse.path("ratings"), warehouse, settings)
    publish_likely_next(
        model, training_triples(_stored(warehouse, "ratings")), warehouse, list_size
    )
    serving.export_tables(warehouse, output, "user_recs")


@command
def converge(
    warehouse: Warehouse,
    ratings: str | None = None,
    most_sweeps: int = 30,
    tolerance: float = 0.01,
):
    """Train the ALS model until convergence, and show the learning curve."""
    ratings = ratings or warehouse.path("ratings")
    train_until_converged(
        ratings, warehouse, Settings(sweeps=most_sweeps), tolerance
    ).show(most_sweeps)


@command
def choose_model(warehouse: Warehouse, ratings: str | None = None):
    """Tune the ALS rank and regularisation, and store the candidate with the lowest held-out error."""
    search_settings(ratings or warehouse.path("ratings"), warehouse).show()


@command
def content(
    warehouse: Warehouse,
    movies: str | None = None,
    list_size: int = 10,
    share: float | None = None,
    output: Connector | None = None,
):
    """Publish each movie's most similar movies by description."""
    run_content(
        movies or warehouse.path("movies"),
        warehouse,
        list_size=list_size,
        share=share,
        output=output,
    )


@command
def compare(warehouse: Warehouse, settings: Settings, list_size: int = 10):
    """Compare recommendation methods by hit rate on each user's most recently rated movie."""
    compare_methods(
        _stored(warehouse, "ratings"), _stored(warehouse, "movies"), list_size, settings
    ).show()


@command
def full_refresh(
    warehouse: Warehouse,
    settings: Settings,
    movies: str,
    ratings: str,
    tags: str,
    labels: str | None = None,
):
    """Build every offline table from the source files, and publish them together as one release."""
    print(
        refresh.full_refresh(
            Delivery(movies, ratings, tags), warehouse, labels=labels, settings=settings
        ).root
    )


@command
def neighbours(
    warehouse: Warehouse,
    vectors: str | None = None,
    dimensions: int = SUPPLIED_DIMENSIONS,
    size: int = NEIGHBOURS_PER_MOVIE,
    recall: float | None = None,
):
    """Publish nearest neighbours from supplied vectors or the trained model. A running live job picks them up."""
    refresh_neighbours(vectors, warehouse, dimensions, size, recall)


@command
def backfill_live(warehouse: Warehouse, window_size: int = WINDOW_SIZE):
    """Backfill each user's live recommendations from the loaded ratings. Run before the live job first starts."""
    backfill(_stored(warehouse, "ratings"), warehouse, window_size)


@command
def live(
    warehouse: Warehouse,
    feed: Feed,
    vectors: str | None = None,
    ratings: str | None = None,
    window_size: int = WINDOW_SIZE,
    every: str | None = None,
):
    """Update each user's live recommendations from a stream of event files."""
    await_termination(
        recommendations.start_live_recs_stream(
            feed,
            vectors,
            warehouse,
            ratings=ratings,
            window_size=window_size,
            every=every,
        )
    )


@command
def live_statistics(
    warehouse: Warehouse,
    feed: Feed,
    labels: str | None = None,
    every: str | None = None,
):
    """Update counts, averages, and monthly and genre rankings from a stream of event files."""
    events = feed.records(warehouse.spark, schemas.EVENT)
    genre_matches = _load_genre_matches(warehouse, labels)
    await_termination(
        start_genre_top_stream(
            events, _stored(warehouse, "ratings"), genre_matches, warehouse, every=every
        ),
        running_statistics.start_movie_statistics_stream(events, warehouse, every),
        running_statistics.start_monthly_charts_stream(events, warehouse, every=every),
    )


@command
def live_ratings(warehouse: Warehouse, feed: Feed, every: str | None = None):
    """Stream event files into the shared ratings table, and update each user's recent and current ratings."""
    events = feed.records(warehouse.spark, schemas.EVENT)
    await_termination(
        ingest.start_latest_ratings_stream(
            events, _stored(warehouse, "ratings"), warehouse, every
        ),
        start_recent_ratings_stream(events, warehouse, every=every),
        ingest.start_event_append_stream(events, warehouse, every=every),
    )


@command
def live_unseen(warehouse: Warehouse, feed: Feed, every: str | None = None):
    """Update the unrated neighbours of each user's most recently rated movie from a stream of event files."""
    events = feed.records(warehouse.spark, schemas.EVENT)
    await_termination(
        recommendations.start_unseen_candidates_stream(
            events, _stored(warehouse, "ratings"), warehouse, every=every
        )
    )


@command
def live_tags(warehouse: Warehouse, feed: Feed, every: str | None = None):
    """Update each movie's tags from a stream of tag files."""
    await_termination(
        running_statistics.start_movie_tags_stream(
            feed.records(warehouse.spark, schemas.TAG), warehouse, every
        )
    )


@command
def ingest_messages(warehouse: Warehouse, feed: Feed, every: str | None = None):
    """Decode a stream of raw rating messages into deduplicated, typed events, and append them to any loaded ratings."""
    messages = feed.records(warehouse.spark, schemas.MESSAGE)
    streams = ingest.ingest_messages(messages, warehouse, every)
    if warehouse["ratings"].exists():
        streams.append(
            ingest.start_event_append_stream(
                decode_messages(messages).filter("valid"),
                warehouse,
                "added_messages",
                every,
            )
        )
    await_termination(*streams)


@command
def ingest_files(
    warehouse: Warehouse,
    path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Ingest rating files as they arrive in a directory, and append them to any loaded ratings."""
    lines = Feed(path, "text", files_per_batch).lines(warehouse.spark)
    streams = ingest.load_rating_files(lines, warehouse, every)
    if warehouse["ratings"].exists():
        valid_ratings = delimited.validate_lines(lines, delimited.RATINGS).records()
        streams.append(
            ingest.start_rating_append_stream(
                valid_ratings, warehouse, "added_files", every
            )
        )
    await_termination(*streams)


@command
def fetch(warehouse: Warehouse, table: str, ids: str, rows: int = 20):
    """Show the rows of a keyed table, such as user_recs or ratings_by_user, for the given comma-separated ids."""
    serving.fetch(warehouse, table, map(int, ids.split(","))).show(rows, truncate=False)


@command
def sql(warehouse: Warehouse, text: str, rows: int = 20):
    """Run a SQL query against the warehouse tables and show the result. The query may call year_month(seconds)."""
    tables = {name: warehouse[name].read() for name in warehouse.table_names()}
    run_sql(warehouse.spark, text, **tables).show(rows, truncate=False)


@command
def query(warehouse: Warehouse, name: str, folder: str):
    """Run a predefined query over a directory of Parquet tables, and store the result under the query's name."""
    registry = queries.get_queries()
    if name not in registry:
        raise SystemExit(
            f"There is no query {name}. There are: {', '.join(sorted(registry))}"
        )
    warehouse[name].replace(registry[name](warehouse.spark, folder)).read().show()


@command
def bucket(warehouse: Warehouse, table: str, key: str, buckets: int = 256):
    """Write a bucketed copy of a table to Spark's catalog, so joins with tables bucketed alike avoid a shuffle."""
    name = f"{table}_in_{key}_buckets"
    write_bucketed(warehouse[table].read(), name, warehouse.path(name), key, buckets)


@command
def send(
    warehouse: Warehouse,
    table: str,
    format: str,
    options: str = "{}",
    mode: str = "replace",
):
    """Export a table to any Spark data source, such as a serving store. Pass connector options as a JSON object."""
    df = warehouse[table].read()
    target = Connector(format, json.loads(options))
    if mode == "replace":
        replace_table(df, target)
    else:
        write_table(df, target, mode)


@command
def compact(warehouse: Warehouse, table: str):
    """Compact a table's upserts into its base files, and list the superseded directories."""
    print(*warehouse[table].compact().superseded(), sep="\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 if the input is invalid or missing."""
    options = parse_options(
        "itemrank", "Spark jobs behind a movie rating site.", COMMANDS, argv
    )
    retention = (
        None
        if options["retain_seconds"] is None
        else Retention(options["retain_seconds"])
    )
    options["warehouse"] = Warehouse(
        build_session(f"itemrank {options['command']}"), options["warehouse"], retention
    )
    try:
        call_with_options(COMMANDS[options["command"]], options)
    except (
        loading.DeliveryRefused,
        schemas.SchemaMismatch,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"itemrank {options['command']}: {error}", file=sys.stderr)
        return 1
    return 0


def _stored(warehouse: Warehouse, name: str) -> DataFrame:
    return schemas.enforce_schema(warehouse[name].read(), _STORED_SCHEMAS[name])


def _load_genre_matches(warehouse: Warehouse, labels: str | None) -> DataFrame:
    return genres.match_labels(
        _stored(warehouse, "movies"), read_labels(warehouse.spark, labels)
    )
