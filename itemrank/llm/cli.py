"""CLI with one command per corpus operator. Each input is a Parquet path or another command's ``--output``."""

import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from itemrank.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    quotations,
    sharding,
)
from itemrank.llm.frames import configure_session
from itemrank.llm.outputs import resolve_committed_path, write_if_changed
from itemrank.options import call_with_options, get_parameters, parse_options
from itemrank.runtime import build_session

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def filter_quality(docs: DataFrame, output: str, threshold: float = 0.5):
    """Filter documents by a weighted vote of the quality rules."""
    quality_rules.keep_good(docs, threshold=threshold).write.parquet(output)


@command
def score_quality(docs: DataFrame, labels: DataFrame, output: str):
    """Score every document with a classifier trained on a labelled subset (doc_id, quality)."""
    quality_classifier.score_quality(docs, labels).write.parquet(output)


@command
def find_similar(docs: DataFrame, output: str, words: int = 5, percent: int = 80):
    """Assign each document to a near-duplicate cluster and count its similarity links."""
    jaccard_join.find_similarity_components(docs, words, percent).write.parquet(output)


@command
def drop_near_duplicates(
    docs: DataFrame, output: str, words: int = 5, percent: int = 80
):
    """Keep one document per cluster of exact and near duplicates."""
    jaccard_join.drop_near_duplicates(docs, words, percent).write.parquet(output)


@command
def dedup_lines(docs: DataFrame, output: str, min_documents: int = 10):
    """Remove lines that appear in many documents of a corpus."""
    line_dedup.dedup_corpus(docs, min_documents).write.parquet(output)


@command
def dedup_new_lines(
    docs: DataFrame, index: str, batch: str, output: str, min_documents: int = 10
):
    """Add a named batch to a persistent index and remove its lines that are frequent across all batches so far."""
    line_index = line_dedup.LineIndex(docs.sparkSession, index, min_documents)
    line_dedup.dedup_batch(line_index, batch, docs).write.parquet(output)


@command
def decontaminate(
    docs: DataFrame, items: DataFrame, output: str, settings: decontamination.Settings
):
    """Drop documents that contain an exact or fuzzy match of a test item (item_id, text)."""
    decontamination.drop_contaminated(docs, items, settings).write.parquet(output)


@command
def scan_licenses(docs: DataFrame, output: str, coverage: float = 0.8):
    """Detect each document's licence and its position in the text."""
    licenses.scan_licenses(docs, coverage=coverage).write.parquet(output)


@command
def identify_languages(docs: DataFrame, labelled: DataFrame, output: str):
    """Predict each document's language with a model trained on (doc_id, text, lang) rows."""
    language_id.identify_language(docs, language_id.train(labelled)).write.parquet(
        output
    )


@command
def mix(docs: DataFrame, labelled: DataFrame, output: str, targets: mixing.Targets):
    """Resample to the target source and domain weights, using a classifier trained on (doc_id, text, domain) rows."""
    mixing.mix(docs, mixing.train_classifier(labelled), targets).write.parquet(output)


@command
def shard(docs: DataFrame, output: str, shards: int = 40, group: str = "text"):
    """Write shards balanced by bytes, tokens and rows. Rows with the same group column value share a shard."""
    sharding.write_shards(docs, sharding.assign_shards(docs, shards, group), output)


@command
def format_chats(messages: DataFrame, output: str):
    """Convert (conv_id, turn, role, text) threads with quoted replies into chats with the quotes removed."""
    quotations.format_conversations(quotations.link_replies(messages)).write.parquet(
        output
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command unless its output is up to date, and print the output directory. Return 1 for invalid input."""
    options = parse_options(
        "itemrank.llm", "Spark jobs that prepare a text corpus.", COMMANDS, argv
    )
    app_name = f"itemrank.llm {options['command']}"
    function = COMMANDS[options["command"]]
    spark = configure_session(build_session(app_name))
    tables = [
        table
        for table, parameter in get_parameters(function).items()
        if parameter.annotation is DataFrame
    ]
    paths = {table: resolve_committed_path(spark, options[table]) for table in tables}

    def write_output(output_dir: str) -> None:
        inputs = {table: spark.read.parquet(path) for table, path in paths.items()}
        call_with_options(function, options | inputs | {"output": output_dir})

    try:
        print(
            write_if_changed(
                spark, options["output"], write_output, list(paths.values()), options
            )
        )
    except AnalysisException as exc:
        print(f"{app_name}: {exc}", file=sys.stderr)
        return 1
    return 0
