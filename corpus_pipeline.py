"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last return
rows of ``docs`` with the schema unchanged. Edge cases are handled as each operator documents: the first stage drops
null and empty texts, the second drops duplicate rows, and an empty table passes through every stage.

``python corpus_pipeline.py TABLES OUTPUT`` also writes the shards. If interrupted, rerun it to resume.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itemrank.llm import decontamination, jaccard_join, mixing, quality_rules, sharding
from itemrank.llm.frames import configure_session
from itemrank.llm.outputs import write_if_changed
from itemrank.llm.queries import fit_language_classifier, shard_manifest, table
from itemrank.runtime import build_session, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules."""
    configure_session(spark)
    return quality_rules.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    configure_session(spark)
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages without replacement, weighting each by the square root of its size."""
    configure_session(spark)
    return mixing.mix(
        docs, fit_language_classifier(docs), mixing.Targets(most_copies=1)
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest that assigns each document a shard and slot."""
    configure_session(spark)
    return shard_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]
# Tables a stage reads in addition to its input documents.
EXTRA_INPUT_TABLES = {"benchmark_decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is written to shared Parquet and read back."""
    return spark.read.parquet(
        materialize_stages(spark, sf_dir, scratch_folder(spark, "pipeline"))[-1]
    )


def materialize_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> list[str]:
    """Write each stage's result under ``output_dir`` and return the paths. Stages with unchanged inputs are skipped."""

    def write_stage(stage: Callable, input_path: str, output_path: str) -> None:
        stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(output_path)

    paths = [f"{sf_dir}/documents.parquet"]
    for name, stage in STAGES:
        inputs = [
            paths[-1],
            *(
                f"{sf_dir}/{table_name}.parquet"
                for table_name in EXTRA_INPUT_TABLES.get(name, [])
            ),
        ]
        paths.append(
            write_if_changed(
                spark,
                f"{output_dir}/{name}",
                partial(write_stage, stage, paths[-1]),
                inputs,
            )
        )
    return paths[1:]


def build_shards(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    """Run ``materialize_stages``, write the remaining documents as shards, and return the shard directory."""
    *_, mixed_path, manifest_path = materialize_stages(spark, sf_dir, output_dir)
    write_fn = partial(
        sharding.write_shards,
        spark.read.parquet(mixed_path),
        spark.read.parquet(manifest_path),
    )
    return write_if_changed(
        spark, f"{output_dir}/shards", write_fn, [mixed_path, manifest_path]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a text corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result and for the shards"
    )
    given = parser.parse_args()
    print(build_shards(build_session("corpus pipeline"), given.tables, given.output))
