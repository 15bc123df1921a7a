"""Tests for the built-in corpus queries and the pipeline on generated tables, hand-crafted cases and empty tables."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from itemrank.llm import jaccard_join, mixing, quality_rules, queries, sharding
from itemrank.llm.outputs import resolve_committed_path
from itemrank.runtime import materialize
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    perturb_text,
    make_edge_case_rows,
    prose,
)
from tests.stopping import InjectedFailure, inject_failure

QUERIES = {
    name: member
    for name, member in vars(queries).items()
    if inspect.isfunction(member)
    and list(inspect.signature(member).parameters) == ["spark", "folder"]
}
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_queries_concurrently(
    spark, folder: str, queries_by_name: dict
) -> dict[str, pa.Table]:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                queries_by_name,
                pool.map(
                    lambda query: query(spark.newSession(), folder).toArrow(),
                    queries_by_name.values(),
                ),
            )
        )


@pytest.fixture(scope="module")
def ask(spark):
    """Yield a function that runs DuckDB SQL against the generated tables and all query results."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        for name, result in run_queries_concurrently(spark, folder, QUERIES).items():
            connection.register(name, result)
        yield lambda sql: pa.table(connection.sql(sql))


def get_single_row(table: pa.Table) -> tuple:
    [row] = table.to_pylist()
    return tuple(row.values())


@pytest.mark.parametrize("name", ["deduplicated_lines", "similar_documents"])
def test_query_matches_reference_sql(ask, name):
    assert_same_table(ask(f"FROM {name}"), ask(getattr(queries, f"{name.upper()}_SQL")))


def test_base_counts_match_reference_sql(ask):
    counts = ask("SELECT * EXCLUDE (kept, quality, objections) FROM quality_verdicts")
    assert_same_table(counts, ask(queries.QUALITY_BASE_COUNTS_SQL))


@pytest.mark.parametrize(
    ("right", "rows"),
    [
        (
            "kept = (labels.quality = 1)",
            "quality_verdicts JOIN labels USING (doc_id) WHERE NOT base_failed",
        ),
        (
            "predicted = quality",
            "quality_scores JOIN labels USING (doc_id) WHERE held_out",
        ),
        (
            "lang_pred = lang",
            "document_languages JOIN documents USING (doc_id) WHERE held_out",
        ),
        ("domain = lang", "mixture_rates JOIN documents USING (doc_id)"),
    ],
)
def test_predictions_match_labels(ask, right, rows):
    accuracy, row_count = get_single_row(
        ask(f"SELECT avg(({right})::INT), count(*) FROM {rows}")
    )
    assert accuracy >= 0.98 and row_count > 100


def test_every_verbatim_benchmark_item_is_reported(ask):
    expected_count, detected_count = get_single_row(ask("""
        SELECT count(*), count(edits) FROM documents d JOIN benchmark b ON contains(d.text, b.text)
        LEFT JOIN contaminated_documents USING (doc_id, item_id)"""))
    assert expected_count == detected_count > 0


def test_license_is_detected_iff_document_has_notice(ask):
    assert get_single_row(ask("""
        SELECT bool_and((license IS NOT NULL) = regexp_matches(text, '(?i)licensed? |license\\.|rights reserved'))
        FROM document_licenses JOIN documents USING (doc_id)""")) == (True,)


def test_shard_sizes_are_balanced(ask):
    sizes = ask("SELECT sum(size)::BIGINT AS size FROM document_shards GROUP BY shard")[
        "size"
    ].to_pylist()
    assert len(sizes) == queries.SHARDS and max(sizes) <= 1.02 * min(sizes)


def test_empty_tables_give_empty_results(spark, tmp_path):
    results = run_queries_concurrently(
        spark, write_tables(tmp_path), {"pipeline": corpus_pipeline.run, **QUERIES}
    )
    assert {name: len(result) for name, result in results.items()} == dict.fromkeys(
        results, 0
    )


def test_pipeline_resumes_after_failure_and_uses_updated_benchmark(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 150), "en", "web") for doc_id in range(60)]
    output_dir = str(tmp_path / "output")
    folder = write_tables(tmp_path, documents=rows, benchmark=[(1, rows[3][1])])
    with inject_failure(mixing, "train_classifier"), pytest.raises(InjectedFailure):
        corpus_pipeline.build_shards(spark, folder, output_dir)
    pq.write_table(
        pa.table({"item_id": [2], "text": [rows[4][1]]}), tmp_path / "benchmark.parquet"
    )

    with inject_failure(quality_rules, "keep_good"), inject_failure(
        jaccard_join, "drop_near_duplicates"
    ):
        shards_path = corpus_pipeline.build_shards(spark, folder, output_dir)
    with inject_failure(sharding, "assign_shards"), inject_failure(
        sharding, "write_shards"
    ):
        assert corpus_pipeline.build_shards(spark, folder, output_dir) == shards_path

    written = spark.read.parquet(shards_path)
    manifest = spark.read.parquet(
        resolve_committed_path(spark, f"{output_dir}/sharding")
    )
    assert collect_row_counts(
        written, "doc_id", "text", "lang", "source"
    ) == dict.fromkeys(rows[:4] + rows[5:], 1)
    assert collect_row_counts(written, "doc_id", "shard") == collect_row_counts(
        manifest, "doc_id", "shard"
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    benchmark_text = prose(999, 25)
    clean_rows = [
        (doc_id, prose(doc_id, 150, "fr" if doc_id % 5 == 0 else "en"))
        for doc_id in range(100, 400)
    ]
    bad_rows = [
        (500, " | ".join(prose(500).split())),
        (501, clean_rows[1][1]),
        (502, perturb_text(clean_rows[2][1], 1)),
    ]
    rows = [
        *clean_rows,
        *bad_rows,
        (503, f"{prose(503)} {perturb_text(benchmark_text, 2)}"),
    ]
    labelled_rows = [
        (*row, "fr" if row[0] % 5 == 0 else "en", "hot" if row[0] % 4 else "small")
        for row in rows
    ]
    docs = documents(
        spark,
        [*labelled_rows, *((*row, None, None) for row in make_edge_case_rows())],
        ", lang string, source string",
    )
    folder = write_tables(tmp_path, benchmark=[(1, benchmark_text)])
    columns = docs.columns
    ids_by_stage = []

    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage.append([row.doc_id for row in docs.select("doc_id").collect()])

    filtered, deduplicated, decontaminated, mixed, sharded = map(set, ids_by_stage)
    assert filtered - {-6} == {
        *range(100, 400),
        501,
        502,
        503,
        -8,
        None,
        2**63 - 1,
        -(2**63),
    }
    assert (
        filtered - deduplicated == {501, 502, 2**63 - 1}
        and ids_by_stage[1].count(-8) == 2
    )
    assert deduplicated - decontaminated == {503}
    assert sharded == mixed < decontaminated
    rare_ids, common_ids = (
        {doc_id for doc_id in range(100, 400) if doc_id % 20 == remainder}
        for remainder in (0, 1)
    )
    assert len(rare_ids & mixed) > len(common_ids & mixed)
