"""Line deduplication with the sorted-run index matches a plain Python reference implementation."""

import random
from collections import Counter

import pytest

from itemrank.llm.line_dedup import (
    LineIndex,
    dedup_batch,
    dedup_corpus,
    hash_document_lines,
)
from itemrank.sources import files
from tests.comparing import get_query_plan
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows
from tests.stopping import InjectedFailure, inject_failure


def key(line: str) -> bytes:
    return line.encode().strip(b" \t\n\x0b\x0c\r").lower()


def brute_force(
    rows: list[tuple], seen_rows: list[tuple], min_documents: int
) -> Counter:
    doc_frequency = Counter(
        line
        for _, text in seen_rows
        for line in set(map(key, (text or "").split("\n"))) - {b""}
    )
    cleaned = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_frequency[key(line)] < min_documents
        ]
        cleaned[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return cleaned


def make_multiline_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    lines = [
        "Menu",
        " MENU\r",
        "",
        "  ",
        "É",
        "é",
        " menu",
        *(f"line {i}" for i in range(70)),
    ]
    return [
        (doc_id, "\n".join(["Home"] * (doc_id % 3 == 0) + rng.choices(lines, k=5)))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 7])
def test_removes_common_lines_from_every_document(spark, batches):
    rows = [
        *make_multiline_rows(60, 0),
        *make_edge_case_rows(),
        *2 * [(70, "Home\nx\nHome")],
        (71, "alone\n" * 20_000),
        (None, "home"),
    ]

    cleaned = dedup_corpus(documents(spark, rows), min_documents=4, batches=batches)

    assert collect_row_counts(cleaned) == brute_force(rows, rows, 4)


def test_deduplicates_batches_incrementally_across_restarts(spark, tmp_path):
    seen_rows = []
    for day in range(3):
        rows = make_multiline_rows(15, day)
        seen_rows += rows
        with inject_failure(files, "create_small_file"), pytest.raises(InjectedFailure):
            LineIndex(spark, str(tmp_path), 3).add(
                f"day {day}", hash_document_lines(documents(spark, rows))
            )

        index = LineIndex(spark, str(tmp_path), 3)
        assert collect_row_counts(
            dedup_batch(index, f"day {day}", documents(spark, rows))
        ) == brute_force(rows, seen_rows, 3)

    assert collect_row_counts(
        dedup_batch(index, "day 2", documents(spark, rows))
    ) == brute_force(rows, seen_rows, 3)
    assert [len(level) for level in index.levels] == [1, 1]
    plan = get_query_plan(index.common_lines())
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
