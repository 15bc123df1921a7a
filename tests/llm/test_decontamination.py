"""Test pigeonhole matching against a reference dynamic-programming edit distance."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemrank.llm.decontamination import (
    ItemIndex,
    Settings,
    closest_match,
    drop_contaminated,
    find_contamination,
)
from itemrank.runtime import create_literal_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    perturb_text,
    make_edge_case_rows,
    prose,
)

ITEM, LONG_ITEM = prose(1, 20), prose(2, 200)
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (None, "今天天气很好我们出去"),
    (4, None),
    (5, ""),
    (6, "Two"),
]


def edit_distance(pattern, text, anywhere: bool = True) -> int:
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_distance_matches_reference(pattern, window):
    match = closest_match(pattern, window, len(pattern) // 2)
    edits = edit_distance(pattern, window)

    if edits > len(pattern) // 2:
        assert match is None
    else:
        assert (
            match[0]
            == edits
            == edit_distance(pattern, window[match[1] : match[2]], anywhere=False)
        )


@pytest.mark.parametrize("error_percent", [0, 25, 45])
def test_pigeonhole_index_finds_all_matches(error_percent):
    rng = random.Random(error_percent)
    items, texts = (
        [rng.choices("abc", k=rng.randrange(length_limit)) for _ in range(40)]
        for length_limit in (16, 70)
    )
    table = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )

    results = ItemIndex(table, Settings(error_percent, least_words=3)).matches(
        [" ".join(text) for text in texts]
    )

    max_edits = [min(len(item) * error_percent // 100, len(item) - 3) for item in items]
    for text, matches in zip(texts, results):
        distances = dict(enumerate(edit_distance(item, text) for item in items))
        expected = {
            i: edits
            for i, edits in distances.items()
            if edits <= max_edits[i] or text == items[i] != []
        }
        assert {match[0]: match[2] for match in matches} == expected


@pytest.mark.parametrize("block_bytes", [600, 2**20])
def test_detects_and_drops_contaminated_documents(spark, block_bytes):
    reformatted_item = re.sub(" ", ",\n", ITEM.upper())
    contaminated_rows = [
        (1, f"é😀 {ITEM} {ITEM}"),
        (2, reformatted_item),
        (6, "two!"),
        (3, f"{prose(3, 30_000)} {perturb_text(LONG_ITEM, 50)}"),
        (None, "他说：今天天气很好，我们出去吧"),
        *2 * [(-8, ITEM)],
    ]
    clean_rows = [
        (4, perturb_text(ITEM, 6)),
        (5, ITEM[: len(ITEM) // 2]),
        (7, "one or two"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    items_df = create_literal_df(spark, ITEMS, "item_id bigint, text string")

    matches_df = find_contamination(
        docs_df, items_df, Settings(block_bytes=block_bytes)
    )
    clean_df = drop_contaminated(docs_df, items_df, Settings(block_bytes=block_bytes))

    expected = [
        (1, 1, 0),
        (2, 1, 0),
        (3, 2, 50),
        (6, 6, 0),
        (None, None, 0),
        (-8, 1, 0),
        (-8, 1, 0),
    ]
    assert collect_row_counts(matches_df, "doc_id", "item_id", "edits") == Counter(
        expected
    )
    assert collect_row_counts(matches_df.filter("doc_id = 1"), "start", "end") == {
        (3, 3 + len(ITEM)): 1
    }
    assert clean_df.columns == docs_df.columns and collect_row_counts(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_keeps_all_documents_when_items_are_empty(spark):
    empty_df = create_literal_df(spark, [], "item_id bigint, text string")
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), empty_df
    ).count() == len(make_edge_case_rows())
