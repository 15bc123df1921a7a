"""Test that the similarity join matches a brute-force all-pairs comparison regardless of block size."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemrank.llm import components, prefix_tree
from itemrank.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from itemrank.runtime import create_literal_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    perturb_text,
    make_edge_case_rows,
    prose,
    spaced_words,
)


def meets_jaccard_threshold(left: set, right: set, percent: int = 80) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force(rows: list[tuple]) -> list[tuple[int, int, set[int]]]:
    """Return each row's shingle count, its number of similar rows and the row indices in its connected component."""
    tokenized = [
        [word.encode().lower() for word in spaced_words(text)] for _, text in rows
    ]
    shingles = [
        set(zip(*(words[offset:] for offset in range(5)))) or {tuple(words)} - {()}
        for words in tokenized
    ]
    adjacency = [
        {
            i
            for i, right in enumerate(shingles)
            if len(right) < 2 * len(left) and meets_jaccard_threshold(left, right)
        }
        for left in shingles
    ]
    results = []
    for node in range(len(rows)):
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[i] for i in frontier)) - visited
        results.append((len(shingles[node]), len(adjacency[node] - {node}), visited))
    return results


def make_near_duplicate_rows() -> list[tuple]:
    base_text = prose(1, 120)
    shared_prefix = prose(2, 200)
    chain_words = prose(3, 400).split()
    texts = [
        *[prose(4)] * 40,
        *(perturb_text(base_text, seed % 4, seed) for seed in range(60)),
        *(f"{shared_prefix} {prose(100 + seed, 8 * (seed % 7))}" for seed in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(prose(200 + seed) for seed in range(20)),
        "a b c d e f g h",
        "a b c d e f g h i",
        "A  b\tC",
        "a b c",
        "a b",
        "É b",
        "é b",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, base_text)]


def as_sets(sets: list[set]) -> prefix_tree.Sets:
    sizes = np.array([len(members) for members in sets])
    elements = np.array(
        [element for members in sets for element in sorted(members)], np.int64
    )
    return prefix_tree.Sets(elements, np.repeat(np.arange(len(sets)), sizes), sizes)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.sampled_from([3, 70, 400]),
    st.sampled_from([30, 80, 100]),
    st.booleans(),
)
def test_prefix_tree_finds_each_similar_pair_once(
    seed, universe_size, percent, is_self_join
):
    rng = random.Random(seed)
    base_sets = [
        set(rng.sample(range(universe_size), rng.randint(1, universe_size)))
        for _ in range(3)
    ]
    sets = [
        rng.choice(base_sets)
        ^ set(rng.choices(range(universe_size), k=rng.choice([0, 1, 9])))
        for _ in range(40)
    ]
    indexed, probes = (sets, sets) if is_self_join else (sets[:15], sets[15:])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "_PROBE_CELLS", 64)
        results = list(
            prefix_tree.find_similar_sets(
                as_sets(indexed), None if is_self_join else as_sets(probes), percent
            )
        )

    pairs = [
        (set_id, match_id)
        for set_id, match_ids in results
        for match_id in match_ids.tolist()
    ]
    expected = [
        (i, j)
        for i, j in np.ndindex(len(indexed), len(probes))
        if meets_jaccard_threshold(indexed[i], probes[j], percent)
    ]
    if is_self_join:
        pairs, expected = [tuple(sorted(pair)) for pair in pairs], [
            (i, j) for i, j in expected if i < j
        ]
    assert sorted(pairs) == expected


@pytest.mark.parametrize("block_elements", [2_000, 2**19])
def test_components_and_degrees_match_brute_force(spark, block_elements):
    rows = make_near_duplicate_rows()

    components_df = find_similarity_components(
        documents(spark, rows), block_elements=block_elements
    )

    assert collect_row_counts(components_df) == Counter(
        (
            doc_id,
            num_shingles,
            min({rows[i][0] for i in component} - {None}, default=None),
            degree,
        )
        for (doc_id, _), (num_shingles, degree, component) in zip(
            rows, brute_force(rows)
        )
    )


@pytest.mark.parametrize("block_elements", [2_000, 2**19])
def test_deduplication_keeps_one_row_per_component(spark, block_elements):
    rows = make_near_duplicate_rows()
    docs_df = documents(spark, rows)

    deduplicated_df = drop_near_duplicates(docs_df, block_elements=block_elements)

    representatives = {
        min(component, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for *_, component in brute_force(rows)
    }
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        rows[i] for i in representatives
    )


def test_finds_component_roots_in_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (700, 700),
    ]

    roots_df = components.find_component_roots(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )

    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in [*range(301, 600), 999]),
    ]
    assert collect_row_counts(roots_df) == Counter(expected)
