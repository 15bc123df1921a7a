"""Alignment detects reworded licences and distinguishes similar ones. The copyright holders are fictitious."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from itemrank.llm.license_templates import TEMPLATES
from itemrank.llm.licenses import (
    TemplateIndex,
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    perturb_text,
    make_edge_case_rows,
    prose,
)

MIT = " ".join(TEMPLATES[0].text.split())


def detect_license_ids(*texts: str) -> list[list[str]]:
    return [
        [finding[0] for finding in findings]
        for findings in TemplateIndex(TEMPLATES, 0.8).findings(list(texts))
    ]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    increasing = [
        subseq
        for size in range(9)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_is_a_common_subsequence(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[left] == template[right] for left, right in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def test_repeated_words_align_between_anchors():
    pairs = patience_alignment(
        "one x the y two z the w three".split(), "one the two the three".split()
    )
    assert pairs == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{prose(i)}\n{template.text.upper()}\n{prose(-i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    assert detect_license_ids(*texts) == [[template.license] for template in TEMPLATES]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (perturb_text(MIT, 10), ["MIT"]),
        (
            MIT.replace("this software", "the Example Widget Toolkit by Example Ltd"),
            ["MIT"],
        ),
        (f"{MIT} {MIT}", ["MIT", "MIT"]),
        ("All rights reserved. " * 3, 3 * ["all-rights-reserved"]),
        (
            "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("Distributed under the terms of the MIT license.", ["MIT"]),
        (perturb_text(MIT, 30), []),
        (" ".join(reversed(MIT.split())), []),
        ("She studied under the MIT professor and lost her driving license.", []),
        ("All the rights were once reserved.", []),
    ],
)
def test_detects_reworded_licenses_without_false_positives(text, expected):
    assert detect_license_ids(text) == [expected]


def test_selects_most_restrictive_granted_license(spark):
    rows = [
        (
            1,
            "Copyright Example Ltd. All rights reserved. Released under the MIT License.",
        ),
        (
            2,
            f"{MIT} {prose(0, 40_000)} This work is licensed under the GNU General Public License, version 3.",
        ),
        (None, "😀 All rights reserved."),
    ]

    scanned = scan_licenses(documents(spark, rows + make_edge_case_rows()))

    expected = {
        (1, "MIT", "permissive"),
        (2, "GPL-3.0", "copyleft"),
        (None, "all-rights-reserved", "proprietary"),
    }
    assert (
        collect_row_counts(
            scanned.filter("license IS NOT NULL"), "doc_id", "license", "category"
        ).keys()
        == expected
    )
    assert scanned.filter("license IS NULL AND size(findings) = 0").count() == len(
        make_edge_case_rows()
    )
    assert scanned.filter("category = 'proprietary'").first().findings[0][2:] == (
        1.0,
        2,
        21,
    )
    assert "Exchange" not in get_query_plan(scanned)
