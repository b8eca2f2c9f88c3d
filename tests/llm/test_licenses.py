import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm.license_texts import Template, standard_templates
from blotter.llm.licenses import (
    LicenseScanner,
    align,
    longest_increasing_subsequence,
    scan_licenses,
)
from blotter.llm.queries import document_licenses, read_table
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)

SCANNER = LicenseScanner(standard_templates(), min_coverage=0.8)
FULL_TEXT_TEMPLATES = [
    template for template in standard_templates() if not template.required
]
LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def ascending(pairs) -> bool:
    return all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert ascending(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(ascending, combinations(pairs, len(subsequence) + 1)))


@given(st.text("abcdef"), st.text("abcdef"))
def test_align_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert ascending(pairs) and all(left[i] == right[j] for i, j in pairs)
    assert len(align(left, left)) == len(left)


def test_align_anchors_repeated_words_when_unique_within_gap():
    assert align("1a2K3a4", "5a6K7a8") == [(1, 1), (3, 3), (5, 5)]
    assert align("1a23a4", "5a67a8") == []
    assert align("ABCD", "DABC") == [(0, 1), (1, 2), (2, 3)]


def test_every_template_matches_itself_at_correct_offsets():
    padding = (
        "İ 😀 " + generate_text(random.Random(13), 50, "the of and th er mit") + "\n"
    )
    for template in standard_templates():
        notice = template.text.strip().rstrip("./")
        [match] = SCANNER.scan(f"{padding}{notice}.\n{padding}")
        assert match == (
            template.license,
            1.0,
            len(padding),
            len(padding) + len(notice),
        )


@pytest.mark.parametrize(
    "template", FULL_TEXT_TEMPLATES, ids=lambda template: template.license
)
def test_matches_edited_text_but_not_truncated_or_shuffled_text(template):
    rng = random.Random(14)
    words = template.text.split()
    [match] = SCANNER.scan(
        apply_random_edits(rng, template.text, len(words) // 8)
        .upper()
        .replace(" ", "\n * ")
    )
    assert match.license == template.license and 0.8 <= match.coverage < 1
    assert not SCANNER.scan(" ".join(words[: len(words) // 2]))
    assert not SCANNER.scan(" ".join(rng.sample(words, len(words))))


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Distributed under the MIT licence", ["MIT"]),
        ("released under the GPLv2", ["GPL-2.0"]),
        (
            "Licensed under the terms of the GNU Lesser General Public License v3.0",
            ["LGPL-3.0"],
        ),
        ("Released under the MIT License. " * 3, ["MIT"] * 3),
        (
            "All rights reserved. " + FULL_TEXT_TEMPLATES[3].text * 2,
            ["BSD-3-Clause"] * 2 + ["LicenseRef-All-Rights-Reserved"],
        ),
        ("Released under the Acme License.", []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("Er kam mit dem Zug, all seats were reserved under the license.", []),
    ],
)
def test_detects_license_statements(text, licenses):
    assert [match.license for match in SCANNER.scan(text)] == licenses


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    long_text = "the license " * 100_000
    dual_license_text = (
        "Released under the MIT License or released under the ISC License"
    )
    docs_df = make_documents_df(
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text + "all rights reserved"),
        (50, dual_license_text),
        (50, dual_license_text),
    )
    result_df = scan_licenses(
        docs_df.withColumns(
            {"license": F.lit(1), "coverage": F.lit("x"), "Matches": F.lit(2)}
        )
    )
    expected = [(doc_id, None, 0.0, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(50, "MIT", 1.0, [("MIT", 1.0, 0, 30), ("ISC", 1.0, 34, 64)])] * 2
    reserved_license = LICENSE_STATEMENTS["All rights reserved."]
    assert to_multiset(result_df.drop("text")) == to_multiset(
        [
            *expected,
            (
                None,
                reserved_license,
                1.0,
                [(reserved_license, 1.0, len(long_text), len(long_text) + 19)],
            ),
        ]
    )


def test_handles_custom_templates_and_empty_input(spark):
    custom_templates = [Template("House", "for use in this house only")]
    assert (
        scan_licenses(
            make_documents_df((1, "For use in our house only.")), custom_templates
        )
        .first()
        .coverage
        == 5 / 6
    )
    assert not scan_licenses(make_documents_df()).collect()


def test_detected_licenses_match_statements_in_sample_data(spark, samples):
    rows = read_table(spark, samples, "documents").collect()
    expected = [
        (row.doc_id, license_id)
        for row in rows
        for statement, license_id in LICENSE_STATEMENTS.items()
        for _ in range(row.text.count(statement))
    ]
    result_rows = document_licenses(spark, samples).collect()
    assert len(result_rows) == len(rows) and expected
    assert to_multiset(
        [(row.doc_id, match.license) for row in result_rows for match in row.matches]
    ) == to_multiset(expected)
