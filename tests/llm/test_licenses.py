import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import queries, queries_sql
from affinity.llm.license_rules import DISCLAIMED, RULES
from affinity.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_one_row_per_input,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql, get_physical_plan

# Synthetic license notices mapped to the labels of their unsuppressed detections.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "the GNU General Public License as published by the Free Software\nFoundation, "
    "either version 3 of the License": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT Licence. All rights reserved.": [
        "mit",
        "mit",
        "proprietary",
    ],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This is not licensed under the GPL, but BSD-style licensed.": ["bsd"],
    "It is compatible with the MIT license.": [],
    "Distributed under the Frobnitz Shared License": ["other"],
    "Tous droits réservés": ["proprietary"],
    "The summit license plate, an mit licensee, accby": [],
}


def scan_licenses_reference(text: str) -> list[tuple]:
    """Apply every rule without prefiltering and resolve overlapping detections pairwise."""
    normalised = f" {' '.join(re.findall(r'[a-z0-9\x80-\U0010ffff]+', text))} "
    detections = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised):
            start, end = (normalised.count(" ", 0, offset) for offset in match.span())
            detections.append(
                (set(range(start, end)), rule.priority, rule_index, rule.label)
            )
    return sorted(
        (min(word_indices), max(word_indices), label)
        for word_indices, priority, rule_index, label in detections
        if label != DISCLAIMED
        and not any(p > priority and w & word_indices for w, p, _, _ in detections)
        and not any(p == priority and w > word_indices for w, p, _, _ in detections)
        and not any(
            p == priority and w == word_indices and i < rule_index
            for w, p, i, _ in detections
        )
    )


def generate_sample_matches() -> list[str]:
    samples = []
    letters = st.characters(
        categories=["Ll", "Nd"], max_codepoint=255, include_characters=" ’"
    )

    @settings(max_examples=4, derandomize=True, database=None, deadline=None)
    @given(st.data())
    def draw(rule, data):
        samples.append(
            data.draw(st.from_regex(rule.pattern, fullmatch=True, alphabet=letters))
        )
        assert rule.keyword in samples[-1].split(), rule

    for rule in RULES:
        draw(rule)
    return samples


def test_base_phrases_match_sql(spark, small_dir):
    result = queries.license_report(spark, small_dir)
    assert_matches_sql(
        result.drop("labels", "score"), small_dir, queries_sql.BASE_LICENSE_PHRASES
    )
    for row in result.filter("n_base > 0").collect():
        assert {*row.base_labels.split(",")} <= {
            *row.labels.split(",")
        } and 0 < row.score <= 1


def test_priority_and_containment_resolve_overlaps(spark):
    rows = sorted(scan_licenses(documents(spark, NOTICES)).collect())
    assert [[detection.label for detection in row.detections] for row in rows] == list(
        NOTICES.values()
    )
    assert rows[0].labels == ["cc-by", "cc-by-nc-sa"] and rows[8].labels == ["mit"]


def test_all_rules_match_reference_scan(spark):
    samples = generate_sample_matches()
    texts = [" ".join(samples[start::30]) for start in range(30)]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    for text, row in zip(texts, rows, strict=True):
        assert sorted(
            (d.first, d.last, d.label) for d in row.detections
        ) == scan_licenses_reference(text)


def test_scan_uses_no_shuffle_or_python_udfs(spark, small_dir):
    result = scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert_no_python_udfs(result)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_long_text_with_many_notices(spark):
    text = generate_text(50_000, 1) + " CC-BY" * 20_000
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert (row.n_words, len(row.detections), row.base_places[-1].first) == (
        90_000,
        20_000,
        89_998,
    )


@pytest.mark.parametrize("rules", [RULES, []], ids=["all rules", "no rules"])
def test_handles_edge_case_rows_and_empty_table(spark, rules):
    rows = scan_licenses(make_edge_case_documents(spark), rules).collect()
    assert_one_row_per_input(rows)
    assert all(row.labels == [] and row.score == 0 for row in rows)
    assert {row.n_words for row in rows if row.doc_id in (3, 4, 5)} == {0}
    assert scan_licenses(documents(spark, []), rules).count() == 0
