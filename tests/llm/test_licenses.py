"""Tests for license patterns, the keyword prefilter and overlapping match resolution."""

import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from studylog.llm.license_rules import RULES, Priority, parse_rules
from studylog.llm.licenses import BASE_PHRASES_SQL, license_scan_query, scan_licenses
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    make_documents_df,
    physical_plan,
)

# These notices are synthetic test data and do not grant any license.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "Under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public License v2.1 or later": "gpl,lgpl-2.1-or-later",
    "SPDX-License-Identifier: AGPL-3.0-or-later OR Apache-2.0": "agpl-3.0-or-later,apache-2.0",
    "Released under the MIT License.": "mit",
    "Copyright (c) 2019 Nobody. ALL\nRIGHTS  RESERVED": "copyright,reserved",
    "This is not in the public domain.": "not-public-domain",
    "She was admitted to MIT, took the Apache trail, and was cc'd by post.": "",
    "acc by, cc bye, all rights reservedé": "",
}


@pytest.fixture(scope="module")
def phrases():
    """Generate a few matching phrases per rule, as (rule, phrase) pairs."""
    examples = []
    for rule in RULES:

        @settings(
            max_examples=4,
            derandomize=True,
            deadline=None,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(
                re.compile(rule.pattern.replace("_", "any"), re.A), fullmatch=True
            )
        )
        def collect_example(rule, phrase):
            examples.append((rule, phrase))

        collect_example(rule)
    return examples


def brute_force(text):
    """Apply every rule without the prefilter and resolve overlaps by pairwise comparison."""
    matches = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(
            f" (?:{rule.pattern.replace('_', '[^ ]+')})(?= )", f" {text} "
        ):
            start = text.count(" ", 0, match.start())
            matches.append(
                (start, -start - match[0].count(" "), -rule.priority, rule_index)
            )
    return [
        (RULES[match[3]].label, match[0], -match[1])
        for match in sorted(matches)
        if not any(
            other < match and other[1] <= match[1] and other[2] <= match[2]
            for other in matches
        )
    ]


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        license_scan_query(spark, corpus_dir), BASE_PHRASES_SQL, corpus_dir
    )


def test_notices_get_most_specific_label_and_base_labels(spark):
    scanned = scan_licenses(make_documents_df(spark, list(NOTICES)))
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned))
    rows = scanned.collect()
    assert {row.text: row.labels for row in rows} == NOTICES
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)


def test_counts_all_base_phrase_occurrences(spark):
    result = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, ["x CC-BY, cc cc by; General Public License", None]
            )
        )
    )
    actual = [
        (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
        for r in result.values()
    ]
    assert actual == [(9, 3, 1, 6, "cc-by,gpl"), (0, 0, None, None, "")]


def test_every_phrase_contains_a_keyword_of_its_rule(phrases):
    assert len(RULES) >= 300
    assert [
        pair for pair in phrases if not set(pair[0].keywords) & set(pair[1].split())
    ] == []


def test_scan_matches_brute_force(spark, phrases):
    shuffled = random.Random(0).sample([phrase for _, phrase in phrases], len(phrases))
    texts = [
        " ".join(shuffled[start : start + 6]) for start in range(0, len(shuffled), 6)
    ]
    for row in scan_licenses(make_documents_df(spark, texts)).collect():
        assert [match[:3] for match in row.detections] == brute_force(row.text)


def test_suppressing_a_match_requires_equal_or_higher_priority(spark):
    rules = [
        *parse_rules("wide ; b ; a b c d", Priority.HINT),
        *parse_rules(
            "first ; b ; b c\nsecond ; b ; b c\ninner ; c ; c\nacross ; d ; c d",
            Priority.NAME,
        ),
    ]
    [row] = scan_licenses(make_documents_df(spark, ["a b c d"]), rules).collect()
    assert [match[:3] for match in row.detections] == [
        ("wide", 0, 4),
        ("first", 1, 3),
        ("across", 2, 4),
    ]


def test_scans_document_with_many_notices(spark):
    [row] = scan_licenses(
        make_documents_df(spark, ["CC BY-SA 4.0, " * 20_000])
    ).collect()
    assert (row.n_base, row.last_word, len(row.detections)) == (20_000, 99_995, 20_000)
