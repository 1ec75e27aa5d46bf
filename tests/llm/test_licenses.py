import re

import hypothesis
import pytest
from hypothesis import strategies

from tallyhouse.llm import licenses, queries
from tallyhouse.llm.license_rules import MAX_RULE_WORDS, RULES, parse_rules
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    values_by_doc_id,
    documents,
    generate_prose,
    read_parquet_rows,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Synthetic license notices and their expected labels.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General\n * Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "rights-reserved",
    ],
    "see https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "MIT License or Apache License, Version 2.0": ["apache-2.0", "mit"],
    "TOUS DROITS RÉSERVÉS": ["rights-reserved"],
    "Ein Gnu mit Lizenz; submit licenses to acc by ten, émit license, MİT License": [],
    "": [],
    None: [],
}


def example_text_for_rule(rule):
    """Generate a non-empty string that matches the rule's regex."""
    generate_only = hypothesis.settings(
        database=None, derandomize=True, phases=[hypothesis.Phase.generate]
    )
    return hypothesis.find(
        strategies.from_regex(f"(?:{rule.pattern})", fullmatch=True),
        bool,
        settings=generate_only,
    )


def test_notices_get_their_most_specific_label(spark):
    scanned_df = scan_licenses(documents(spark, list(NOTICES)))
    assert values_by_doc_id(scanned_df, "labels") == list(NOTICES.values())
    assert [0 < score <= 1 for score in values_by_doc_id(scanned_df, "score")] == list(
        map(bool, NOTICES.values())
    )


def test_every_rule_can_pass_its_keyword_prefilter(spark):
    examples = [example_text_for_rule(rule) for rule in RULES]
    assert (
        len(RULES) >= 200
        and max(len(example.split()) for example in examples) <= MAX_RULE_WORDS
    )
    detections_per_doc = values_by_doc_id(
        scan_licenses(documents(spark, examples)), "detections"
    )
    assert [
        RULES[i]
        for i, detections in enumerate(detections_per_doc)
        if i not in {detection.rule for detection in detections}
    ] == []


def test_overlaps_are_resolved_by_priority_then_containment_then_order(spark):
    rules = parse_rules(
        "long hint a a b c\n short name b b\n first name d d e\n second name d d e\n inner name e e"
    )
    rules += parse_rules("beside name f e f")
    assert values_by_doc_id(
        scan_licenses(documents(spark, ["a b c d e f"]), rules), "labels"
    ) == [["beside", "first", "short"]]


@pytest.mark.parametrize("stretch", [1, 7])
def test_chunk_size_does_not_affect_results(spark, monkeypatch, stretch):
    docs = documents(spark, [" ".join(filter(None, NOTICES)) * 3])
    expected = scan_licenses(docs).collect()
    monkeypatch.setattr(licenses, "STRETCH_WORDS", stretch)
    assert scan_licenses(docs).collect() == expected


def test_detects_all_notices_in_long_text(spark):
    detections = (
        scan_licenses(
            documents(spark, [f"{generate_prose(0, 100_000)} {'CC-BY ' * 3_000}"])
        )
        .first()
        .detections
    )
    assert [detection.first_word for detection in detections] == list(
        range(100_000, 106_000, 2)
    )


def test_query_matches_brute_force_on_literal_phrases(spark, sample_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.license_scan(spark, sample_tables).collect()
    }
    for doc in read_parquet_rows(sample_tables, "documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for size in (2, 4)
            for start in range(len(words) - size + 1)
        )
        matches = {start: PHRASES[ngram] for start, ngram in ngrams if ngram in PHRASES}
        row, labels = rows_by_id[doc["doc_id"]], sorted(set(matches.values()))
        position_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
