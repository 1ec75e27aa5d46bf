"""Licence detection using an ordered table of signature rules.

Text is lowercased and tokenized into words, so punctuation, comment markers and line breaks are
ignored. A rule's regex runs only where its keyword occurs, and most text has no keyword. When
detections overlap, the higher-priority one suppresses the other. At equal priority, a detection
suppresses any that it contains, and for identical spans the earlier rule takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.columns import (
    struct_array_literal,
    let,
    find_all_matches,
    or_empty,
    with_struct_fields,
)
from tallyhouse.llm.license_rules import CONFIDENCE, MAX_RULE_WORDS, RULES, LicenseRule

# Digits, lowercase letters and all non-ASCII characters.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Texts are scanned in chunks, so a keyword triggers its rules only locally and a detection is
# compared only with nearby ones. Chunks overlap, so the result is the same as that of a single scan.
STRETCH_WORDS = 512

RULE_FIELDS = "rule: int, label: string, evidence: string, confidence: double, keyword: string, regex: string"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, and the sorted ``labels`` and highest ``score`` of unsuppressed ones.

    A detection holds its rule's index, label, evidence and confidence, its zero-based ``first_word``
    and ``last_word``, and a ``suppressed`` flag. Each row is scanned in full and independently,
    without a shuffle. A text that is null or has no detections gets no labels and score 0.

    Duplicate rows get the same result. Empty input returns no rows. Existing columns with the same
    names as the added ones are replaced.
    """

    def scan_words(words: Column) -> Column:
        chunk_starts = sequence(lit(0), size(words), lit(STRETCH_WORDS))
        matches = flatten(
            array_compact(
                transform(chunk_starts, lambda start: _scan_chunk(words, start, rules))
            )
        )
        return let(matches, lambda detections: _summarize_detections(words, detections))

    return with_struct_fields(
        docs, let(find_all_matches(lower(or_empty()), WORD), scan_words)
    )


def _summarize_detections(words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    return struct(
        size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
        coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias("score"),
    )


def _scan_chunk(words: Column, start: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the detections that start in one chunk, or null if the chunk and its margins have no keyword."""
    offset = greatest(start - MAX_RULE_WORDS, lit(0))
    padded_chunk = F.slice(
        words, offset + 1, start - offset + STRETCH_WORDS + 2 * MAX_RULE_WORDS
    )
    keywords = array_distinct(
        F.filter(
            padded_chunk,
            lambda word: word.isin(sorted({rule.keyword for rule in rules})),
        )
    )
    indexed_words = transform(
        padded_chunk,
        lambda word, i: concat(lit(" "), word, lit("#"), (offset + i).cast("string")),
    )

    def apply_rules(chunk_keywords: Column) -> Column:
        active_rules = F.filter(
            _rule_table(rules),
            lambda rule: array_contains(chunk_keywords, rule["keyword"]),
        )
        matches = let(
            array_join(indexed_words, ""),
            lambda text: transform(active_rules, lambda rule: _match_rule(text, rule)),
        )
        return when(
            size(chunk_keywords) > 0,
            let(sort_array(flatten(matches)), resolve_overlaps),
        )

    def resolve_overlaps(matches: Column) -> Column:
        in_chunk = F.filter(
            matches,
            lambda match: match["first_word"].between(start, start + STRETCH_WORDS - 1),
        )
        return transform(
            in_chunk,
            lambda match: match.withField(
                "suppressed",
                exists(matches, lambda other: _takes_precedence(other, match)),
            ),
        )

    return let(keywords, apply_rules)


def _rule_table(rules: Sequence[LicenseRule]) -> Column:
    """Build an array literal of the rules, rewritten for ``word#index`` tokens so matches carry their position."""

    def to_row(index: int, rule: LicenseRule) -> dict:
        regex = r"(?U) (?=((?:" + rule.pattern.replace(" ", r"(?:#\d+ )") + r")#\d+))"
        return {
            **rule._asdict(),
            "rule": index,
            "confidence": CONFIDENCE[rule.evidence],
            "regex": regex,
        }

    return struct_array_literal(
        (to_row(index, rule) for index, rule in enumerate(rules)), RULE_FIELDS
    )


def _match_rule(indexed_text: Column, rule: Column) -> Column:
    def to_detection(match: Column) -> Column:
        return struct(
            regexp_extract(match, r"#(\d+)", 1).cast("long").alias("first_word"),
            substring_index(match, "#", -1).cast("long").alias("last_word"),
            *[
                rule[name].alias(name)
                for name in ("rule", "label", "evidence", "confidence")
            ],
        )

    return transform(regexp_extract_all(indexed_text, rule["regex"], 1), to_detection)


def _takes_precedence(detection: Column, other: Column) -> Column:
    overlaps = (detection["first_word"] <= other["last_word"]) & (
        other["first_word"] <= detection["last_word"]
    )
    contains = (detection["first_word"] <= other["first_word"]) & (
        other["last_word"] <= detection["last_word"]
    )
    is_longer = (
        detection["last_word"] - detection["first_word"]
        > other["last_word"] - other["first_word"]
    )
    wins_tie = (
        (detection["confidence"] == other["confidence"])
        & contains
        & (is_longer | (detection["rule"] < other["rule"]))
    )
    return overlaps & ((detection["confidence"] > other["confidence"]) | wins_tie)
