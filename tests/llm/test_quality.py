import re
from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpus import (
    values_by_doc_id,
    documents,
    generate_prose,
    read_parquet_rows,
    split_words,
)
from tests.support import to_multiset

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\r\nx\nx\n\n",
        "😀\xa0b\x0bc\x1cd #<>",
    ]
    texts += [generate_prose(0, 100_000) * 2, "\x85\n\x85"]
    assert to_multiset(
        assess_quality(documents(spark, texts)).select(*BASE_METRICS)
    ) == to_multiset(map(brute_force, texts))


def test_each_rule_rejects_violating_text(spark):
    lines = [generate_prose(seed, 12) for seed in range(10)]
    cases = {
        "length": generate_prose(0, 49),
        "word_length": " ".join(f"the {'x' * 30}{n}" for n in range(40)),
        "symbols": generate_prose(0, 60) + " #######",
        "stop_words": " ".join(f"word{n}" for n in range(60)),
        "repeated_words": f"{generate_prose(0, 30)} " * 2,
        "repeated_lines": generate_prose(0, 90) + "\nmenu" * 9,
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    assessed_df = assess_quality(
        documents(spark, [*cases.values(), generate_prose(0, 50), None])
    )
    assert values_by_doc_id(assessed_df, "failed_rules") == [
        *([name] for name in cases),
        [],
        ["length"],
    ]


def test_thresholds_are_inclusive_and_only_required_metrics_are_computed(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.5)]
    docs = documents(spark, ["a #", "a ##", ""])
    assert assess_quality(docs, rules).columns == [
        "doc_id",
        "text",
        "n_words",
        "n_symbols",
        "failed_rules",
        "kept",
    ]
    assert values_by_doc_id(filter_by_quality(docs, rules), "text") == ["a #", ""]
    with pytest.raises(ValueError, match="n_words"):
        assess_quality(docs, [QualityRule("typo", "n_wrods", at_least=1)])


def test_query_matches_brute_force_and_labels(spark, sample_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_tables).collect()
    }
    for doc in read_parquet_rows(sample_tables, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert tuple(row[name] for name in BASE_METRICS) == brute_force(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
    for label in read_parquet_rows(sample_tables, "labels"):
        assert rows_by_id[label["doc_id"]].kept == (
            label["quality"] == 1 and not rows_by_id[label["doc_id"]].base_failed
        )
