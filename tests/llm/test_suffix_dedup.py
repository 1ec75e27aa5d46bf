import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tallyhouse.llm import queries
from tallyhouse.llm.byte_blocks import sliding_uint64_view
from tallyhouse.llm.multikey_sort import sort_strings
from tallyhouse.llm.suffix_dedup import choose_splitters, remove_repeats
from tallyhouse.llm.suffix_runs import split_into_runs, assign_buckets
from tests.llm.corpus import (
    values_by_doc_id,
    documents,
    replace_words,
    generate_prose,
    read_parquet_rows,
)
from tests.support import to_multiset


def brute_force_dedup(texts, length):
    """Return the removed spans and remaining bytes for each text. Texts must be in document ID order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_brute_force(spark, texts, length, bucket_suffixes):
    rows = sorted(
        remove_repeats(documents(spark, texts), length, bucket_suffixes).collect()
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows
    ] == brute_force_dedup(texts, length)


@settings(deadline=None, database=None)
@given(strategies.text("a\0é", min_size=20, max_size=200), strategies.integers(8, 20))
def test_multikey_quicksort_sorts_suffixes_stably(text, length):
    data = text.encode() * 2
    starts = np.arange(len(data) - length + 1)
    order, differs_from_previous = sort_strings(
        sliding_uint64_view(data), starts, length, np.zeros_like(starts)
    )
    assert list(order) == sorted(starts, key=lambda start: data[start : start + length])
    suffixes = [data[start : start + length] for start in order]
    assert list(differs_from_previous) == [
        current != previous for current, previous in zip(suffixes, [None, *suffixes])
    ]


@pytest.mark.parametrize("bucket_suffixes", [1_500, 10**6])
def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, bucket_suffixes
):
    base_text = generate_prose(0, 300)
    passage = generate_prose(1, 40)
    texts = [
        base_text,
        None,
        "",
        base_text,
        "é" * 400,
        "abc" * 300,
        passage[:99],
        "\0" * 150,
        base_text[500:601],
        "x" * 100,
    ]
    texts += [replace_words(base_text, seed, seed) for seed in range(1, 9)]
    texts += [
        f"{generate_prose(seed, 20)} {passage} {generate_prose(-seed, 9)}"
        for seed in range(10, 50)
    ]
    assert_matches_brute_force(spark, texts, 100, bucket_suffixes)


@pytest.mark.parametrize("length", [8, 13])
def test_random_texts_over_binary_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(90)],
        length,
        200,
    )


def test_text_longer_than_a_block_matches_brute_force(spark):
    long_text = generate_prose(2, 50_000)
    assert_matches_brute_force(
        spark,
        [
            long_text[131_000:131_200],
            long_text + long_text[100_000:140_000],
            "z" * 300_000,
        ],
        100,
        100_000,
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_prose(3, 100).replace("é", "e")[:120]
    assert values_by_doc_id(
        remove_repeats(documents(spark, [text[:60], text[60:], text])), "removed_spans"
    ) == [[], [], []]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(4, 50)
    other_text = generate_prose(5, 50)
    docs = documents(
        spark,
        [
            (None, text),
            (-7, text),
            (-7, text),
            (3, other_text + "a"),
            (3, other_text + "b"),
        ],
    )
    kept_lengths = to_multiset(
        remove_repeats(docs, bucket_suffixes=200).selectExpr(
            "doc_id", "length(kept_bytes)"
        )
    )
    assert kept_lengths == to_multiset(
        [
            (None, 0),
            *[(-7, len(text.encode()))] * 2,
            (3, len(other_text.encode()) + 1),
            (3, 1),
        ]
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    passage = generate_prose(6, 30).encode()[:100]
    rows = [
        {"id": n, "variant": 0, "start": 0, "text": passage + bytes([n % 251])}
        for n in range(2_000)
    ]
    texts_df = spark.createDataFrame(
        pa.Table.from_pylist(rows), "id long, variant long, start int, text binary"
    )
    splitters = choose_splitters(texts_df, 100, 200)
    runs = pd.concat(split_into_runs(pa.RecordBatch.from_pylist(rows), 100))
    bucket_sizes = Counter()
    for run in assign_buckets(
        runs, splitters, np.array([splitter.lead for splitter in splitters]), 100
    ).itertuples():
        bucket_sizes[run.bucket] += run.size - 99
    assert bucket_sizes.total() == 4_000 and max(bucket_sizes.values()) < 500


def test_query_matches_brute_force(spark, small_tables):
    rows = sorted(
        read_parquet_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    )
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_dedup([row["text"] for row in rows], 100)
    ):
        size = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_multiset(queries.suffix_dedup(spark, small_tables)) == to_multiset(
        expected
    )
