import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language_id, queries
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    values_by_doc_id,
    documents,
    generate_prose,
    read_parquet_rows,
)
from tests.support import to_multiset, create_df

TRAINING_ROWS = [
    ("de", "der hund und die katze schlafen über dem dach"),
    ("en", "the dog and the cat sleep on the roof"),
    ("en", "then the cat ate"),
    ("en", "then the cat ate"),
    ("en", None),
    ("xx", ""),
    (None, "nothing to learn"),
]


def train_model(spark, rows, **options):
    return train_language_model(
        create_df(spark, rows, "lang string, text string").coalesce(2), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, TRAINING_ROWS, order=3)


def code_lengths(texts, model):
    return language_id.code_lengths(pa.array(texts), model)


def reference_ppm_bits(training_texts, text, order):
    """Compute the PPM code length in bits, one byte at a time, using escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (
        b"\xff" * order + training_text.encode() for training_text in training_texts
    ):
        for pos in range(order, len(data)):
            for size in range(order + 1):
                context_counts[data[pos - size : pos]][data[pos]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None,
            (context_counts[data[pos - size : pos]] for size in range(order, -1, -1)),
        ):
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[data[pos]] or len(byte_counts)) / total)
            if byte_counts[data[pos]]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_across_blocks(model, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 16)
    texts = [
        "the cat and the dog",
        "",
        "die katze über",
        "日本語 zzz",
        "t",
        generate_prose(0, 300),
    ]
    training_by_lang = {
        lang: [text for label, text in TRAINING_ROWS if label == lang and text]
        for lang in ("de", "en")
    }
    expected = [
        [
            reference_ppm_bits(training_texts, text, 3)
            for training_texts in training_by_lang.values()
        ]
        for text in texts
    ]
    assert code_lengths([text.encode() for text in texts], model) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("context", [b"", b"the", b"qqe", b"qqq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    bits = code_lengths(
        [context + bytes([byte]) for byte in range(256)], model
    ) - code_lengths([context], model)
    assert np.exp2(-bits).sum(axis=0) == pytest.approx(1)


def test_only_rare_ngrams_require_tree_lookups(model, monkeypatch):
    lookup_sizes = []
    original_gram_bits = language_id._gram_bits
    monkeypatch.setattr(
        language_id,
        "_gram_bits",
        lambda *args: lookup_sizes.append(len(args[0])) or original_gram_bits(*args),
    )
    code_lengths([b"then the cat ate", b"then the cat ate?"], model)
    assert lookup_sizes == [1, 1]


@pytest.mark.parametrize("max_costs", [0, 21])
def test_common_ngram_limit_does_not_affect_results(
    spark, model, monkeypatch, max_costs
):
    monkeypatch.setattr(language_id, "MAX_COMMON_COSTS", max_costs)
    bounded_model = train_model(spark, TRAINING_ROWS, order=3)
    assert bounded_model.common.bits.size <= max_costs < model.common.bits.size
    docs = documents(
        spark,
        [
            "the cat",
            None,
            "",
            "12 ?!",
            "die katze über",
            "日本語 zzz",
            generate_prose(0, 300),
        ],
    )
    docs = docs.union(docs)
    assert to_multiset(identify_languages(docs, bounded_model)) == to_multiset(
        identify_languages(docs, model)
    )


@pytest.mark.parametrize(("max_pending", "rows"), [(1, 40), (8, 10), (100, 2)])
def test_ngram_counts_are_preaggregated_across_blocks(monkeypatch, max_pending, rows):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 4)
    monkeypatch.setattr(language_id, "MAX_PENDING_COUNTS", max_pending)
    batch = pa.record_batch(
        {"lang": ["en"] * 20 + ["xx"], "text": [b"abbb"] * 20 + [b""]}
    )
    counts = pa.Table.from_batches(
        language_id._count_ngrams([batch], order=0)
    ).to_pandas()
    assert len(counts) == rows
    assert counts.groupby(["lang", "gram"])["n"].sum().to_dict() == {
        ("en", ord("a")): 20,
        ("en", ord("b")): 60,
    }


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [
        "the cat",
        "der hund",
        None,
        "",
        "12 ?!",
        "the cat " * 2_000 + "die katze und der hund " * 200_000,
    ]
    predictions_df = identify_languages(documents(spark, texts), model).drop("text")
    assert values_by_doc_id(predictions_df, "lang_pred") == [
        "en",
        "de",
        "und",
        "und",
        "und",
        "de",
    ]
    assert values_by_doc_id(predictions_df, "score") == pytest.approx(
        [1, 1, 0, 0, 0, 1], abs=0.01
    )


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_model = train_model(spark, [("b", "same"), ("a", "same")])
    assert identify_languages(documents(spark, ["same"]), tied_model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_empty_model_predicts_undetermined(spark):
    assert values_by_doc_id(
        identify_languages(documents(spark, ["text"]), train_model(spark, [])),
        "lang_pred",
    ) == ["und"]


def test_pruned_model_respects_max_nodes_and_stays_normalized(spark):
    pruned_model = train_model(
        spark,
        [("a", generate_prose(0, 2_000)), ("b", generate_prose(1, 500).upper())],
        max_nodes=600,
    )
    assert all(
        100 < len(tree.seen.nodes) <= 300 for tree in pruned_model.trees.values()
    )
    bits = code_lengths(
        [b" th" + bytes([byte]) for byte in range(256)], pruned_model
    ) - code_lengths([b" th"], pruned_model)
    assert np.exp2(-bits).sum(axis=0) == pytest.approx(1)


def test_query_is_accurate_on_held_out_documents(spark, sample_tables):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(sample_tables, "documents")
    }
    rows = queries.language_id(spark, sample_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
