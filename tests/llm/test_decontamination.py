import re

import pytest

from tallyhouse.folders import ScratchFolder
from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    item_shingles,
    mark_contaminated,
    sketch_items,
)
from tests.llm.corpus import documents, replace_words, generate_prose, read_parquet_rows
from tests.support import to_multiset, create_df


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_contamination(docs, items, percent=80):
    doc_sets, item_sets = (
        [(key, shingles(text)) for key, text in rows] for rows in (docs, items)
    )
    return [
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_sets
        for item_id, item_set in item_sets
        if item_set and 100 * len(item_set & doc_set) >= percent * len(item_set)
    ]


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("percent", [40, 80])
def test_exact_edited_and_truncated_items_match_brute_force(
    spark, either_join, percent
):
    items = [
        (size, generate_prose(size, size))
        for size in (4, 5, 9, 14, 21, 36, 37, 60, 300)
    ]
    passages = [replace_words(text, n, n) for _, text in items for n in range(4)]
    passages += [
        text[: len(text) * tenths // 10] for _, text in items for tenths in (5, 8, 9)
    ]
    texts = [
        f"{generate_prose(f'before {n}', 80)} {passage} {generate_prose(f'after {n}', 80)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        None,
        "",
        f"{generate_prose('long', 100_000)} {items[3][1].upper().replace(' ', ',\n')}",
    ]
    matches_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), percent=percent
    )
    expected = brute_force_contamination(enumerate(texts), items, percent)
    assert (len(texts) - 1, 14, 1.0) in expected
    assert to_multiset(
        matches_df.select("key.id", "item_id", "containment")
    ) == to_multiset(expected)


def test_items_that_share_a_template_match_brute_force(spark, either_join):
    template = generate_prose("template", 40)
    items = [(n, f"{template} {generate_prose(n, n)}") for n in range(30)]
    texts = [
        template,
        generate_prose("clean", 60),
        *(replace_words(text, n, n % 3) for n, text in items),
    ]
    matches_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert to_multiset(
        matches_df.select("key.id", "item_id", "containment")
    ) == to_multiset(brute_force_contamination(enumerate(texts), items))


def test_sketches_exclude_shared_template_shingles(spark):
    template = generate_prose("template", 40)
    items_df = benchmark(
        spark, [(n, f"{template} {generate_prose(n, 12)}") for n in range(200)]
    )
    with ScratchFolder(spark) as scratch:
        sketches_df = sketch_items(
            scratch.store(item_shingles(items_df, 5)), 80, scratch
        )
        assert sketches_df.select("item").distinct().count() == 200
        assert sketches_df.join(
            item_shingles(benchmark(spark, [(0, template)]), 5), "hash"
        ).isEmpty()


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, generate_prose(n, 20)) for n in range(10_000)]
    docs = documents(spark, ["\n".join(text for _, text in items)])
    assert mark_contaminated(docs, benchmark(spark, items)).first().item_ids == list(
        range(10_000)
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    item_text = generate_prose(0, 20)
    other_text = generate_prose(1, 20)
    clean_text = generate_prose(2, 50)
    items_df = benchmark(
        spark, [(1, item_text), (1, item_text), (None, other_text), (3, None), (4, "")]
    )
    docs = documents(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (1, clean_text),
            (None, other_text),
            (None, clean_text),
            (2, None),
        ],
    )
    assert to_multiset(drop_contaminated(docs, items_df)) == to_multiset(
        [(1, clean_text), (None, clean_text), (2, None)]
    )
    contaminated_df = (
        mark_contaminated(docs, items_df)
        .filter("contaminated")
        .selectExpr("doc_id", "size(item_ids)")
    )
    assert to_multiset(contaminated_df) == to_multiset([(1, 1), (1, 1), (None, 0)])


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [generate_prose(0, 20)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_matches_brute_force(spark, sample_tables):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_tables, "documents")
    ]
    leaks = brute_force_contamination(
        docs,
        [tuple(row.values()) for row in read_parquet_rows(sample_tables, "benchmark")],
    )
    rows = queries.benchmark_leaks(spark, sample_tables).collect()
    actual = [
        (row.doc_id, int(item_id))
        for row in rows
        if row.contaminated
        for item_id in row["items"].split(",")
    ]
    assert (
        len(rows) == len(docs)
        and leaks
        and to_multiset(actual) == to_multiset(leak[:2] for leak in leaks)
    )
