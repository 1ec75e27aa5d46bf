import itertools
import random

import pytest

from tallyhouse.folders import ScratchFolder
from tallyhouse.llm import jaccard_tiles, queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.corpus import documents, replace_words, generate_prose, read_parquet_rows
from tests.support import to_multiset, create_df

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(texts_by_id, width, percent):
    """Compare all pairs of texts and return (doc_id, n_shingles, component_id, n_links) for each document."""
    shingle_sets = {}
    for doc_id, text in texts_by_id.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    neighbors = {doc_id: [] for doc_id in shingle_sets}
    for a, b in itertools.permutations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            neighbors[a].append(b)
    components = {}
    for root in sorted(shingle_sets):
        queue = [root]
        for doc_id in queue:
            if doc_id not in components:
                components[doc_id] = root
                queue += neighbors[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in shingle_sets
    ]


def assert_matches_brute_force(spark, texts, width, percent):
    actual_df = jaccard_components(documents(spark, texts), width, percent).select(
        *COLUMNS
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_components(dict(enumerate(texts)), width, percent)
    )


@pytest.fixture
def shipped_sets(monkeypatch):
    """Record the number of set-to-tile assignments in each comparison round."""
    counts = []
    original = jaccard_tiles.partial_overlaps

    def partial_overlaps_spy(assignments, segments):
        counts.append(assignments.selectExpr("explode(others)").count())
        return original(assignments, segments)

    monkeypatch.setattr(jaccard_tiles, "partial_overlaps", partial_overlaps_spy)
    return counts


def test_groups_larger_than_a_block_match_brute_force(spark, monkeypatch, either_join):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", 7)
    base_text = generate_prose(0, 150)
    long_text = generate_prose(1, 30_000)
    texts = [replace_words(base_text, seed % 70, seed % 5) for seed in range(90)]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "É a",
        "é a",
        long_text,
        replace_words(long_text, 1, 300),
    ]
    assert_matches_brute_force(spark, texts, 3, 90)


@pytest.mark.parametrize("percent", [51, 80, 100])
def test_small_sets_at_the_threshold_match_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz"[: size + 3], size))
        for size in [*range(1, 24)] * 6
    ]
    assert_matches_brute_force(spark, texts, 1, percent)


def test_shared_boilerplate_generates_no_candidates(spark, shipped_sets):
    jaccard_components(
        documents(
            spark,
            [
                f"{generate_prose(0, 100)} {generate_prose(seed, 100)}"
                for seed in range(1, 200)
            ],
        )
    )
    assert shipped_sets == [0]


def test_clustering_large_near_duplicate_group_scales_linearly(
    spark, monkeypatch, shipped_sets
):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", 20)
    texts = [f"{generate_prose(0, 100)} page {n}" for n in range(1_000)]
    assert to_multiset(drop_near_duplicates(documents(spark, texts))) == to_multiset(
        [(0, texts[0])]
    )
    # An all-pairs comparison would replicate each set to 50 tiles.
    assert shipped_sets[0] < 4 * len(texts) and shipped_sets[1:] == [0]


def test_detects_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", 1)
    texts = [replace_words(generate_prose(n // 2, 200), n, 1) for n in range(40)]
    assert to_multiset(drop_near_duplicates(documents(spark, texts))) == to_multiset(
        list(enumerate(texts))[::2]
    )


@pytest.mark.parametrize("block_sets", [2, 9])
def test_disabling_link_counts_preserves_components(spark, monkeypatch, block_sets):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", block_sets)
    texts = [
        replace_words(
            replace_words(generate_prose(0, 150), seed % 9, 2), seed, 1 + seed % 3
        )
        for seed in range(100, 220)
    ]
    actual_df = jaccard_components(
        documents(spark, texts), 3, 90, count_links=False
    ).select(*COLUMNS)
    expected = brute_force_components(dict(enumerate(texts)), 3, 90)
    assert to_multiset(actual_df) == to_multiset(
        (*row, None if n_links else 0) for *row, n_links in expected
    )


def test_long_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges_df = create_df(
        spark,
        [*itertools.pairwise(nodes), (500, 400), (400, 500), (7, 7)],
        "a bigint, b bigint",
    )
    with ScratchFolder(spark) as scratch:
        assert to_multiset(connected_components(edges_df, scratch)) == to_multiset(
            [*((node, 0) for node in range(1, 200)), (500, 400)]
        )


def test_keeps_one_row_per_component_with_duplicate_rows_and_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 200) for seed in range(3))
    expected = [(1, text_a), (5, text_b), (None, text_c), (8, ""), (8, ""), (9, None)]
    duplicates = [
        (1, text_a),
        (5, replace_words(text_a, 0, 1)),
        (None, text_a),
        (6, text_b),
        (None, text_c),
    ]
    assert to_multiset(
        drop_near_duplicates(documents(spark, duplicates + expected))
    ) == to_multiset(expected)


def test_query_matches_brute_force(spark, small_tables):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(small_tables, "documents")
    }
    assert to_multiset(queries.jaccard_join(spark, small_tables)) == to_multiset(
        brute_force_components(texts_by_id, 3, 90)
    )
