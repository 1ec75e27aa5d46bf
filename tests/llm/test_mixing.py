from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tallyhouse.llm import mixing, queries
from tallyhouse.llm.mixing import (
    apply_mix,
    mix_sources,
    plan_mix,
    explode_copies,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import values_by_doc_id, read_parquet_rows, split_words
from tests.support import to_multiset, create_df


def create_corpus_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, source string, text string")


def skewed_rows():
    """Return rows with one dominant source, several small ones, one with only null text, and a null source."""
    sources = ["big"] * 30 + ["b", "b", "B", "é", "", None, "silent"]
    return [
        (n, sources[n % 37], None if n % 37 == 36 else "word " * (n * n % 11))
        for n in range(6_000)
    ]


def reference_capped_targets(sizes, budget):
    """Cap targets at twice the source size, redistributing the remaining budget until none exceeds its cap."""
    weights = {
        name: (3, 1, 2)[n % 3]
        for n, name in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped_targets = {}
    while True:
        remaining, total_weight = budget * sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        targets = {
            name: remaining * weight / total_weight for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in targets if targets[name] > 2 * sizes[name]]
        ):
            return targets | capped_targets
        for name in over_cap:
            capped_targets[name] = 2 * sizes[name]
            del weights[name]


def test_histogram_sampling_matches_sorting_by_hash(spark, monkeypatch, either_join):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 6)
    mix_df = queries.standard_mix(create_corpus_df(spark, skewed_rows()))
    rows_by_source = defaultdict(list)
    for row in mix_df.orderBy(
        shiftrightunsigned(xxhash64(lit(0).cast("long"), "doc_id"), 4)
    ).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(len(split_words(row.text)) for row in rows)
        for name, rows in rows_by_source.items()
    }
    for name, target in reference_capped_targets(sizes, 1.5).items():
        epochs, remaining = divmod(int(target + 0.5), sizes[name] or 1)
        for row in rows_by_source[name]:
            assert (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            assert not row.size or row.copies == epochs + (2 * remaining >= row.size)
            remaining -= row.size


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    docs = create_corpus_df(spark, skewed_rows()).filter("length(text) > 0")
    plan = plan_mix(
        docs, round_robin_weights([3, 1, 2]), [0, 0.2, 0.7, 5], max_epochs=2
    )
    empty_mix, small_mix, large_mix, full_mix = (
        values_by_doc_id(apply_mix(docs, plan, budget), "copies")
        for budget in (0, 0.2, 0.7, 5)
    )
    assert set(empty_mix) == {0} and set(full_mix) == {2}
    assert all(a <= b for a, b in zip(small_mix, large_mix)) and sum(small_mix) < sum(
        large_mix
    )
    assert (
        values_by_doc_id(
            mix_sources(docs.repartition(5), round_robin_weights([3, 1, 2]), 0.7, 2),
            "copies",
        )
        == large_mix
    )


def test_unlisted_sources_are_excluded_and_duplicate_rows_are_sampled_together(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, "a", "x y"),
            (1, "a", "x y"),
            (None, None, "x y z w"),
            (2, "other", "w " * 8),
        ],
    )
    mix_df = explode_copies(
        mix_sources(docs, weights_by_name({"a": 2, None: 1}), 0.75, 2)
    )
    assert to_multiset(mix_df.select("doc_id", "epoch")) == to_multiset(
        [(1, 0), (1, 0), (1, 1), (1, 1), (None, 0)]
    )


def test_query_totals_are_within_half_a_document_of_each_target(spark, sample_tables):
    docs_by_id = {
        row["doc_id"]: row for row in read_parquet_rows(sample_tables, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_tables).collect():
        assert row.size == len(
            split_words(docs_by_id[row.doc_id]["text"])
        ) and row.taken in (0, row.size, 2 * row.size)
        rows_by_source[docs_by_id.pop(row.doc_id)["source"]].append(row)
    targets = reference_capped_targets(
        {name: sum(row.size for row in rows) for name, rows in rows_by_source.items()},
        1.5,
    )
    assert not docs_by_id and {
        name: rows[0].target for name, rows in rows_by_source.items()
    } == pytest.approx(targets)
    for name, rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in rows) - targets[name])
            <= max(row.size for row in rows) / 2 + 1
        )
