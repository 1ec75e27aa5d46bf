import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.folders import store
from tallyhouse.llm.queries import read_table
from tests.llm.corpus import replace_words, generate_prose
from tests.support import create_arrow_table, to_multiset, settings

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_prose("item", 30)

# The email address is synthetic test data.
TEXTS = {
    1: generate_prose(1, 200),
    2: replace_words(generate_prose(1, 200), 0, 2),
    3: generate_prose(3, 10),
    4: f"{generate_prose(4, 100)} {BENCHMARK_ITEM}",
    5: f"{generate_prose(5, 199)} jo@example.com",
    6: None,
    7: generate_prose(7, 60_000),
    None: generate_prose(8, 200),
}


def write_corpus(data_dir, doc_ids):
    rows = [
        (
            doc_id,
            TEXTS[doc_id],
            None,
            "long" if doc_id == 7 else None,
            TEXTS[doc_id] and len(TEXTS[doc_id]),
        )
        for doc_id in doc_ids
    ]
    pq.write_table(
        create_arrow_table(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*TEXTS, 1])
    docs = raw_df = read_table(spark, data_dir, "documents").selectExpr(
        "*", "0 AS key", "0 AS kept", "0 AS pii_kinds"
    )
    expected_ids_per_stage = [
        [1, 1, 2, 4, 5, 7, None],
        [1, 4, 5, 7, None],
        [1, 5, 7, None],
        [1, 5, 7, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_per_stage):
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == raw_df.dtypes and to_multiset(
            docs.select("doc_id")
        ) == to_multiset([doc_id] for doc_id in expected_ids)
    rows = docs.collect()
    assert [row.doc_id for row in rows if row.text != TEXTS[row.doc_id]] == [5]
    assert all(len(row.text) == row.n_chars for row in rows)

    mix_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "epoch")
    assert to_multiset(mix_df) == to_multiset(
        [(7, 0), *((doc_id, epoch) for doc_id in (1, 5, None) for epoch in (0, 1))]
    )


def test_cli_writes_empty_mix_for_empty_corpus(spark, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        corpus_pipeline.main([write_corpus(tmp_path, []), str(tmp_path / "mix")])
    assert spark.read.parquet(str(tmp_path / "mix")).collect() == []
