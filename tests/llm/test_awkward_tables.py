"""Tests that every corpus operator handles empty tables, nulls, duplicate rows and column name collisions."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm import chat, queries
from tallyhouse.llm.columns import document_key
from tallyhouse.llm.decontamination import drop_contaminated, mark_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.url_filter import classify_urls
from tests.llm.corpus import generate_prose
from tests.support import create_df

COLUMNS = "doc_id bigint, text string, lang string, source string, url string, conv_id bigint, turn bigint, role string"
ROW = (
    1,
    f"{generate_prose(0, 60)} 192.0.2.1 MIT License",
    "en",
    "web",
    "http://example.org/",
    1,
    0,
    "assistant",
)
ROWS = [
    ROW,
    ROW,
    (2, "", "", "", "", 2, 0, ""),
    (None,) * len(ROW),
    (None, *ROW[1:]),
    (*ROW[:2], *[None] * 6),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    key KEY_ record salt id variant start size count hash n node digest group words score kept labels target copies
    budget seed item containment host rule site n_words position piece type removed_spans with.dot""".split()


def benchmark(docs):
    return create_df(
        docs.sparkSession, [(1, generate_prose(0, 20))], "item_id bigint, text string"
    )


NATIVE_OPERATORS = {
    "quality": assess_quality,
    "licenses": scan_licenses,
    "pseudonyms": lambda docs: pseudonymize(docs, "made-up key"),
    "mixing": queries.standard_mix,
    "urls": lambda docs: classify_urls(docs, col("text") == "", queries.URL_RULES),
    "chat": lambda docs: chat.format_conversations(
        docs.withColumn("parts", chat.text_parts(col("text")))
    ),
    "mark_contaminated": lambda docs: mark_contaminated(docs, benchmark(docs)),
    "drop_contaminated": lambda docs: drop_contaminated(docs, benchmark(docs)),
}
OPERATORS = NATIVE_OPERATORS | {
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
    "repeats": remove_repeats,
    "near_duplicates": drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_extra_columns_and_empty_input(spark, name):
    operator = OPERATORS[name]
    docs = create_df(spark, ROWS, COLUMNS).coalesce(2)
    base_df = operator(docs)
    wide_df = operator(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
    rows = [row.asDict() for row in wide_df.collect()]
    assert rows and all(
        row[column] == "extra"
        for row in rows
        for column in row
        if column not in base_df.columns
    )
    assert sorted(
        repr([row[column] for column in base_df.columns]) for row in rows
    ) == sorted(repr(list(row)) for row in base_df.collect())
    assert name == "chat" or sorted(wide_df.columns) == sorted(
        {*base_df.columns, *CONFLICTING_COLUMNS}
    )
    empty_df = operator(create_df(spark, [], COLUMNS))
    assert empty_df.collect() == [] and empty_df.dtypes == base_df.dtypes


@pytest.mark.parametrize("doc_id", [None, 7])
def test_document_key_is_unique_for_a_million_texts_with_same_id(spark, doc_id):
    docs = spark.range(1_000_000).select(
        lit(doc_id).alias("doc_id"), expr("md5(string(id)) AS text")
    )
    assert docs.select(document_key()).distinct().count() == 1_000_000


@pytest.mark.parametrize("name", ["quality", "licenses", "pseudonyms"])
def test_row_wise_operators_avoid_shuffles_and_python_udfs(
    spark, small_tables, capsys, name
):
    NATIVE_OPERATORS[name](
        queries.read_table(spark, small_tables, "documents")
    ).explain()
    assert not re.search(
        "Exchange|Generate|EvalPython|InArrow|InPandas", capsys.readouterr().out
    )
