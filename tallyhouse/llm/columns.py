"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.functions.quoting import unique_column_name

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"\S+"
MAX_ID = 2**63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Otherwise Spark would re-evaluate the expression at each reference, and for each element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def sliding_windows(
    words: Column, width: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``combine`` to the words and start index of each ``width``-word window. Bind ``words`` with ``let``."""
    first_words = F.slice(words, 1, greatest(size(words) - width + 1, lit(0)))
    return transform(
        first_words,
        lambda word, i: combine(
            [word, *(words[i + offset] for offset in range(1, width))], i
        ),
    )


def struct_array_literal(rows: Iterable[Mapping], fields: str) -> Column:
    """Encode rows as a single constant array of structs, keeping the query plan small regardless of row count."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")


def document_key() -> Column:
    """Return the key that identifies and sorts documents: the id, plus a 64-bit text hash for duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(doc_id.alias("id"), xxhash64(or_empty()).alias("variant"))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct to ``df`` as a top-level column."""
    struct_col = unique_column_name("record", df)
    return flatten_struct(df.withColumn(struct_col, struct_expr), struct_col)


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have at most one row per ``document_key`` (column ``key``)."""
    key_col = unique_column_name("key", docs)
    struct_col = unique_column_name("record", docs)
    nested = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(struct_col),
    )
    return flatten_struct(
        docs.withColumn(key_col, document_key())
        .join(nested, key_col, "left")
        .drop(key_col),
        struct_col,
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
