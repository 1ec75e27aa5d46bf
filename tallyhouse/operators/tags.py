"""Tags that mark columns as personal data, and masking by tag.

A tag lives in its column's metadata, which Parquet stores in every file and views pass on, so
rows never exist without their tags. SQL can give a column no metadata but a comment, so a lasting
view spells its tags there. Tags and masks are no access control: they are for making copies that
are safe to share.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.masking import MaskingPolicy, mask_characters, withhold
from tallyhouse.functions.quoting import quoted, sql_string_literal

TAG_NAME, TAG_VALUE = "tag_name", "tag_value"

# Tag value shared by all tags.
PII = "PII"
TAG_COMMENT = f"{PII} tag: "

# Columns that identify a relation in the tag catalog.
RELATION_COLUMNS = ("object_database", "object_schema", "object_name")

# Maps column names (case-insensitive) to tag names.
Tags = Mapping[str, str]


def get_schema_tags(schema: StructType) -> dict[str, str]:
    """Return a mapping of column name to tag name for the schema's tagged columns."""
    tags = {
        field.name: field.metadata.get(TAG_NAME, _parse_tag_comment(field))
        for field in schema
    }
    return {column: tag for column, tag in tags.items() if tag is not None}


def build_tag_comments_sql(columns: Sequence[str], tags: Tags) -> str:
    """Build the column list for a view definition, encoding tags as column comments."""
    comments = {
        column.lower(): f" COMMENT {sql_string_literal(TAG_COMMENT + tag)}"
        for column, tag in tags.items()
    }
    return f"({', '.join(quoted(name) + comments.get(name.lower(), '') for name in columns)})"


def with_tags(df: DataFrame, tags: Tags) -> DataFrame:
    """Replace all column tags on ``df`` with ``tags``, ignoring tags for missing columns."""
    normalized_tags = {column.lower(): tag for column, tag in tags.items()}

    def retag_column(field: StructField) -> Column:
        stale_keys = (
            (TAG_NAME, TAG_VALUE, "comment")
            if _parse_tag_comment(field)
            else (TAG_NAME, TAG_VALUE)
        )
        metadata = {
            key: value for key, value in field.metadata.items() if key not in stale_keys
        }
        if field.name.lower() in normalized_tags:
            metadata |= {TAG_NAME: normalized_tags[field.name.lower()], TAG_VALUE: PII}
        return col(quoted(field.name)).alias(field.name, metadata=metadata)

    return df.select([retag_column(field) for field in df.schema])


def mask_tagged(
    df: DataFrame, policies: Mapping[str, MaskingPolicy] | None = None
) -> DataFrame:
    """Mask each tagged column using its tag's masking policy, preserving the tags.

    Columns whose tag has no policy are still masked: strings keep only their format, and other types become null.
    """
    tags = get_schema_tags(df.schema)

    def mask_column(field: StructField) -> Column:
        column = col(quoted(field.name))
        if field.name not in tags:
            return column
        default_policy = (
            mask_characters if isinstance(field.dataType, StringType) else withhold
        )
        policy = (policies or {}).get(tags[field.name], default_policy)
        return policy(column).alias(field.name, metadata=field.metadata)

    return df.select([mask_column(field) for field in df.schema])


def describe_tags(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per column with its tag, any table-level ``aggregates``, and its non-null count."""
    tags = get_schema_tags(df.schema)
    profiles = [
        struct(
            lit(field.name.lower()).alias("column_name"),
            lit(tags.get(field.name)).cast("string").alias(TAG_NAME),
            lit(PII if field.name in tags else None).cast("string").alias(TAG_VALUE),
            *aggregates,
            count(quoted(field.name)).alias("filled_rows"),
        )
        for field in df.schema
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def lookup_column_tags(catalog: DataFrame, relation: str) -> DataFrame:
    """Return each tagged column of ``database.schema.table`` with its first tag by name and its distinct tag count."""
    return (
        _filter_catalog_entries(catalog, relation)
        .groupBy("column_name")
        .agg(
            F.min(TAG_NAME).alias(TAG_NAME), count_distinct(TAG_NAME).alias("tag_count")
        )
    )


def get_catalog_tags(
    catalog: DataFrame, relation: str, columns: Sequence[str]
) -> dict[str, str] | None:
    """Return the catalog tags for the given columns, or None if the relation has no tagged columns at all.

    Entries for other columns are aggregated into one row, so at most ``len(columns) + 1`` rows are collected.
    """
    matched_name = coalesce(
        *[
            when(col("column_name").rlike(rf"(?iu)\A\Q{name}\E\z"), name)
            for name in columns
        ]
    )
    tag_rows = (
        _filter_catalog_entries(catalog, relation)
        .groupBy(matched_name)
        .agg(F.min(TAG_NAME))
        .collect()
    )
    return (
        {column: tag for column, tag in tag_rows if column is not None}
        if tag_rows
        else None
    )


def coverage(df: DataFrame, catalog: DataFrame, relation: str) -> DataFrame:
    """Classify each column as 'tagged', 'untagged' or 'stale' (only in the catalog), with its non-null count."""
    tagged = (
        _filter_catalog_entries(catalog, relation)
        .groupBy(lower("column_name").alias("column_name"))
        .count()
    )
    joined = describe_tags(df).join(tagged, "column_name", "full")
    status = (
        when(col("filled_rows").isNull(), "stale")
        .when(col("count").isNull(), "untagged")
        .otherwise("tagged")
    )
    return joined.select("column_name", status.alias("status"), "filled_rows")


def find_conflicting_tags(catalog: DataFrame) -> DataFrame:
    """Return the columns that have more than one distinct tag in the catalog, with their sorted tag names."""
    grouped = catalog.filter(col("column_name").isNotNull()).groupBy(
        *RELATION_COLUMNS, "column_name"
    )
    tags = sort_array(collect_set(TAG_NAME))
    summary = grouped.agg(
        size(tags).cast("bigint").alias("tag_count"),
        array_join(tags, ",").alias("tag_names"),
    )
    return summary.filter(col("tag_count") > 1)


def _parse_tag_comment(field: StructField) -> str | None:
    comment = field.metadata.get("comment", "")
    return (
        comment.removeprefix(TAG_COMMENT) if comment.startswith(TAG_COMMENT) else None
    )


def _filter_catalog_entries(catalog: DataFrame, relation: str) -> DataFrame:
    entries = catalog.filter(col("column_name").isNotNull())
    for column, name in zip(RELATION_COLUMNS, relation.upper().split("."), strict=True):
        entries = entries.filter(col(column) == name)
    return entries
