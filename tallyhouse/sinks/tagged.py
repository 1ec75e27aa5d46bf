"""Rebuild tables and views while preserving their column tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.contracts import enforce_schema
from tallyhouse.operators.tags import (
    Tags,
    build_tag_comments_sql,
    get_schema_tags,
    with_tags,
)
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse


def rebuild_tagged(
    table: Table,
    df: DataFrame,
    configured_tags: Tags,
    *,
    cataloged: Tags | None = None,
    full_refresh: bool = False,
    description: str = "",
    cluster_by: Sequence[str] = (),
    already_clustered: bool = False,
) -> Table:
    """Overwrite a table and apply its column tags in the same write.

    To preserve tags set since the first build, the first available set is used without merging:
    the tag catalog's (``cataloged``), then the existing table's, then ``configured_tags``.

    The schema is fixed at the first build, because a new column could contain untagged personal
    data. A column mismatch raises ``ContractViolation`` unless ``full_refresh`` is set.
    """
    tags = configured_tags
    if table.exists():
        existing_schema = table.definition().schema
        tags = get_schema_tags(existing_schema) or configured_tags
        if not full_refresh:
            df = enforce_schema(df, existing_schema)
    df = with_tags(df, tags if cataloged is None else cataloged)
    table.create_if_missing(df.schema, description)
    return table.replace(
        df,
        description=description,
        cluster_by=cluster_by,
        already_clustered=already_clustered,
    )


def publish_tagged_view(
    warehouse: Warehouse, name: str, relation: str, columns: Sequence[str], tags: Tags
) -> DataFrame:
    """Publish a permanent view of a relation's columns with exactly the given tags, sorted by the first column.

    Wrapping each column in ``coalesce`` strips the tags it would inherit from the relation. The
    optimizer removes the call, so predicate pushdown still works through the view.
    """
    select_list = ", ".join(
        f"coalesce({column}) AS {column}" for column in map(quoted, columns)
    )
    order_by = (
        f"{quoted(columns[0])} NULLS LAST, xxhash64({', '.join(map(quoted, columns))})"
    )
    query = f"SELECT {select_list} FROM {relation} ORDER BY {order_by}"
    return warehouse.publish_view(name, query, build_tag_comments_sql(columns, tags))
