"""The order mart's staging and intermediate views.

Each is published as a temporary view for jobs to read. Temporary views are session-scoped, so if
the warehouse has a database, an equivalent persistent view is also published for SQL users.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.keys import surrogate_key_sql
from tallyhouse.functions.quoting import quoted
from tallyhouse.models import orders as model
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Source, read_source, relation_name


def publish_staged_orders(warehouse: Warehouse, source: Source) -> DataFrame:
    """Publish the ``staged_orders`` view and return it as a DataFrame."""
    orders = model.stage_orders(read_source(warehouse.spark, source, "orders"))
    if source_relation := _persistent_relation_name(warehouse, source, "orders"):
        warehouse.publish_view(
            "staged_orders", _rename_columns_sql(source_relation, model.ORDER_COLUMNS)
        )
    return warehouse.publish_view("staged_orders", orders)


def publish_staged_lines(warehouse: Warehouse, source: Source) -> DataFrame:
    """Publish the ``staged_line_items`` view and return it as a DataFrame."""
    lines = model.stage_lines(read_source(warehouse.spark, source, "lineitem"))
    if source_relation := _persistent_relation_name(warehouse, source, "lineitem"):
        key_sql = surrogate_key_sql(model.LINE_KEY)
        renamed_sql = _rename_columns_sql(source_relation, model.LINE_COLUMNS)
        warehouse.publish_view(
            "staged_line_items",
            f"SELECT {key_sql} AS order_item_key, * FROM ({renamed_sql})",
        )
    return warehouse.publish_view("staged_line_items", lines)


def publish_order_views(warehouse: Warehouse, source: Source) -> dict[str, DataFrame]:
    """Publish the two staging views and the two intermediate views over them, and return them by name."""
    orders = publish_staged_orders(warehouse, source)
    lines = publish_staged_lines(warehouse, source)
    items = warehouse.publish_view("order_items", model.items(orders, lines))
    summary = warehouse.publish_view(
        "order_item_summary", model.line_totals(lines).join(orders, "order_key", "semi")
    )
    if _persistent_relation_name(warehouse, source, "orders"):
        database = quoted(warehouse.database)
        items_sql = model.items_sql(
            f"{database}.staged_orders", f"{database}.staged_line_items"
        )
        warehouse.publish_view("order_items", items_sql)
        totals_sql = f"SELECT order_key, {model.GROSS_SALES_SQL} FROM {database}.staged_line_items"
        warehouse.publish_view(
            "order_item_summary",
            f"SELECT * FROM ({totals_sql} GROUP BY ALL) SEMI JOIN {database}.staged_orders USING (order_key)",
        )
    return {
        "staged_orders": orders,
        "staged_line_items": lines,
        "order_items": items,
        "order_item_summary": summary,
    }


def _persistent_relation_name(
    warehouse: Warehouse, source: Source, table_name: str
) -> str | None:
    return (
        relation_name(warehouse.spark, source, table_name)
        if warehouse.database
        else None
    )


def _rename_columns_sql(relation: str, column_mapping: Mapping[str, str]) -> str:
    return f"SELECT {', '.join(f'{old} AS {new}' for old, new in column_mapping.items())} FROM {relation}"
