"""The order mart: staged orders and lines, their totals, and one fact row per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, when

from tallyhouse.functions.keys import surrogate_key, surrogate_key_sql
from tallyhouse.operators.skew import build_lookup_join_sql

# Mappings from raw order and order line columns to warehouse column names.
ORDER_COLUMNS = {
    "o_orderkey": "order_key",
    "o_custkey": "customer_key",
    "o_orderstatus": "status_code",
    "o_totalprice": "total_price",
    "o_orderdate": "order_date",
}
LINE_COLUMNS = {
    "l_orderkey": "order_key",
    "l_partkey": "part_key",
    "l_linenumber": "line_number",
    "l_quantity": "quantity",
    "l_extendedprice": "extended_price",
    "l_discount": "discount_percentage",
    "l_tax": "tax_rate",
}

# The order statuses that the mart accepts.
STATUS_CODES = ("P", "O", "F")

LINE_KEY = ("order_key", "line_number")
ITEM_COLUMNS = (
    "part_key",
    "line_number",
    "extended_price",
    "order_key",
    "customer_key",
    "order_date",
)
GROSS_SALES = "gross_item_sales_amount"

# Prices are doubles, so their sum depends on summation order. Integer-valued parts sum exactly and cost
# far less than a wide decimal, so an order's total is deterministic across any partitioning or batching.
PRICE_PARTS = {
    "units": "rint(extended_price)",
    "billionths": "nanvl(rint((extended_price - rint(extended_price)) * 1e9), 0)",
}
_GROSS_SALES_TEMPLATE = f"sum({{}}) + sum({{}}) / 1e9 AS {GROSS_SALES}"
GROSS_SALES_SQL = _GROSS_SALES_TEMPLATE.format(*PRICE_PARTS.values())


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Select the raw order columns and rename them to their warehouse names."""
    return raw_orders.select(*ORDER_COLUMNS).toDF(*ORDER_COLUMNS.values())


def stage_lines(raw_lines: DataFrame) -> DataFrame:
    """Rename raw line columns to their warehouse names and add a surrogate key on order key and line number."""
    lines = raw_lines.select(*LINE_COLUMNS).toDF(*LINE_COLUMNS.values())
    return lines.select(surrogate_key(LINE_KEY).alias("order_item_key"), "*")


def items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Enrich each line with its order's customer and date, dropping lines with no matching order."""
    return orders.sparkSession.sql(
        items_sql("{orders}", "{lines}"), orders=orders, lines=lines
    )


def items_sql(orders: str, lines: str) -> str:
    """Build the SQL for ``items``. The line key is hashed after the join to avoid tripling the shuffle size."""
    columns = (
        f"{surrogate_key_sql(LINE_KEY)} AS order_item_key, {', '.join(ITEM_COLUMNS)}"
    )
    return (
        f"SELECT {columns} FROM ({build_lookup_join_sql(lines, orders, 'order_key')})"
    )


def line_totals(lines: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` and gross sales (before discount and tax; null if all prices are null) per order."""
    return lines.groupBy("order_key").agg(F.expr(GROSS_SALES_SQL), *measures)


def partial_price_sums(lines: DataFrame) -> DataFrame:
    """Sum the ``PRICE_PARTS`` per order, so that batches can be combined without rounding error."""
    return lines.groupBy("order_key").agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in PRICE_PARTS.items()]
    )


def merge_price_sums(partial_sums: DataFrame) -> DataFrame:
    """Combine the ``partial_price_sums`` of any number of batches into ``line_totals``."""
    return partial_sums.groupBy("order_key").agg(
        F.expr(_GROSS_SALES_TEMPLATE.format(*PRICE_PARTS))
    )


def discount_total() -> Column:
    """Return an aggregate that sums price times discount, ignoring nulls and defaulting to 0."""
    discounts = F.sum(col("extended_price") * col("discount_percentage"))
    return coalesce(discounts, lit(0.0)).alias("item_discount_amount")


def build_order_facts(
    orders: DataFrame, lines: DataFrame, *measures: Column
) -> DataFrame:
    """Join orders to their line totals, dropping orders that have no lines.

    Lines are pre-aggregated, so only one join is needed, with one row per join key.
    """
    return orders.join(line_totals(lines, *measures), "order_key")


def find_duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Find duplicate line keys. Only the duplicates are hashed, after the shuffle."""
    duplicates = (
        lines.groupBy(*LINE_KEY)
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return duplicates.select(surrogate_key(LINE_KEY).alias("order_item_key"), "*")


def coverage_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize orders, lines and amounts per month, split by inclusion in the mart or reason for exclusion."""
    totals = line_totals(lines, count("*").alias("line_count"))
    joined = orders.withColumn("has_order", lit(True)).join(totals, "order_key", "full")
    coverage = (
        when(col("has_order").isNull(), "no_order")
        .when(col("line_count").isNull(), "no_lines")
        .otherwise("in_mart")
    )
    month = trunc(col("order_date").cast("date"), "month")
    return joined.groupBy(month.alias("order_month"), coverage.alias("coverage")).agg(
        count("*").alias("order_count"),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("line_count", "total_price", GROSS_SALES)
        ],
    )
