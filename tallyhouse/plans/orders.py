"""Jobs that build, validate and export the order mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.folders import ScratchFolder
from tallyhouse.models import orders as model
from tallyhouse.operators import checks
from tallyhouse.operators.changes import split_at_cutoff
from tallyhouse.operators.checks import (
    accepted_values,
    check_column,
    not_null,
    relationship,
    unique,
)
from tallyhouse.operators.ordering import add_file_row_numbers
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans.order_views import (
    publish_order_views,
    publish_staged_lines,
    publish_staged_orders,
)
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, Warehouse, open_target
from tallyhouse.sources.tables import Source, read_source, read_sources


def build_order_mart(warehouse: Warehouse, source: Source) -> dict[str, DataFrame]:
    """Publish the views, overwrite the fact table clustered by order date, and return all five DataFrames by name."""
    mart = publish_order_views(warehouse, source)
    table = warehouse.table("order_facts").replace(
        model.build_order_facts(mart["staged_orders"], mart["staged_line_items"]),
        cluster_by=["order_date"],
        description="One row per order that has lines, with its gross item sales",
    )
    return {**mart, "order_facts": table.read()}


def upsert_order_batch(
    table: Table, orders: DataFrame, lines: DataFrame, batch: DataFrame, run_id: str
) -> None:
    """Upsert facts for the orders in ``batch``, aggregated over all their ``lines``, with the next run number.

    Totals are recomputed rather than incremented, so batches may overlap or arrive out of order.
    Replaying a batch writes only the orders that have changed since it was applied.
    """
    existing = table.read()
    run_number = (existing.agg(F.max("last_run")).first()[0] or 1) + 1
    with ScratchFolder(table.spark) as scratch:
        keys = broadcast_if_small(scratch.store(batch.select("order_key").distinct()))
        orders, lines, existing = (
            df.join(keys, "order_key", "semi") for df in (orders, lines, existing)
        )
        facts, is_replay = model.build_order_facts(orders, lines), table.has_run(run_id)
        if is_replay:
            facts = facts.subtract(existing.drop("last_run"))
        facts = facts.withColumn("last_run", lit(run_number))
        table.merge(
            facts, ["order_key"], unique=True, run_id=None if is_replay else run_id
        )


def run_source_checks(raw_orders: DataFrame, raw_lines: DataFrame) -> list[DataFrame]:
    """Return the data quality check results for the raw orders and line items."""
    return [
        check_column(
            raw_orders,
            "o_orderkey",
            orders_key_unique=unique(),
            orders_key_not_null=not_null(),
        ),
        check_column(
            raw_lines,
            "l_orderkey",
            lineitem_order_exists=relationship(raw_orders, "o_orderkey"),
        ),
    ]


def run_fact_checks(facts: DataFrame, orders: DataFrame) -> list[DataFrame]:
    """Return the data quality check results for the fact table, using the staged orders as its parent table."""
    return [
        check_column(
            facts,
            "order_key",
            facts_key_unique=unique(),
            facts_key_not_null=not_null(),
            facts_order_exists=relationship(orders, "order_key", checks.WARN),
        ),
        check_column(
            facts,
            "status_code",
            facts_status_accepted=accepted_values(model.STATUS_CODES),
        ),
    ]


def staged_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the raw orders as a view with the warehouse's column names."""
    return publish_staged_orders(open_target(spark, target), source)


def staged_line_items(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the raw line items as a view with a hashed surrogate key."""
    return publish_staged_lines(open_target(spark, target), source)


def order_items(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish a view of line items enriched with each order's customer and date."""
    return publish_order_views(open_target(spark, target), source)["order_items"]


def order_item_summary(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish a view of each order's gross item sales."""
    return publish_order_views(open_target(spark, target), source)["order_item_summary"]


def order_facts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build the order mart and validate its fact table. Failed checks are logged; no rows are dropped."""
    mart = build_order_mart(open_target(spark, target), source)
    checks.log_failures(
        checks.report(run_fact_checks(mart["order_facts"], mart["staged_orders"]))
    )
    return mart["order_facts"]


def order_mart_checks(
    spark: SparkSession, source: Source, target: Target = None, *, strict: bool = False
) -> DataFrame:
    """Run all checks on the order sources and the fact table, and write one result row per check.

    If the fact table does not exist yet, the facts are computed from the sources. Failures are logged;
    with ``strict``, an error (but not a warning) also raises ``ChecksFailed``.
    """
    warehouse = open_target(spark, target)
    orders, lines = _read_staged_tables(spark, source)
    fact_table = warehouse.table("order_facts")
    facts = (
        fact_table.read()
        if fact_table.exists()
        else model.build_order_facts(orders, lines)
    )
    results = checks.report(
        run_source_checks(*_read_raw_tables(spark, source))
        + run_fact_checks(facts, orders)
    )
    report = warehouse.table("order_mart_checks").replace(results).read()
    if strict:
        checks.require_pass(report)
    else:
        checks.log_failures(report)
    return report


def order_discount_facts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build a fact table that also includes each order's total discount."""
    facts = model.build_order_facts(
        *_read_staged_tables(spark, source), model.discount_total()
    )
    table = open_target(spark, target).table("order_discount_facts")
    return table.replace(
        facts, description="Order facts with the discount granted on their lines"
    ).read()


def order_facts_incremental(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    shipped_from: date,
    shipped_before: date | None = None,
) -> DataFrame:
    """Upsert orders with line items shipped in a date range, initializing a missing table from earlier line items."""
    raw_orders, raw_lines = _read_raw_tables(spark, source)
    orders = model.stage_orders(raw_orders)
    table = open_target(spark, target).table("order_facts_incremental")
    history, batch = split_at_cutoff(raw_lines, shipped_from, "l_shipdate")
    if shipped_before:
        batch, _ = split_at_cutoff(batch, shipped_before, "l_shipdate")
    if not table.exists():
        table.replace(
            model.build_order_facts(orders, model.stage_lines(history)).withColumn(
                "last_run", lit(1)
            )
        )
    run_id = f"shipped-{shipped_from}-{shipped_before or 'on'}"
    upsert_order_batch(
        table, orders, model.stage_lines(raw_lines), model.stage_lines(batch), run_id
    )
    return table.read()


def order_items_sorted_export(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Export all order items globally sorted by date, and return each row with its position across the files."""
    columns = ["order_date", "order_key", "line_number", "extended_price"]
    items = model.items(*_read_staged_tables(spark, source)).select(columns)
    export = (
        open_target(spark, target)
        .table("order_items_export")
        .replace(items, cluster_by=["order_date"])
    )
    return add_file_row_numbers(export.read(), "row_position").select(
        "row_position", *columns
    )


def order_item_key_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate line item surrogate keys, which must not be used as merge keys."""
    return model.find_duplicate_line_keys(
        model.stage_lines(read_source(spark, source, "lineitem"))
    )


def order_mart_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the orders and line items included in and excluded from the mart, by month."""
    return model.coverage_by_month(*_read_staged_tables(spark, source))


def _read_raw_tables(spark: SparkSession, source: Source) -> list[DataFrame]:
    return read_sources(spark, source, "orders", "lineitem")


def _read_staged_tables(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    raw_orders, raw_lines = _read_raw_tables(spark, source)
    return model.stage_orders(raw_orders), model.stage_lines(raw_lines)
