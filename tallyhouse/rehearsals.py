"""Dry runs of the stateful jobs, each starting from an empty scratch warehouse.

Jobs that modify stored rows have no default day, window or ids, so they cannot do damage when
started without arguments. Each dry run supplies those arguments for the March 2024 close, seeds
the table with earlier loads, and returns the result. Dry runs take no target, so they preview a
load against a source without touching a real warehouse.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.operators.changes import split_at_cutoff
from tallyhouse.operators.freshness import FreshnessRule
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.operators.tags import describe_tags
from tallyhouse.plans import (
    builds,
    customers,
    governance,
    orders,
    publishing,
    quality,
    retention,
    staging,
)
from tallyhouse.plans.customers import (
    BACKFILL_FIRST_DAY,
    BACKFILL_LAST_DAY,
    DIMENSION,
    WINDOW,
)
from tallyhouse.plans.quality import Watched
from tallyhouse.sinks.tagged import rebuild_tagged
from tallyhouse.sinks.warehouse import Warehouse, open_target
from tallyhouse.sources.tables import Source, read_source

RUN_DAY = date(2024, 3, 31)
FIRST_LOAD_BEFORE = date(2024, 3, 25)
BACKFILL_STOPS_AFTER = date(2024, 3, 29)
SECOND_STAGING_FROM = date(2024, 3, 1)
SECOND_DELIVERY_FROM = date(2001, 7, 1)
CLOSING_CHECK = datetime(2024, 4, 2, 12)
LEAVING_CUSTOMERS = (1, 19)


def order_facts_incremental(spark: SparkSession, source: Source) -> DataFrame:
    """Build the order facts from the earlier line items, then merge all later ones as one batch."""
    return orders.order_facts_incremental(
        spark, source, shipped_from=SECOND_DELIVERY_FROM
    )


def customer_daily_load(spark: SparkSession, source: Source) -> DataFrame:
    """Seed the dimension with data from before the run day, then merge that day's changes."""
    return customers.customer_daily_load(spark, source, day=RUN_DAY)


def customer_daily_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill one week of the dimension in two runs whose only shared state is the stored table."""
    warehouse = open_target(spark, None)
    _run_backfill(warehouse, source, BACKFILL_STOPS_AFTER)
    return _run_backfill(warehouse, source)


def customer_daily_full_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Run a daily load, then fully refresh its table from the source."""
    warehouse = open_target(spark, None)
    customers.customer_daily_load(spark, source, warehouse, day=RUN_DAY)
    return customers.customer_daily_full_refresh(spark, source, warehouse)


def customer_load_since_mark(spark: SparkSession, source: Source) -> DataFrame:
    """Seed the dimension as of a week before the close, then merge changes after its high watermark."""
    return customers.customer_load_since_mark(
        spark, source, first_load_before=FIRST_LOAD_BEFORE
    )


def customer_load_with_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Seed customers with addresses as of a week before the close, then merge with a lookback window."""
    return customers.customer_load_with_lookback(
        spark, source, first_load_before=FIRST_LOAD_BEFORE
    )


def customer_address_load(spark: SparkSession, source: Source) -> DataFrame:
    """Seed customers with addresses from before the last week, then merge that week's changes."""
    return customers.customer_address_load(spark, source, window=WINDOW)


def customer_address_affected_load(spark: SparkSession, source: Source) -> DataFrame:
    """Seed customers with addresses from before the last week, then merge the customers affected that week."""
    return customers.customer_address_affected_load(
        spark, source, window=WINDOW, run_no=2
    )


def warehouse_incremental_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the initial load of the three incremental tables."""
    return builds.warehouse_incremental_run(spark, source, day=RUN_DAY)


def customer_run_log(spark: SparkSession, source: Source) -> DataFrame:
    """Run the log job, which has no merge key, three times."""
    warehouse = open_target(spark, None)
    return [publishing.customer_run_log(spark, source, warehouse) for _ in range(3)][-1]


def customer_detail_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Write the customer details table, then delete two customers from it."""
    return publishing.customer_detail_delete(
        spark, source, customer_ids=LEAVING_CUSTOMERS
    )


def customer_erasure(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the five customer tables, then erase two customers from all their files."""
    warehouse = open_target(spark, None)
    publishing.customer_details(spark, source, warehouse)
    governance.customer_details_masked(spark, source, warehouse)
    governance.customers_tagged(spark, source, warehouse)
    publishing.customers_clustered(spark, source, warehouse)
    publishing.customers_numbered(spark, source, warehouse)
    return retention.customer_erasure(spark, warehouse, customer_ids=LEAVING_CUSTOMERS)


def warehouse_storage_purge(spark: SparkSession, source: Source) -> DataFrame:
    """Seed three tables with load history, purge them, and rerun the backfill. The report labels tables by job name."""
    warehouse = open_target(spark, None)
    for _ in range(2):
        publishing.customer_details(spark, source, warehouse)
    _run_backfill(warehouse, source)
    staging.stage_customer_load(spark, source, warehouse)
    staging.stage_drain_only(spark, warehouse)

    job_by_table = {
        DIMENSION: "customer_daily_backfill",
        "stage_customer": "stage_customer_load",
    }
    purge_report_df = retention.warehouse_storage_purge(
        spark, warehouse, tables=["customer_details", *job_by_table]
    )
    _run_backfill(warehouse, source)
    rows_before = dict(purge_report_df.select("relation_name", "rows_before").collect())
    return retention.build_storage_report(warehouse, rows_before).replace(
        job_by_table, subset="relation_name"
    )


def stage_drain_only(spark: SparkSession, source: Source) -> DataFrame:
    """Load the feed into the staging table, then drain the table once."""
    warehouse = open_target(spark, None)
    staging.stage_customer_load(spark, source, warehouse)
    return staging.stage_drain_only(spark, warehouse)


def stage_customer_drain(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the feed in two batches, draining the table at the start, after each batch and at the end."""
    warehouse = open_target(spark, None)
    drain_reports = {}
    batches = split_at_cutoff(
        read_source(spark, source, "stage_customer_feed"), SECOND_STAGING_FROM
    )
    for drain_no, batch_df in enumerate([None, *batches, None], start=1):
        if batch_df is not None:
            staging.stage_customer_load(
                spark, {"stage_customer_feed": batch_df}, warehouse
            )
        drain_reports[drain_no] = staging.stage_drain_only(spark, warehouse).drop(
            "quarantine_rows"
        )
    return union_with_label("drain_no", drain_reports)


def tags_survive_rebuild(spark: SparkSession, source: Source) -> DataFrame:
    """Move a configured tag from email to phone, and report each build's tags.

    A rebuild ignores the configuration change, which takes effect only after the table is dropped.
    """
    contacts_df = read_source(spark, source, "raw_customer")
    table = open_target(spark, None).table("customers_tagged")
    snapshots = {1: rebuild_tagged(table, contacts_df, governance.EMAIL_TAGS).read()}
    snapshots[2] = rebuild_tagged(table, contacts_df, governance.PHONE_TAGS).read()
    table.drop()
    snapshots[3] = rebuild_tagged(table, contacts_df, governance.PHONE_TAGS).read()
    return union_with_label(
        "build_no", {build_no: describe_tags(df) for build_no, df in snapshots.items()}
    )


def lasting_tagged_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the tagged view, delete two customers from its base table, and describe it from a new session.

    This scratch warehouse has a database, ``trial_<id>``, which remains in the catalog afterwards.
    """
    warehouse = open_target(spark, open_target(spark, None).folder.location)
    view_name = "customer_tagged_view"
    publishing.customer_details(spark, source, warehouse)
    governance.lasting_tagged_view(spark, source, warehouse, view=view_name)
    publishing.customer_detail_delete(
        spark, source, warehouse, customer_ids=LEAVING_CUSTOMERS
    )
    return describe_tags(
        spark.newSession().table(f"{warehouse.database}.{view_name}"),
        count("*").alias("row_count"),
    )


def source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Check the freshness of the timestamped sources as of the period's closing check."""
    return quality.source_freshness(spark, source, as_of=CLOSING_CHECK)


def named_source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Check the freshness of four sources (one retired) at the close, using per-source columns and thresholds."""
    slow_feed = Watched(
        "stage_customer_feed",
        rule=FreshnessRule(timedelta(hours=48), timedelta(hours=72)),
    )
    tables = [
        Watched("retired_feed"),
        Watched("dim_product"),
        slow_feed,
        Watched("events", "ts"),
    ]
    return quality.source_freshness(spark, source, tables=tables, as_of=CLOSING_CHECK)


def _run_backfill(
    warehouse: Warehouse, source: Source, last_day: date = BACKFILL_LAST_DAY
) -> DataFrame:
    date_range = {"first_day": BACKFILL_FIRST_DAY, "last_day": last_day}
    return customers.customer_daily_backfill(
        warehouse.spark, source, warehouse, **date_range
    )
