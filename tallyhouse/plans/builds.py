"""Entry points for the full warehouse build and the combined incremental run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tallyhouse.folders import computed_once
from tallyhouse.functions.dates import run_date
from tallyhouse.models.customers import RAW_KEY
from tallyhouse.models.ledger import PERIOD_END
from tallyhouse.models.orders import line_totals, stage_lines
from tallyhouse.operators.changes import deduplicate_merge_batch
from tallyhouse.operators.ordering import cluster
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans import customers, governance, interest, orders, publishing
from tallyhouse.plans.customers import DIMENSION, DIMENSION_WITH_ADDRESSES, ChangeWindow
from tallyhouse.sinks.warehouse import Target, Warehouse, open_target
from tallyhouse.sources.tables import Source, read_source, read_sources

RUN_LOG = "customer_run_log"

Relations = dict[str, DataFrame]


def warehouse_full_build(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    period_end: date = PERIOD_END,
    as_of: date | None = None,
    day: date | None = None,
) -> DataFrame:
    """Build all models in dependency order and return each one's kind (table or view) and row count.

    The three incremental tables are fully refreshed, or loaded incrementally if ``day`` is given.
    Independent models are submitted concurrently so that straggler tasks do not leave the
    cluster idle. Intermediate results shared by two models are computed only once.
    """
    warehouse = open_target(spark, target)
    branches = [
        lambda: _build_and_count_orders(warehouse, source),
        lambda: _row_counts(_build_interest(warehouse, source, period_end)),
        lambda: _row_counts(_build_contacts(warehouse, source)),
        lambda: _row_counts(_build_customers(warehouse, source, day)),
        lambda: _row_counts(_build_run_date(warehouse, as_of)),
    ]
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch)) for branch in branches
        ]
    counts = reduce(DataFrame.unionByName, [future.result() for future in futures])
    is_table = col("relation_name").isin([table.name for table in warehouse.tables()])
    kind = when(is_table, "table").otherwise("view")
    return counts.select("relation_name", kind.alias("kind"), "row_count")


def warehouse_incremental_run(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    day: date,
    window: ChangeWindow | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the three incremental tables for a day and return their row counts. Missing tables get a full load.

    ``window`` defaults to the start of the day through the next midnight, and ``run_id`` defaults
    to the ISO date. Each table commits the run ID together with its data, so retrying a failed
    run only updates the tables that did not complete.
    """
    return _row_counts(
        _run_incremental(open_target(spark, target), source, day, window, run_id)
    )


def _run_incremental(
    warehouse: Warehouse,
    source: Source,
    day: date,
    window: ChangeWindow | None = None,
    run_id: str | None = None,
) -> Relations:
    day_start = datetime.combine(day, time())
    window = window or (day_start, day_start + timedelta(days=1))
    run_id = run_id or day.isoformat()
    changes, addresses = read_sources(
        warehouse.spark, source, "customer_data", "customer_address_data"
    )
    published = warehouse.table("customer_details")
    details = (
        published.read()
        if published.exists()
        else read_source(warehouse.spark, source, "customer_detail")
    )
    tables = [
        publishing.append_run_log(warehouse.table(RUN_LOG), details, run_id),
        customers.load_day(warehouse.table(DIMENSION), changes, day, run_id),
        customers.load_window(
            warehouse.table(DIMENSION_WITH_ADDRESSES),
            changes,
            addresses,
            window,
            run_id,
        ),
    ]
    return {table.name: table.read() for table in tables}


def _row_counts(relations: Relations) -> DataFrame:
    return union_with_label(
        "relation_name",
        {name: df.agg(count("*").alias("row_count")) for name, df in relations.items()},
    )


def _build_and_count_orders(warehouse: Warehouse, source: Source) -> DataFrame:
    """Build the order mart and return its row counts.

    The fact table and summary view share the per-order totals, so the counts are collected while
    those totals are still materialized.
    """
    spark = warehouse.spark
    with computed_once(
        line_totals(stage_lines(read_source(spark, source, "lineitem"))),
        keep_partitioning=True,
    ):
        counts = _row_counts(orders.build_order_mart(warehouse, source))
        return spark.createDataFrame(counts.toArrow(), counts.schema)


def _build_interest(
    warehouse: Warehouse, source: Source, period_end: date
) -> Relations:
    spark = warehouse.spark
    inputs = {
        "transaction_data": warehouse.table("ledger")
        .replace(read_source(spark, source, "transaction_data"))
        .read(),
        "interest_rates": warehouse.table("rate_bands")
        .replace(read_source(spark, source, "interest_rates"))
        .read(),
        "upstream_amounts": read_source(spark, source, "upstream_amounts"),
    }
    relations = {
        "account_interest": interest.account_interest(
            spark, inputs, warehouse, period_end=period_end
        )
    }
    return relations | {
        name: interest.publish_split(warehouse, name)
        for name in interest.INTEREST_SPLITS
    }


def _build_contacts(warehouse: Warehouse, source: Source) -> Relations:
    # The numbered and clustered tables use the same sort order, so cluster the contacts once.
    with computed_once(
        cluster(read_source(warehouse.spark, source, "raw_customer"), [publishing.ID])
    ):
        return {
            "customers_numbered": publishing.customers_numbered(
                warehouse.spark, source, warehouse
            ),
            "customers_tagged": governance.customers_tagged(
                warehouse.spark, source, warehouse
            ),
            "customers_clustered": publishing.customers_clustered(
                warehouse.spark, source, warehouse
            ),
        }


def _build_customers(
    warehouse: Warehouse, source: Source, day: date | None
) -> Relations:
    spark = warehouse.spark
    details = publishing.customer_details(spark, source, warehouse)
    if day:
        return {"customer_details": details} | _run_incremental(warehouse, source, day)
    # Both dimensions use the latest record per customer, so deduplicate once.
    with computed_once(
        deduplicate_merge_batch(read_source(spark, source, "customer_data"), RAW_KEY)
    ):
        return {
            "customer_details": details,
            RUN_LOG: warehouse.table(RUN_LOG)
            .replace(publishing.build_run_log_rows(details, incremental=False))
            .read(),
            DIMENSION: customers.customer_daily_full_refresh(spark, source, warehouse),
            DIMENSION_WITH_ADDRESSES: customers.customer_address_full_refresh(
                spark, source, warehouse
            ),
        }


def _build_run_date(warehouse: Warehouse, as_of: date | None) -> Relations:
    run_date_df = warehouse.spark.range(0, 1, numPartitions=1).select(
        run_date(as_of).alias("now")
    )
    return {"run_date": warehouse.table("run_date").replace(run_date_df).read()}
