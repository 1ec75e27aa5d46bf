"""Tests that the full build computes shared intermediate results once and matches the standalone jobs."""

import pytest

from tallyhouse.folders import CACHED_PLAN_PARTITIONING_KEY, computed_once
from tallyhouse.plans import builds, customers, orders, publishing
from tallyhouse.plans.builds_sql import WAREHOUSE_FULL_BUILD_SQL
from tallyhouse.sources.tables import SCHEMAS, read_source
from tests.support import assert_matches_sql, to_multiset, settings, with_read_counter
from tests.test_ordering import assert_ascending_nulls_last, read_rows_in_file_order

SHARED_BUILD_JOBS = {
    "order_facts": orders.order_facts,
    "customers_clustered": publishing.customers_clustered,
    "customer_daily_load": customers.customer_daily_full_refresh,
    "customer_address_load": customers.customer_address_full_refresh,
}


def read_source_tables(spark, folder):
    return {name: read_source(spark, folder, name) for name in SCHEMAS}


def test_full_build_does_not_rescan_sources_for_shared_results(
    spark, small_tables, warehouse
):
    source = read_source_tables(spark, small_tables)
    read_counters = {}
    row_counts = {
        name: source[name].count()
        for name in ("lineitem", "raw_customer", "customer_data")
    }
    for name in row_counts:
        source[name], read_counters[name] = with_read_counter(source[name])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = builds.warehouse_full_build(spark, source, warehouse)
        assert_matches_sql(report_df, small_tables, WAREHOUSE_FULL_BUILD_SQL)
    scan_counts = {
        name: read_counters[name].value / row_count
        for name, row_count in row_counts.items()
    }
    assert scan_counts == {"lineitem": 4, "raw_customer": 3, "customer_data": 3}


def test_full_build_matches_standalone_jobs_with_null_keys_and_duplicates(
    spark, odd_tables, warehouse
):
    source = {
        name: df.union(df) for name, df in read_source_tables(spark, odd_tables).items()
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_rows = builds.warehouse_full_build(spark, source, warehouse).collect()
    for name, kind, row_count in report_rows:
        assert (
            row_count
            == (
                warehouse.table(name).read() if kind == "table" else spark.table(name)
            ).count()
        )
    for name, job in SHARED_BUILD_JOBS.items():
        assert to_multiset(warehouse.table(name).read()) == to_multiset(
            job(spark, source)
        )
    clustered_df, numbered_df = (
        warehouse.table(name).read()
        for name in ("customers_clustered", "customers_numbered")
    )
    assert to_multiset(numbered_df.drop("rn")) == to_multiset(clustered_df)
    assert read_rows_in_file_order(numbered_df, ["rn"]) == [
        (index + 1,) for index in range(clustered_df.count())
    ]
    for df in (clustered_df, numbered_df):
        assert len(df.inputFiles()) > 1
        assert_ascending_nulls_last(read_rows_in_file_order(df, ["customerid"]))


@pytest.mark.parametrize(("keep_partitioning", "partitions"), [(False, 1), (True, 8)])
def test_computed_once_persists_to_disk_only_and_unpersists_on_exit(
    spark, keep_partitioning, partitions
):
    counts_df = spark.range(100).selectExpr("id % 10 AS key").groupBy("key").count()
    with pytest.raises(RuntimeError), computed_once(counts_df, keep_partitioning):
        assert counts_df.storageLevel.useDisk and not counts_df.storageLevel.useMemory
        assert counts_df.select("key").rdd.getNumPartitions() == partitions
        raise RuntimeError("made-up crash")
    assert not counts_df.storageLevel.useDisk
    assert spark.conf.get(CACHED_PLAN_PARTITIONING_KEY, None) is None
