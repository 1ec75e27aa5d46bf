"""Test incremental loads across multiple runs: window boundaries, replays, failures and restarts."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyhouse.operators import changes
from tallyhouse.plans import builds, customers, orders, publishing, staging
from tallyhouse.plans.builds_sql import WAREHOUSE_FULL_BUILD_SQL
from tallyhouse.plans.customers_sql import (
    CUSTOMER_ADDRESS_FULL_REFRESH_SQL,
    CUSTOMER_DAILY_BACKFILL_SQL,
)
from tallyhouse.sinks.table import Table
from tallyhouse.sources.tables import read_source
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    inject_failure_once,
    create_df,
)

START = datetime(2024, 3, 10)
END = datetime(2024, 3, 11)
ONE_MICROSECOND = timedelta(microseconds=1)
DAY = date(2024, 3, 31)

backfill_week = partial(
    customers.customer_daily_backfill,
    first_day=date(2024, 3, 27),
    last_day=date(2024, 4, 2),
)


def customer(key, name, address_key, loaded_at, updated_at=None):
    return (
        key,
        None,
        None,
        None,
        address_key,
        None,
        name,
        None,
        None,
        None,
        loaded_at,
        updated_at,
    )


def address(key, street, loaded_at, updated_at=None):
    return (key, street, None, None, None, loaded_at, updated_at)


@pytest.mark.parametrize(
    ("select", "expected"),
    [
        (
            lambda df: changes.changed_between(df, START, END),
            {"start", "inside", "end"},
        ),
        (lambda df: changes.changed_on(df, START.date()), {"start", "inside"}),
        (lambda df: changes.changed_after(df, END), {"after"}),
        (
            lambda df: changes.changed_with_lookback(df, END, timedelta(1)),
            {"start", "inside", "end", "after"},
        ),
    ],
)
def test_change_window_boundaries_for_inserts_and_updates(spark, select, expected):
    timestamps = {
        "before": START - ONE_MICROSECOND,
        "start": START,
        "inside": END - ONE_MICROSECOND,
        "end": END,
        "after": END + ONE_MICROSECOND,
    }
    versions = [
        row
        for name, timestamp in timestamps.items()
        for row in [(name, timestamp, None), (name, END - ONE_MICROSECOND, timestamp)]
    ]
    versions.append(("never", None, None))
    df = create_df(
        spark, versions, "name string, load_dt timestamp_ntz, update_dt timestamp_ntz"
    )
    assert to_multiset(select(df).select("name")) == {(name,): 2 for name in expected}


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (customers.customer_address_load, [("renamed", None), ("moved", "old street")]),
        (
            partial(customers.customer_address_affected_load, run_no=2),
            [("renamed", "same street"), ("moved", "new street")],
        ),
    ],
)
def test_only_affected_load_resolves_current_addresses(spark, job, expected):
    loaded_at = datetime(2024, 1, 1)
    customer_rows = [
        customer(1, "named", 1, loaded_at),
        customer(1, "renamed", 1, END, END),
        customer(2, "moved", 2, loaded_at),
    ]
    address_rows = [
        address(1, "same street", loaded_at),
        address(2, "old street", loaded_at),
        address(2, "new street", END, END),
    ]
    tables = {"customer_data": customer_rows, "customer_address_data": address_rows}
    source = {name: create_df(spark, rows, name) for name, rows in tables.items()}
    assert to_multiset(
        job(spark, source, window=(START, END)).select("first_name", "street_name")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "job",
    [
        orders.order_facts,
        partial(orders.order_facts_incremental, shipped_from=date(2001, 7, 1)),
        partial(customers.customer_daily_load, day=DAY),
        backfill_week,
        customers.customer_daily_full_refresh,
        partial(
            customers.customer_load_since_mark, first_load_before=date(2024, 3, 25)
        ),
        partial(
            customers.customer_address_affected_load, window=customers.WINDOW, run_no=2
        ),
        publishing.customer_details,
        partial(builds.warehouse_incremental_run, day=DAY),
    ],
)
def test_job_is_idempotent(spark, odd_tables, warehouse, job):
    assert_same_rows(
        job(spark, odd_tables, warehouse).collect(),
        job(spark, odd_tables, warehouse).collect(),
    )


def test_daily_load_replay_preserves_rows_with_non_null_keys(
    spark, odd_tables, warehouse
):
    first_df, second_df = (
        customers.customer_daily_load(spark, odd_tables, warehouse, day=DAY)
        for _ in range(2)
    )
    assert to_multiset(first_df.dropna(subset="customer_sk")) == to_multiset(
        second_df.dropna(subset="customer_sk")
    )


def test_full_refresh_overwrites_merged_rows(spark, odd_tables, warehouse):
    customers.customer_address_load(
        spark, odd_tables, warehouse, window=customers.WINDOW
    )
    refreshed_df = customers.customer_address_full_refresh(spark, odd_tables, warehouse)
    assert_matches_sql(refreshed_df, odd_tables, CUSTOMER_ADDRESS_FULL_REFRESH_SQL)


def test_backfill_does_not_repeat_committed_merge_after_crash(
    spark, odd_tables, warehouse, monkeypatch
):
    inject_failure_once(
        monkeypatch, Table, "publish", when=lambda table: table.has_run("2024-03-31")
    )
    with pytest.raises(RuntimeError, match="made-up crash"):
        backfill_week(spark, odd_tables, warehouse)
    resumed_df = backfill_week(spark, odd_tables, warehouse)
    assert_matches_sql(resumed_df, odd_tables, CUSTOMER_DAILY_BACKFILL_SQL)


@pytest.mark.parametrize("first_sitting_ends", [date(2024, 3, 29), date(2024, 3, 30)])
def test_backfill_fills_gap_before_already_merged_day(
    spark, odd_tables, warehouse, first_sitting_ends
):
    backfill_week(spark, odd_tables, warehouse, last_day=date(2024, 3, 26))
    nightly_df = customers.customer_daily_load(spark, odd_tables, warehouse, day=DAY)
    daily_changes_df = nightly_df.where(
        coalesce("customer_update_dt", "customer_load_dt").cast("date") == DAY
    )
    assert (
        to_multiset([])
        < to_multiset(daily_changes_df)
        <= to_multiset(
            backfill_week(spark, odd_tables, warehouse, last_day=first_sitting_ends)
        )
    )
    assert_matches_sql(
        backfill_week(spark, odd_tables, warehouse),
        odd_tables,
        CUSTOMER_DAILY_BACKFILL_SQL,
    )


def test_daily_load_upserts_into_refreshed_dimension(spark, warehouse):
    def build_source(*versions):
        return {"customer_data": create_df(spark, versions, "customer_data")}

    existing_rows = [customer(1, "first", 1, START), customer(2, "other", 1, None)]
    customers.customer_daily_full_refresh(
        spark, build_source(*existing_rows), warehouse
    )
    merged_df = customers.customer_daily_load(
        spark, build_source(customer(1, "second", 1, END)), warehouse, day=END.date()
    )
    assert to_multiset(merged_df.select("first_name")) == to_multiset(
        [("second",), ("other",)]
    )
    assert [table.name for table in warehouse.tables()] == [customers.DIMENSION]


def test_incremental_loads_match_full_build_and_are_idempotent(
    spark, small_tables, warehouse
):
    def read_source_before(year):
        lines_df = read_source(spark, small_tables, "lineitem").where(
            F.year("l_shipdate") < year
        )
        return {
            "orders": read_source(spark, small_tables, "orders"),
            "lineitem": lines_df,
        }

    def load_batch(source, year):
        return orders.order_facts_incremental(
            spark, source, warehouse, shipped_from=date(year, 1, 1)
        )

    for start_year, end_year in [
        (1997, 1998),
        (1998, 1999),
        (1998, 2000),
        (2000, 2100),
    ]:
        facts_df = load_batch(read_source_before(end_year), start_year)
        assert to_multiset(facts_df.drop("last_run")) == to_multiset(
            orders.order_facts(spark, read_source_before(end_year))
        )
    assert {row.last_run for row in facts_df.collect()} == {1, 2, 3, 4, 5}
    assert all(
        to_multiset(load_batch(read_source_before(2100), year)) == to_multiset(facts_df)
        for year in (1997, 2000)
    )


def test_restarted_run_resumes_only_incomplete_tables(
    spark, odd_tables, warehouse, tmp_path, monkeypatch
):
    def run_incremental(target, run_id):
        return to_multiset(
            builds.warehouse_incremental_run(
                spark, odd_tables, target, day=DAY, run_id=run_id
            )
        )

    baseline = [
        run_incremental(str(tmp_path / "unbroken"), run_id)
        for run_id in ("first", "second")
    ]
    assert run_incremental(warehouse, "first") == baseline[0] != baseline[1]
    inject_failure_once(
        monkeypatch,
        Table,
        "publish",
        when=lambda table: table.name == customers.DIMENSION,
    )
    with pytest.raises(RuntimeError, match="made-up crash"):
        run_incremental(warehouse, "second")
    assert run_incremental(warehouse, "second") == baseline[1]
    dimension = warehouse.table(customers.DIMENSION)
    assert to_multiset(spark.table(dimension.entry.name)) == to_multiset(
        dimension.read()
    )


def test_full_build_rebuilds_tables_after_incremental_runs(
    spark, odd_tables, warehouse
):
    for run_id in ("first", "second"):
        builds.warehouse_incremental_run(
            spark, odd_tables, warehouse, day=DAY, run_id=run_id
        )
    report_df = builds.warehouse_full_build(
        spark, odd_tables, warehouse, as_of=date(2024, 4, 2)
    )
    assert_matches_sql(report_df, odd_tables, WAREHOUSE_FULL_BUILD_SQL)
    assert to_multiset(
        spark.sql(f"SELECT now FROM {warehouse.database}.run_date")
    ) == to_multiset([(date(2024, 4, 2),)])


def test_nightly_build_loads_each_day_once_into_incremental_tables(
    spark, odd_tables, warehouse
):
    days = [date(2024, 3, 30), date(2024, 3, 31), date(2024, 3, 31)]
    reports = [
        builds.warehouse_full_build(spark, odd_tables, warehouse, day=day)
        for day in days
    ]
    first_counts, second_counts, rerun_counts = (
        {row.relation_name: row.row_count for row in report_df.collect()}
        for report_df in reports
    )
    assert second_counts == rerun_counts
    assert (
        second_counts["customer_run_log"]
        == 2 * first_counts["customer_run_log"]
        == 2 * second_counts["customer_details"]
    )
    assert warehouse.table(customers.DIMENSION).has_run("2024-03-31")


def test_staged_and_quarantined_rows_reconcile_with_feed_across_loads(
    spark, odd_tables, warehouse
):
    staging.stage_customer_load(spark, odd_tables, warehouse)
    staged = to_multiset(staging.stage_customer_load(spark, odd_tables, warehouse))
    quarantined = to_multiset(warehouse.table("stage_customer_quarantine").read())
    feed = to_multiset(read_source(spark, odd_tables, "stage_customer_feed"))
    assert staged and quarantined and staged + quarantined == feed + feed


def test_pandas_model_overwrites_model_table(spark, odd_tables, warehouse):
    def compute_name_lengths(details_df, as_of):
        def transform_batches(batches):
            for batch in batches:
                yield batch.customername.str.len().to_frame("length")

        return (
            details_df.select("customername")
            .mapInPandas(transform_batches, "length int")
            .withColumn("year", lit(as_of.year))
        )

    publishing.python_model_table(spark, odd_tables, warehouse)
    result_df = publishing.python_model_table(
        spark, odd_tables, warehouse, model=compute_name_lengths
    )
    expected_sql = (
        "SELECT length(customername)::INT AS length, 2024 AS year FROM customer_detail"
    )
    assert_matches_sql(result_df, odd_tables, expected_sql)
