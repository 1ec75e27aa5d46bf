"""Load jobs and merge audits for the customer dimension.

Each ``load_*`` function performs a single run and is meant to be called by a scheduler. If the
table does not exist, the run loads all of its input. Later runs upsert by customer key: the
batch's latest record overwrites the entire existing row, even if that row is newer, and rows with
a null key are always inserted.

The jobs that wrap these functions first bootstrap a missing table to its state before the run.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.folders import ScratchFolder
from tallyhouse.models import customers as model
from tallyhouse.models import load_audits
from tallyhouse.models.customers import KEY
from tallyhouse.operators.changes import (
    change_time,
    changed_after,
    changed_between,
    changed_on,
    changed_with_lookback,
    high_water_mark,
    loaded_before,
    filter_by_batch_keys,
    upsert,
)
from tallyhouse.operators.skew import rebalance
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import Source, read_source, read_sources

DIMENSION = "customer_daily_load"
DIMENSION_WITH_ADDRESSES = "customer_address_load"

# Start and end change timestamps, both inclusive.
ChangeWindow = tuple[datetime, datetime]

# Default date ranges for the audits.
WINDOW = (datetime(2024, 3, 25), datetime(2024, 4, 1))
BACKFILL_FIRST_DAY = date(2024, 3, 27)
BACKFILL_LAST_DAY = date(2024, 4, 2)

LOOKBACK = timedelta(days=2)


def load_day(
    table: Table, customers: DataFrame, day: date, run_id: str | None = None
) -> Table:
    """Merge the customers changed on one calendar day, regardless of load time."""
    if table.exists():
        customers = changed_on(customers, day)
    return table.merge(
        model.build_dimension_batch(customers), [KEY], unique=True, run_id=run_id
    )


def load_daily_batches(
    table: Table, customers: DataFrame, first_day: date, last_day: date
) -> Table:
    """Merge the pending days of a date range in chronological order.

    When a day fills a gap, changes to its customers from later, already merged days are reapplied.
    The table therefore matches in-order processing, even if the job is interrupted.

    A missing table is bootstrapped with the rows loaded before ``first_day``. The source is scanned
    once for all days and staged to scratch files, from which each batch reads only its own data.
    """
    if not table.exists():
        table.replace(model.build_dimension_batch(loaded_before(customers, first_day)))
    merged_days = {
        date.fromisoformat(run_id)
        for run_id in table.run_ids()
        if re.fullmatch(r"\d{4}-\d\d-\d\d", run_id)
    }
    pending_days = sorted(
        {
            first_day + timedelta(days=offset)
            for offset in range((last_day - first_day).days + 1)
        }
        - merged_days
    )
    if not pending_days:
        table.publish()
        return table
    with ScratchFolder(table.spark) as scratch:
        changes = changed_on(
            customers, pending_days[0], max(merged_days.union(pending_days))
        ).withColumn("day", change_time().cast("date"))
        changes = scratch.store(rebalance(changes, "day"))
        for day in pending_days:
            batch = changes.filter(col("day") == day)
            if later_days := sorted(
                merged_day for merged_day in merged_days if merged_day > day
            ):
                batch = batch.unionByName(
                    filter_by_batch_keys(
                        changes.filter(col("day").isin(later_days)),
                        batch,
                        model.RAW_KEY,
                    )
                )
            table.merge(
                model.build_dimension_batch(batch.drop("day")),
                [KEY],
                unique=True,
                run_id=day.isoformat(),
            )
    return table


def load_since_watermark(table: Table, customers: DataFrame) -> Table:
    """Merge the customers changed after the table's high-water mark. Late-arriving rows are missed."""
    if table.exists():
        customers = changed_after(
            customers,
            high_water_mark(table.read(), "customer_update_dt", "customer_load_dt"),
        )
    return table.merge(model.build_dimension_batch(customers), [KEY], unique=True)


def load_window(
    table: Table,
    customers: DataFrame,
    addresses: DataFrame,
    window: ChangeWindow,
    run_id: str | None = None,
) -> Table:
    """Merge the customers changed in the window, joined to the addresses changed in the same window.

    Both sides are filtered, so a changed customer loses an unchanged address, and address-only
    changes are missed. ``load_affected`` avoids both problems, but scans both sources in full.
    """
    if table.exists():
        customers = changed_between(customers, *window)
        addresses = changed_between(addresses, *window)
    return table.merge(
        model.build_address_batch(customers, addresses),
        [KEY],
        unique=True,
        run_id=run_id,
    )


def load_affected(
    table: Table,
    customers: DataFrame,
    addresses: DataFrame,
    window: ChangeWindow,
    run_no: int,
) -> Table:
    """Merge the customers whose record or address changed in the window, joined to their current address."""
    joined = model.join_latest_versions(customers, addresses)
    if table.exists():
        joined = model.filter_changed_pairs(joined, *window)
    return table.merge(joined.withColumn("last_run", lit(run_no)), [KEY], unique=True)


def load_with_lookback(
    table: Table, customers: DataFrame, addresses: DataFrame, lookback: timedelta
) -> Table:
    """Merge the customers changed since the table's address high-water mark minus ``lookback``."""
    if table.exists():
        watermark = high_water_mark(
            table.read(), "address_update_dt", "address_load_dt"
        )
        customers = changed_with_lookback(customers, watermark, lookback)
    return table.merge(
        model.build_address_batch(customers, addresses), [KEY], unique=True
    )


def customer_daily_load(
    spark: SparkSession, source: Source, target: Target = None, *, day: date
) -> DataFrame:
    """Merge one day's changes into the customer dimension, bootstrapping it from earlier rows if missing.

    Rerunning a day merges its rows with non-null keys again, but does not duplicate its null-key rows.
    """
    table = open_target(spark, target).table(DIMENSION)
    customers = _read_customers(spark, source)
    if not table.exists():
        load_day(table, loaded_before(customers, day), day)
    if table.has_run(day.isoformat()):
        return load_day(table, customers.dropna(subset=model.RAW_KEY), day).read()
    return load_day(table, customers, day, day.isoformat()).read()


def customer_daily_backfill(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Backfill the dimension over a date range, resuming from the first incomplete day."""
    return load_daily_batches(
        open_target(spark, target).table(DIMENSION),
        _read_customers(spark, source),
        first_day,
        last_day,
    ).read()


def customer_daily_full_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild the dimension from the full source, restoring records the daily merges missed or overwrote."""
    return (
        open_target(spark, target)
        .table(DIMENSION)
        .replace(model.build_dimension_batch(_read_customers(spark, source)))
        .read()
    )


def customer_load_since_mark(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    first_load_before: date | None = None,
) -> DataFrame:
    """Merge all changes after the dimension's high-water mark."""
    table = open_target(spark, target).table(DIMENSION)
    customers = _read_customers(spark, source)
    if first_load_before and not table.exists():
        load_since_watermark(table, loaded_before(customers, first_load_before))
    return load_since_watermark(table, customers).read()


def customer_address_load(
    spark: SparkSession, source: Source, target: Target = None, *, window: ChangeWindow
) -> DataFrame:
    """Merge the customers and addresses changed in a window, bootstrapping a missing table from earlier rows."""
    table = open_target(spark, target).table(DIMENSION_WITH_ADDRESSES)
    inputs = _read_customers_and_addresses(spark, source)
    if not table.exists():
        load_window(table, *_filter_loaded_before(inputs, window[0]), window)
    return load_window(table, *inputs, window).read()


def customer_address_full_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild the dimension with addresses from the full sources, correcting any drift."""
    table = open_target(spark, target).table(DIMENSION_WITH_ADDRESSES)
    return table.replace(
        model.build_address_batch(*_read_customers_and_addresses(spark, source))
    ).read()


def customer_address_affected_load(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    window: ChangeWindow,
    run_no: int,
) -> DataFrame:
    """Merge the customers whose record or address changed, so that no address is nulled out or left stale."""
    table = open_target(spark, target).table("customer_address_affected_load")
    inputs = _read_customers_and_addresses(spark, source)
    if not table.exists():
        load_affected(
            table, *_filter_loaded_before(inputs, window[0]), window, run_no=1
        )
    return load_affected(table, *inputs, window, run_no).read()


def customer_load_with_lookback(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    first_load_before: date | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Merge recently changed customers with their current address, using a lookback to catch late-arriving rows."""
    table = open_target(spark, target).table(DIMENSION_WITH_ADDRESSES)
    inputs = _read_customers_and_addresses(spark, source)
    if first_load_before and not table.exists():
        load_with_lookback(
            table, *_filter_loaded_before(inputs, first_load_before), lookback
        )
    return load_with_lookback(table, *inputs, lookback).read()


def customer_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD Type 2 history: every version of each customer with its validity interval."""
    return model.build_scd2_history(_read_customers(spark, source))


def customer_merge_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys within each daily batch."""
    return load_audits.find_merge_conflicts(_read_customers(spark, source))


def customer_merge_audit(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Report the inserted, updated and unchanged row counts for each daily merge of a backfill."""
    return load_audits.summarize_merge_outcomes(
        _read_customers(spark, source), first_day, last_day
    )


def customer_address_drift(
    spark: SparkSession, source: Source, *, window: ChangeWindow = WINDOW
) -> DataFrame:
    """Find the customers that differ between a windowed merge and a full refresh, with the reason for each."""
    inputs = _read_customers_and_addresses(spark, source)
    initial_load = model.join_latest_versions(*_filter_loaded_before(inputs, window[0]))
    updates = model.join_latest_versions(
        *[changed_between(df, *window) for df in inputs]
    )
    return load_audits.find_incremental_drift(
        upsert(initial_load, updates, [KEY]), model.join_latest_versions(*inputs)
    )


def late_change_audit(
    spark: SparkSession, source: Source, *, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count the changes that arrive after their daily load, and those that also fall outside the lookback window."""
    names = ("customer_data", "customer_address_data")
    audits = {
        name: load_audits.count_late_arrivals(
            read_source(spark, source, name), lookback.days
        )
        for name in names
    }
    return union_with_label("source_name", audits)


def _read_customers(spark: SparkSession, source: Source) -> DataFrame:
    return read_source(spark, source, "customer_data")


def _read_customers_and_addresses(
    spark: SparkSession, source: Source
) -> list[DataFrame]:
    return read_sources(spark, source, "customer_data", "customer_address_data")


def _filter_loaded_before(dfs: list[DataFrame], cutoff: date) -> list[DataFrame]:
    return [loaded_before(df, cutoff) for df in dfs]
