"""Audits of the incremental customer loads, computed without running the loads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.dates import day
from tallyhouse.models.customers import (
    ADDRESS_KEY,
    ADDRESS_RENAMES,
    CUSTOMER_RENAMES,
    KEY,
    RAW_KEY,
)
from tallyhouse.operators.changes import (
    LOADED_AT,
    change_time,
    changed_on,
    loaded_before,
    struct_field_paths,
    version,
)


def find_merge_conflicts(customers: DataFrame) -> DataFrame:
    """Find duplicate keys in each daily batch, flagging those whose versions tie on the latest change time."""
    timestamped = customers.filter(col(RAW_KEY).isNotNull() & change_time().isNotNull())
    version_counts = (
        timestamped.groupBy(*customers.columns)
        .agg(count("*").alias("copies"))
        .groupBy(col(RAW_KEY).alias(KEY), change_time().alias("changed"))
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
    )
    return (
        version_counts.groupBy(col("changed").cast("date").alias("change_date"), KEY)
        .agg(
            F.sum("copies").alias("batch_rows"),
            F.sum("versions").alias("distinct_rows"),
            (max_by("versions", "changed") > 1).alias("tied"),
        )
        .filter(col("batch_rows") > 1)
    )


def summarize_merge_outcomes(
    customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the rows that each daily merge of a backfill inserts, updates and leaves unchanged.

    A merge always writes its batch's row, so a key's target row before any run is the latest version
    from its previous run. A single lag per key therefore avoids replaying the merges sequentially.
    """
    initial_load = loaded_before(customers, first_day).withColumn(
        "run_day", lit(None).cast("date")
    )
    daily_loads = changed_on(customers, first_day, last_day).withColumn(
        "run_day", change_time().cast("date")
    )
    latest_per_run = (
        initial_load.unionByName(daily_loads)
        .groupBy(RAW_KEY, "run_day")
        .agg(count("*").alias("rows"), F.max(version(customers)).alias("newest"))
        .withColumn("merged", struct(*struct_field_paths("newest", CUSTOMER_RENAMES)))
        .withColumn(
            "stored", lag("merged").over(Window.partitionBy(RAW_KEY).orderBy("run_day"))
        )
    )
    outcome = (
        when(col(RAW_KEY).isNull(), "null_key")
        .when(col("stored").isNull(), "inserted")
        .when(col("stored") == col("merged"), "unchanged")
        .otherwise("updated")
    )
    date_spine = customers.sparkSession.range(
        0, (last_day - first_day).days + 1, numPartitions=1
    ).select(
        date_add(day(first_day), col("id").cast("int")).alias("run_day"),
        lit(0).alias("rows"),
    )
    run_counts = (
        latest_per_run.select("run_day", "rows", outcome.alias("outcome"))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("run_day")
        .agg(
            F.sum("rows").alias("source_rows"),
            *[
                count_if(col("outcome") == name).alias(name)
                for name in ("inserted", "updated", "unchanged")
            ],
            F.sum(when(col("outcome") == "null_key", col("rows")).otherwise(0)).alias(
                "null_key_rows"
            ),
        )
    )
    # This unpartitioned window has only one row per run. The initial load's null run_day sorts first.
    rows_after = F.sum(col("inserted") + col("null_key_rows")).over(
        Window.orderBy("run_day")
    )
    return run_counts.withColumn("rows_after", rows_after).filter(
        col("run_day").isNotNull()
    )


def find_incremental_drift(merged: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Find keys whose incrementally merged row differs from a full refresh, with the first matching reason."""

    def to_struct(renames: Mapping[str, str], alias: str) -> Column:
        return struct(*renames.values()).alias(alias)

    def prepare_for_comparison(df: DataFrame, prefix: str) -> DataFrame:
        keyed = df.filter(col(KEY).isNotNull())
        return keyed.select(
            KEY,
            to_struct(CUSTOMER_RENAMES, f"{prefix}_customer"),
            to_struct(ADDRESS_RENAMES, prefix),
        )

    merged_key = col("merged")[ADDRESS_KEY]
    refreshed_key = col("refreshed")[ADDRESS_KEY]
    reason = (
        when(col("merged_customer").isNull(), "missing")
        .when(col("merged_customer") != col("refreshed_customer"), "customer_stale")
        .when(merged_key.isNull() & refreshed_key.isNotNull(), "address_lost")
        .when(col("merged") != col("refreshed"), "address_stale")
    )
    joined = prepare_for_comparison(refreshed, "refreshed").join(
        prepare_for_comparison(merged, "merged"), KEY, "left"
    )
    return joined.select(
        KEY,
        reason.alias("reason"),
        merged_key.alias("merged_address_sk"),
        refreshed_key.alias("refreshed_address_sk"),
    ).filter(col("reason").isNotNull())


def count_late_arrivals(df: DataFrame, lookback_days: int) -> DataFrame:
    """Count, per change date, the rows loaded on a later day and those outside the lookback window."""
    change_date = change_time().cast("date")
    days_late = datediff(col(LOADED_AT).cast("date"), change_date)
    return (
        df.filter(col(LOADED_AT).isNotNull())
        .groupBy(change_date.alias("change_date"))
        .agg(
            count("*").alias("changed_rows"),
            count_if(days_late > 0).alias("late_rows"),
            count_if(days_late > lookback_days).alias("beyond_lookback_rows"),
            greatest(F.max(days_late), lit(0)).cast("bigint").alias("max_days_late"),
        )
    )
