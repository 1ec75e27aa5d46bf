"""Current and historical source freshness checks, based on the time since the last load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    floor,
    lead,
    lit,
    localtimestamp,
    when,
)

from tallyhouse.functions.dates import timestamp_literal, interval_to_seconds
from tallyhouse.operators.calendar import explode_date_range
from tallyhouse.operators.changes import (
    INITIAL_WATERMARK,
    LOADED_AT,
    UPDATED_AT,
    high_watermark,
)
from tallyhouse.operators.checks import ERROR, PASS, WARN


@dataclass(frozen=True)
class FreshnessRule:
    """Warning and error thresholds for the age of a source's latest load."""

    warn_after: timedelta = timedelta(hours=12)
    error_after: timedelta = timedelta(hours=24)

    def status(self, age: Column) -> Column:
        """Return the status for ``age``, a day-time interval. A null age (source never loaded) is an error."""
        return (
            when(age <= lit(self.warn_after), PASS)
            .when(age <= lit(self.error_after), WARN)
            .otherwise(ERROR)
        )


def check_freshness(
    df: DataFrame,
    rule: FreshnessRule,
    as_of: datetime | None = None,
    column: str = LOADED_AT,
) -> DataFrame:
    """Return the latest load time, its age at ``as_of`` (default: now), and the freshness status."""
    age = (localtimestamp() if as_of is None else timestamp_literal(as_of)) - col(
        "max_load_dt"
    )
    latest_load = df.agg(F.max(column).cast("timestamp_ntz").alias("max_load_dt"))
    return latest_load.withColumns(
        {"age_seconds": interval_to_seconds(age), "status": rule.status(age)}
    )


def check_daily_freshness(
    loads: DataFrame, source_col: str, rule: FreshnessRule
) -> DataFrame:
    """Return each source's end-of-day freshness status for every day from its first load to its last."""
    daily_loads = (
        loads.filter(col(LOADED_AT).isNotNull())
        .groupBy(source_col, col(LOADED_AT).cast("date").alias("load_day"))
        .agg(count("*").alias("rows_loaded"), F.max(LOADED_AT).alias("max_load_dt"))
    )
    day_before_next_load = date_sub(
        lead("load_day").over(Window.partitionBy(source_col).orderBy("load_day")), 1
    )
    daily_loads = daily_loads.withColumn(
        "quiet_until", coalesce(day_before_next_load, "load_day")
    )
    end_of_day = date_add("calendar_date", 1).cast("timestamp_ntz")
    return daily_loads.withColumn(
        "calendar_date", explode_date_range("load_day", "quiet_until")
    ).select(
        source_col,
        "calendar_date",
        when(col("calendar_date") == col("load_day"), col("rows_loaded"))
        .otherwise(0)
        .alias("rows_loaded"),
        "max_load_dt",
        rule.status(end_of_day - col("max_load_dt")).alias("status"),
    )


def get_change_range(df: DataFrame) -> DataFrame:
    """Return a source's earliest change time, high watermark, and count of rows with no timestamp."""
    timestamp_cols = [name for name in (UPDATED_AT, LOADED_AT) if name in df.columns]
    return df.agg(
        F.min(coalesce(*timestamp_cols)).alias("first_change"),
        high_watermark(*timestamp_cols).alias("high_water_mark"),
        count_if(coalesce(*timestamp_cols).isNull()).alias("unstamped_rows"),
    )


def bucket_load_times(df: DataFrame, rule: FreshnessRule) -> DataFrame:
    """Return the first and last load time per time bucket. Buckets are too short to contain an outage."""
    bucket = floor(
        interval_to_seconds(col(LOADED_AT) - timestamp_literal(INITIAL_WATERMARK))
        / int(rule.warn_after.total_seconds())
    )
    return (
        df.filter(col(LOADED_AT).isNotNull())
        .groupBy(bucket.alias("slot"))
        .agg(F.min(LOADED_AT).alias("first_load"), F.max(LOADED_AT).alias("last_load"))
    )


def merge_load_buckets(buckets: DataFrame) -> DataFrame:
    """Merge the ``bucket_load_times`` results of several batches."""
    return buckets.groupBy("slot").agg(
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load")
    )


def find_outages(buckets: DataFrame, rule: FreshnessRule) -> DataFrame:
    """Find gaps in ``bucket_load_times`` that violate the rule. The global window has only a few rows per day."""
    gaps = buckets.select(
        col("last_load").alias("gap_start"),
        lead("first_load").over(Window.orderBy("slot")).alias("gap_end"),
    )
    duration = col("gap_end") - col("gap_start")
    outages = gaps.filter(duration > lit(rule.warn_after))
    return outages.withColumns(
        {"gap_seconds": interval_to_seconds(duration), "status": rule.status(duration)}
    )
