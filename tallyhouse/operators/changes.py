"""Incremental filters and merges for tables with ``load_dt`` and ``update_dt`` timestamps.

A row's change time is its ``update_dt``, or its ``load_dt`` if it has never been updated.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, floor, lit, struct

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.skew import rebalance

LOADED_AT = "load_dt"
UPDATED_AT = "update_dt"

# The high watermark of a table with no timestamped rows.
INITIAL_WATERMARK = datetime(1900, 1, 1)

# Approximate upper limit on the number of ranges in a key range filter.
KEY_RANGE_BUCKETS = 64


def change_time() -> Column:
    """Return the time a row last changed, or null if both timestamps are null."""
    return coalesce(UPDATED_AT, LOADED_AT)


def _changed(df: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    # Test each timestamp separately because a filter on coalesce() is not pushed down to Parquet.
    updated_at = F.col(UPDATED_AT)
    loaded_at = F.col(LOADED_AT)
    return df.filter(
        predicate(updated_at) | (updated_at.isNull() & predicate(loaded_at))
    )


def changed_between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows changed between ``start`` and ``end``, inclusive."""
    return _changed(
        df, lambda ts: ts.between(timestamp_literal(start), timestamp_literal(end))
    )


def changed_on(
    df: DataFrame, first_day: date, last_day: date | None = None
) -> DataFrame:
    """Return rows changed on ``first_day``, or from ``first_day`` through ``last_day`` if given."""
    end = (last_day or first_day) + timedelta(days=1)
    return _changed(
        df,
        lambda ts: (ts >= timestamp_literal(first_day)) & (ts < timestamp_literal(end)),
    )


def changed_after(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return rows changed strictly after ``watermark``."""
    return _changed(df, lambda ts: ts > timestamp_literal(watermark))


def changed_with_lookback(
    df: DataFrame, watermark: datetime, lookback: timedelta
) -> DataFrame:
    """Return rows changed at or after ``watermark - lookback``, to include late-arriving data."""
    return _changed(df, lambda ts: ts >= timestamp_literal(watermark) - lit(lookback))


def split_at_cutoff(
    df: DataFrame, cutoff: date, timestamp_col: str = LOADED_AT
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose timestamp is null or before ``cutoff``, and those at or after it."""
    at_or_after_cutoff = F.col(timestamp_col) >= timestamp_literal(cutoff)
    return df.filter(F.col(timestamp_col).isNull() | ~at_or_after_cutoff), df.filter(
        at_or_after_cutoff
    )


def loaded_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Return rows loaded before ``cutoff``. Rows with a null load time are always included."""
    return split_at_cutoff(df, cutoff)[0]


def high_watermark(*timestamp_cols: str) -> Column:
    """Return an aggregate for the maximum coalesced timestamp, defaulting to ``INITIAL_WATERMARK``."""
    return coalesce(
        F.max(coalesce(*timestamp_cols)), timestamp_literal(INITIAL_WATERMARK)
    )


def high_water_mark(df: DataFrame, *timestamp_cols: str) -> datetime:
    """Collect ``high_watermark`` to the driver, so that filters on it are pushed down to the file scan."""
    return df.agg(high_watermark(*timestamp_cols)).first()[0]


def version(df: DataFrame) -> Column:
    """Pack the full row into a struct that sorts from oldest to latest version.

    The order is change time, then load time, then the other columns in table order with nulls first.
    Only identical rows tie, so the latest version never depends on arrival order.
    """
    return struct(
        change_time().alias("_changed"),
        LOADED_AT,
        *[name for name in df.columns if name != LOADED_AT],
    )


def struct_field_paths(struct_col: str, fields: Sequence[str]) -> list[str]:
    """Return the dotted paths of the given struct fields, for use in ``select``."""
    return [f"{struct_col}.{name}" for name in fields]


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each non-null key. Supports batch and streaming DataFrames.

    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version(df)).alias("newest"))
    )
    return latest.select(
        [name if name == key else f"newest.{name}" for name in df.columns]
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Callable[[str], Column]:
    """Build a filter, applicable to any column, that matches a tight superset of the batch's integer keys.

    The filter is a few ranges pushed down to the Parquet reader, which then skips most files of a
    table sorted by key. An outlier key gets its own range instead of widening another.
    """
    min_key, max_key, null_count = batch.agg(
        F.min(key), F.max(key), count_if(F.col(key).isNull())
    ).first()
    ranges = [] if min_key is None else [[min_key, max_key]]
    if ranges and (width := (max_key - min_key) // KEY_RANGE_BUCKETS):
        buckets = (
            batch.dropna(subset=key)
            .groupBy(floor(F.col(key) / width))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        ranges = [[min_key, min_key]]
        for _, low, high in sorted(buckets):
            if low - ranges[-1][1] > width:
                ranges.append([low, high])
            ranges[-1][1] = high

    def in_key_ranges(column: str) -> Column:
        col = F.col(column)
        return reduce(
            operator.or_,
            (col.between(*bounds) for bounds in ranges),
            col.isNull() & lit(null_count > 0),
        )

    return in_key_ranges


def filter_by_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key occurs in the batch.

    An outer join from the batch would always shuffle the target table. With a semi join, Spark can
    broadcast a small batch's keys instead, and the target table is only scanned.
    """
    return target.join(batch.select(key).distinct(), key, "left_semi")


def newer_than_stored(df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each non-null key that is missing or older in ``target`` (one row per key)."""
    target_versions = filter_by_batch_keys(
        target.select(key, version(target).alias("_stored")), df, key
    )
    joined = latest_per_key(df, key).join(target_versions, key, "left")
    return joined.filter(
        F.col("_stored").isNull() | (version(df) > F.col("_stored"))
    ).select(df.columns)


def deduplicate_merge_batch(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch to the latest version of each key, keeping all rows with a null key."""
    return latest_per_key(df, key).unionByName(
        rebalance(df.filter(F.col(key).isNull()))
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing matched rows entirely. Null keys never match."""
    return (
        target.join(batch.select(*keys), list(keys), "left_anti")
        .select(target.columns)
        .unionByName(batch)
    )
