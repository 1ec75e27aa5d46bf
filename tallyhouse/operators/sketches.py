"""Approximate aggregations using fixed-size sketches, built locally by each task to avoid shuffling raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tallyhouse.folders import store
from tallyhouse.operators.calendar import build_date_spine, explode_date_range

# 2**14 registers give a standard error of 0.8% at 16 KB per sketch.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of significant decimal digits a double can hold without losing precision.
DOUBLE_DIGITS = 15


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed so that empty strings are counted."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column, in a single scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Estimate daily (``on_day``) and trailing-window (``in_window``) distinct counts per ``calendar_date`` spanned.

    One sketch is built per day, and each window is the union of its daily sketches.
    """
    daily = (
        df.filter(col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(distinct_sketch(value_col).alias("sketch"))
    )
    windows = daily.withColumn(
        "calendar_date",
        explode_date_range(date_col, date_add(date_col, window_days - 1)),
    )
    on_day = when(col(date_col) == col("calendar_date"), hll_sketch_estimate("sketch"))
    estimates = windows.groupBy("calendar_date").agg(
        F.max(on_day).alias("on_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("in_window"),
    )
    return (
        build_date_spine(df, date_col, "calendar_date")
        .join(estimates, "calendar_date", "left")
        .fillna(0)
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return keys that account for at least ``min_share`` of the non-null-key rows, with ``rows`` and ``total_rows``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second scan counts only those candidates, which gives exact counts and removes false positives.
    """
    keys = df.select(key).filter(col(key).isNotNull())
    candidates = keys.freqItems([key], min_share / 2).first()[0]
    counts = keys.groupBy(when(col(key).isin(candidates), col(key)).alias(key)).agg(
        count("*").alias("rows")
    )
    summary = counts.agg(
        collect_list(struct(key, "rows")).alias("counts"),
        F.sum("rows").alias("total_rows"),
    )
    is_heavy_hitter = col(key).isNotNull() & (
        col("rows") / col("total_rows") >= min_share
    )
    return summary.select(inline("counts"), "total_rows").filter(is_heavy_hitter)


def decimal_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the count (``rows``) and approximate percentile (``estimate``) per non-null group and ``percent_point``.

    The sketch stores doubles. A second pass runs only if an estimate exceeds double precision, and
    selects by rank among the exact decimal values that round to that double.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    group_stats = df.groupBy(group_col).agg(
        count(value_col).alias("rows"),
        percentile_approx(value_col, quantiles, QUANTILE_ACCURACY).alias("estimates"),
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percent_point", "estimate"
    )
    keys = [group_col, "percent_point", "rows"]
    estimates = store(
        group_stats.select(group_col, "rows", exploded).select(*keys, "estimate")
    )
    is_rounded = F.abs("estimate") >= 10 ** (
        DOUBLE_DIGITS - df.schema[value_col].dataType.scale
    )
    if estimates.filter(is_rounded).isEmpty():
        return estimates

    value_as_double = col(value_col).cast("double")
    estimate_as_double = col("estimate").cast("double")
    candidates = (
        df.join(estimates.filter(is_rounded), group_col)
        .filter(value_as_double <= estimate_as_double)
        .groupBy(
            *keys,
            when(value_as_double == estimate_as_double, col(value_col)).alias(
                "candidate"
            ),
        )
        .count()
        .withColumn(
            "rank", F.sum("count").over(Window.partitionBy(*keys).orderBy("candidate"))
        )
    )
    meets_target_rank = col("rank") * 100 >= col("percent_point") * col("rows")
    refined = coalesce(
        F.min(when(meets_target_rank, col("candidate"))), F.max("candidate")
    )
    return estimates.filter(~is_rounded).unionByName(
        candidates.groupBy(*keys).agg(refined.alias("estimate"))
    )
