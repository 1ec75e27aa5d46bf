"""Date spines: contiguous ranges of calendar days, generated on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, struct

from tallyhouse.session import shuffle_partitions


def build_date_spine(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in ``date_col``, or no rows if it has no dates."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(explode_date_range("first", "last").alias(output_col))


def cross_join_date_spine(
    keys: DataFrame, dates: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Repeat each row of ``keys`` for every day in the date range of ``dates``.

    Only the start and end dates are sent to the tasks, which generate the days locally. The keys are
    repartitioned first, because Spark would size their partitions without accounting for the explode.
    """
    keys = keys.repartition(shuffle_partitions(keys.sparkSession), *keys.columns)
    bounds = dates.agg(
        struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    return keys.withColumn("_span", bounds).select(
        *keys.columns, explode_date_range("_span.first", "_span.last").alias(output_col)
    )


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end))
