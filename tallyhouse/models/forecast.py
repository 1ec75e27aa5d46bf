"""Account balance statistics: linear trend per account and distribution per month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    trunc,
    try_multiply,
    try_subtract,
)

from tallyhouse.functions.dates import day
from tallyhouse.models.ledger import ACCOUNT, DATE
from tallyhouse.operators.sketches import decimal_percentiles

MIN_TREND_POINTS = 3


def fit_balance_trend(balances: DataFrame, forecast_date: date) -> DataFrame:
    """Fit a least squares line to each account's dated balances and evaluate it at ``forecast_date``.

    The fit needs five sums per account. They are exact decimals, because in doubles the slope of
    a large and nearly constant balance would be lost to catastrophic cancellation.
    """
    x = datediff(DATE, day(forecast_date)).cast("decimal(9,0)")
    y = col("running_total")
    sums = balances.groupBy(ACCOUNT).agg(
        count("*").alias("point_count"),
        F.sum(x).alias("x"),
        F.sum(x * x).alias("xx"),
        F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"),
    )
    denominator = _determinant("point_count", "xx", "x", "x")
    return sums.filter(col("point_count") >= MIN_TREND_POINTS).select(
        ACCOUNT,
        "point_count",
        (_determinant("point_count", "xy", "x", "y") / denominator).alias(
            "slope_per_day"
        ),
        (_determinant("xx", "y", "x", "xy") / denominator).alias("projected_balance"),
    )


def _determinant(*column_names: str) -> Column:
    """Return ``a * b - c * d`` as a double, computed exactly unless that overflows 38 digits."""
    a, b, c, d = map(col, column_names)
    exact = try_subtract(try_multiply(a, b), try_multiply(c, d))
    return coalesce(exact.cast("double"), a.cast("double") * b - c.cast("double") * d)


def monthly_percentiles(balances: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate percentiles of each month's balances."""
    monthly = balances.withColumn("balance_month", trunc(DATE, "month"))
    estimates = decimal_percentiles(
        monthly, "balance_month", "running_total", percentiles
    )
    return estimates.withColumnsRenamed(
        {"rows": "balance_count", "estimate": "balance_estimate"}
    )
