"""Jobs for approximate aggregations, forecasts and predictions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import day
from tallyhouse.models import forecast, ledger, transaction_types
from tallyhouse.models.ledger import ACCOUNT, DATE, PERIOD_END
from tallyhouse.operators import sketches
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.sources.tables import Source, read_source

KEY_COLUMNS = {
    "transaction_data": ("transaction_id", "customer_id"),
    "customer_data": ("c_customer_sk",),
    "customer_address_data": ("ca_address_sk",),
    "raw_customer": ("customerid", "email"),
    "lineitem": ("l_orderkey",),
}


def approx_key_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of the main key columns, as a cheap check before exact uniqueness tests."""
    profiles = {
        table: sketches.column_cardinality(read_source(spark, source, table), columns)
        for table, columns in KEY_COLUMNS.items()
    }
    return union_with_label("table_name", profiles).select(
        "column_name", "table_name", "row_count", "null_count", "distinct_estimate"
    )


def approx_active_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of active accounts per day and over a trailing 30-day window."""
    active_counts = sketches.rolling_distinct(
        _read_ledger(spark, source), DATE, ACCOUNT, window_days=30
    )
    return active_counts.withColumnsRenamed(
        {"on_day": "accounts_day", "in_window": "accounts_30_days"}
    )


def approx_heavy_accounts(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find the accounts whose fraction of the ledger's rows is at least ``share``."""
    return sketches.heavy_hitters(
        _read_ledger(spark, source), ACCOUNT, share
    ).withColumnRenamed("rows", "rows_estimate")


def approx_balance_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percent_points: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate monthly percentiles of account balances, for setting rate band boundaries."""
    return forecast.monthly_percentiles(
        ledger.with_running_balance(ledger.account_days(_read_ledger(spark, source))),
        percent_points,
    )


def balance_trend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    period_end: date = PERIOD_END,
    project_to: date = date(2024, 4, 30),
) -> DataFrame:
    """Fit a linear trend to each account's balances in the period and extrapolate it to ``project_to``."""
    account_days = ledger.account_days(
        ledger.filter_dated_before(_read_ledger(spark, source), period_end)
    )
    return forecast.fit_balance_trend(
        ledger.with_running_balance(account_days), project_to
    )


def transaction_type_model(
    spark: SparkSession, source: Source, *, train_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Train a credit/debit classifier on labelled rows before ``train_before`` and score the remaining rows."""
    transactions = ledger.filter_balance_transactions(_read_ledger(spark, source))
    is_training_row = transaction_types.is_labelled() & (col(DATE) < day(train_before))
    predict = transaction_types.fit(transactions.filter(is_training_row))
    return predict(transactions.filter(~is_training_row))


def _read_ledger(spark: SparkSession, source: Source) -> DataFrame:
    return read_source(spark, source, "transaction_data")
