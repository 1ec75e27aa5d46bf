"""Account balances from the ledger.

Transactions with a null date or amount are ignored, amounts keep their sign, and rows with a null
customer id form one account. Every balance is derived from ``account_days``, which aggregates each
account to at most one row per calendar day, so per-account windows are safe from skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    translate,
    trim,
    trunc,
    when,
)

from tallyhouse.folders import store
from tallyhouse.functions.dates import day, calendar_months_between
from tallyhouse.operators.calendar import (
    build_date_spine,
    explode_date_range,
    cross_join_date_spine,
)

ACCOUNT = "customer_id"
DATE = "transaction_date"
MONEY_TYPE = "decimal(28,2)"
MAX_BROADCAST_DAYS = 100_000

# The transaction types that the ledger accepts.
CREDIT, DEBIT = TRANSACTION_TYPES = ("credit", "debit")

# The default exclusive end date of the interest period. Jobs can override it.
PERIOD_END = date(2024, 4, 1)


def filter_balance_transactions(ledger: DataFrame) -> DataFrame:
    """Keep the transactions that count towards a balance: those with a non-null date and amount."""
    return ledger.filter(col(DATE).isNotNull() & col("amount").isNotNull())


def filter_dated_before(ledger: DataFrame, end: date) -> DataFrame:
    """Keep the transactions dated strictly before ``end``."""
    return ledger.filter(col(DATE) < day(end))


def negate_debits(ledger: DataFrame) -> DataFrame:
    """Negate debit amounts. The transaction type is matched ignoring ASCII case and surrounding spaces."""
    is_debit = translate(trim("transaction_type"), DEBIT.upper(), DEBIT) == DEBIT
    return ledger.withColumn(
        "amount", when(is_debit, -col("amount")).otherwise(col("amount"))
    )


def account_days(ledger: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate transactions into ``day_amount`` and ``transaction_count`` per account and date."""
    return (
        filter_balance_transactions(ledger)
        .groupBy(ACCOUNT, DATE, *extra_keys)
        .agg(
            F.sum("amount").cast(MONEY_TYPE).alias("day_amount"),
            count("*").alias("transaction_count"),
        )
    )


def merge_account_days(daily_totals: DataFrame) -> DataFrame:
    """Re-aggregate ``account_days`` rows from several batches, which may share an account and date."""
    return daily_totals.groupBy(ACCOUNT, DATE).agg(
        F.sum("day_amount").cast(MONEY_TYPE).alias("day_amount"),
        F.sum("transaction_count").alias("transaction_count"),
    )


def filter_by_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the rows whose account appears in ``accounts``, using a null-safe semi join."""
    account_keys = accounts.select(col(ACCOUNT).alias("_wanted"))
    return df.join(account_keys, col(ACCOUNT).eqNullSafe(col("_wanted")), "left_semi")


def account_window(order_col: str = DATE) -> WindowSpec:
    """Return a window partitioned by account, for rows already aggregated to one per day or month."""
    return Window.partitionBy(ACCOUNT).orderBy(order_col)


def with_running_balance(daily_totals: DataFrame) -> DataFrame:
    """Add the end-of-day ``running_total`` to ``account_days``."""
    return daily_totals.withColumn("running_total", _running_total())


def intervals(daily_totals: DataFrame, end: Column) -> DataFrame:
    """Build spans of constant balance, each ending at the account's next transaction date, or ``end`` for the last.

    Spans are not clipped: a last transaction after ``end`` gives a negative ``difference_days``.
    """
    next_date = coalesce(lead(DATE).over(account_window()), end)
    spans = daily_totals.withColumns(
        {"running_total": _running_total(), "next_transaction_date": next_date}
    )
    return spans.withColumn(
        "difference_days", datediff("next_transaction_date", DATE).cast("bigint")
    )


def ledger_intervals(ledger: DataFrame, period_end: date) -> DataFrame:
    """Build the ``intervals`` of a whole ledger for the interest period ending at ``period_end``."""
    return intervals(account_days(ledger), day(period_end))


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split positive-length ``intervals`` at month boundaries, adding the month (``period``) and the ``days`` in it."""
    first_month = trunc(DATE, "month")
    last_month_offset = calendar_months_between(
        col(DATE), date_sub("next_transaction_date", 1)
    )
    monthly_spans = spans.withColumn(
        "_month", explode(sequence(lit(0), last_month_offset))
    )
    monthly_spans = monthly_spans.withColumn(
        "period", add_months(first_month, col("_month"))
    ).drop("_month")
    end = least("next_transaction_date", add_months("period", 1))
    return monthly_spans.withColumn("days", datediff(end, greatest(DATE, "period")))


def split_by_day(spans: DataFrame) -> DataFrame:
    """Explode positive-length ``intervals`` into one row per day, with the same schema as ``split_by_month``."""
    daily_spans = spans.withColumn(
        "period", explode_date_range(DATE, date_sub("next_transaction_date", 1))
    )
    return daily_spans.withColumn("days", lit(1))


def forward_fill_daily_balances(ledger: DataFrame) -> DataFrame:
    """Return each account's daily balance from its first date to the ledger's last, forward-filling inactive days."""
    day_after_last = (
        filter_balance_transactions(ledger).agg(date_add(F.max(DATE), 1)).scalar()
    )
    day_amount = when(col("period") == col(DATE), col("day_amount")).otherwise(0)
    return split_by_day(intervals(account_days(ledger), day_after_last)).select(
        ACCOUNT,
        col("period").alias("balance_date"),
        day_amount.alias("day_amount"),
        col("running_total").alias("balance"),
    )


def transactions_per_day(ledger: DataFrame) -> DataFrame:
    """Count the rows for every day in the ledger's date range, including days with none."""
    counts = ledger.groupBy(col(DATE).alias("calendar_date")).agg(
        count("*").alias("transaction_count")
    )
    return (
        build_date_spine(ledger, DATE, "calendar_date")
        .join(counts, "calendar_date", "left")
        .fillna(0)
    )


def account_calendar(ledger: DataFrame) -> DataFrame:
    """Cross join every account with every day in the ledger's date range."""
    return cross_join_date_spine(
        ledger.select(ACCOUNT).distinct(), ledger, DATE, "calendar_date"
    )


def exclude_latest_day(ledger: DataFrame) -> DataFrame:
    """Keep the rows dated before the ledger's latest date, whose data may still be incomplete."""
    return ledger.filter(col(DATE) < ledger.agg(F.max(DATE)).scalar())


def flag_backdated(ledger: DataFrame) -> DataFrame:
    """Return the balance transactions, flagged as ``backdated`` if they arrived after one with a later date.

    Ids increase in arrival order, so it is enough to know for each date the minimum id of any
    later date. That window runs over one row per calendar day; the ledger itself is never sorted.
    """
    first_ids = (
        filter_balance_transactions(ledger)
        .groupBy(DATE)
        .agg(F.min("transaction_id").alias("first_id"))
    )
    later_days_window = Window.orderBy(col(DATE).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_later_ids = store(
        first_ids.select(
            DATE, F.min("first_id").over(later_days_window).alias("overtaking_id")
        )
    )
    if min_later_ids.count() <= MAX_BROADCAST_DAYS:
        min_later_ids = broadcast(min_later_ids)
    is_backdated = coalesce(col("transaction_id") > col("overtaking_id"), lit(False))
    return (
        filter_balance_transactions(ledger)
        .join(min_later_ids, DATE)
        .withColumn("backdated", is_backdated)
        .drop("overtaking_id")
    )


def _running_total() -> Column:
    cumulative_window = account_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("day_amount").over(cumulative_window).cast(MONEY_TYPE)
