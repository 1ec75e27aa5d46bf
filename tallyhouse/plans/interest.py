"""Jobs that compute, publish and report on account interest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.folders import ScratchFolder
from tallyhouse.functions.dates import day
from tallyhouse.functions.keys import is_even, is_odd
from tallyhouse.models import compounding, interest, ledger
from tallyhouse.models.ledger import ACCOUNT, PERIOD_END
from tallyhouse.operators.contracts import enforce_schema
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, Warehouse, open_target
from tallyhouse.sources.tables import Source, read_source, read_sources

INTEREST_CONTRACT = StructType().add(ACCOUNT, "long").add("interest_earned", "double")

# The tables published to downstream systems, and the account filter for each.
INTEREST_SPLITS = {"interest_even": is_even, "interest_odd": is_odd}


def build_interest_rows(
    spark: SparkSession, source: Source, period_end: date
) -> DataFrame:
    """Return one computed row per account that earned interest, unioned with the upstream rows."""
    computed = interest.interest_by_account(
        *_read_intervals_and_rates(spark, source, period_end)
    )
    return interest.union_upstream(
        computed, read_source(spark, source, "upstream_amounts")
    )


def account_interest(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Overwrite the table of day-weighted, tiered interest and upstream amounts, enforcing its schema contract."""
    interest_df = enforce_schema(
        build_interest_rows(spark, source, period_end), INTEREST_CONTRACT
    )
    table = open_target(spark, target).table("account_interest")
    return table.replace(
        interest_df,
        description=f"Interest per account for the period before {period_end}",
    ).read()


def publish_split(
    warehouse: Warehouse, split_name: str, downstream: Target = None
) -> DataFrame:
    """Overwrite one of the ``INTEREST_SPLITS`` tables from the stored interest table.

    The split is written to ``downstream`` if given, and otherwise to ``warehouse``. Rows with a
    null account id are excluded from both splits.
    """
    split_df = (
        warehouse.table("account_interest")
        .read()
        .filter(INTEREST_SPLITS[split_name](ACCOUNT))
    )
    return (
        open_target(warehouse.spark, downstream or warehouse)
        .table(split_name)
        .replace(split_df)
        .read()
    )


def interest_even(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    downstream: str | None = None,
) -> DataFrame:
    """Publish the interest rows for even account ids, building the interest table if it is missing."""
    return publish_split(
        _ensure_interest_table(spark, source, target), "interest_even", downstream
    )


def interest_odd(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    downstream: str | None = None,
) -> DataFrame:
    """Publish the interest rows for odd account ids, building the interest table if it is missing."""
    return publish_split(
        _ensure_interest_table(spark, source, target), "interest_odd", downstream
    )


def interest_by_tier(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """Aggregate the computed interest by rate band."""
    return interest.interest_by_band(
        *_read_intervals_and_rates(spark, source, period_end)
    )


def unrated_balances(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """List the balance intervals that earn no interest because they match no rate band."""
    return interest.find_unrated_spans(
        *_read_intervals_and_rates(spark, source, period_end)
    )


def interest_reconciliation(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """Reconcile computed interest with upstream amounts to find accounts credited twice."""
    computed = interest.interest_by_account(
        *_read_intervals_and_rates(spark, source, period_end)
    )
    return interest.reconcile_with_upstream(
        computed, read_source(spark, source, "upstream_amounts")
    )


def signed_interest(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """Compute interest with debits subtracted from the balance, unlike the main interest job, which adds them."""
    transactions, rates = _read_ledger_and_rates(spark, source)
    intervals = ledger.ledger_intervals(ledger.negate_debits(transactions), period_end)
    return (
        interest.account_summary(intervals, rates)
        .drop("transaction_count")
        .fillna({"interest_earned": 0.0})
    )


def monthly_statements(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """Build each account's monthly statements for the period: balances, net movement and accrued interest."""
    account_days, rates = _read_account_days_and_rates(spark, source, period_end)
    return interest.build_monthly_statements(
        ledger.intervals(account_days, day(period_end)), rates
    )


def interest_monthly_posting(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """Post interest at each month end, so that it compounds in later months."""
    return compounding.post_monthly(
        *_read_account_days_and_rates(spark, source, period_end), period_end
    )


def interest_daily_compounding(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """Compound interest daily, selecting each day's rate band from the balance including accrued interest."""
    return compounding.compound_daily(
        *_read_account_days_and_rates(spark, source, period_end), period_end
    )


def restate_interest(
    table: Table,
    existing_days: DataFrame,
    late_days: DataFrame,
    rates: DataFrame,
    report: Table,
    period_end: date,
) -> None:
    """Recompute the stored interest for the accounts in ``late_days``, leaving other accounts unchanged.

    ``existing_days`` and ``late_days`` are both outputs of ``ledger.account_days``. Old and new
    values are written to ``report`` first, then read back to apply upserts and deletes to ``table``.
    """
    account_days = ledger.merge_account_days(
        ledger.filter_by_accounts(existing_days, late_days).unionByName(late_days)
    )
    before = ledger.filter_by_accounts(table.read(), late_days).toDF(
        ACCOUNT, "interest_before"
    )
    after = interest.interest_by_account(
        ledger.intervals(account_days, day(period_end)), rates
    ).toDF(ACCOUNT, "interest_after")
    changes = report.replace(
        late_days.unionByName(before, allowMissingColumns=True)
        .unionByName(after, allowMissingColumns=True)
        .groupBy(ACCOUNT)
        .agg(
            F.sum("transaction_count").alias("backdated_rows"),
            F.max("interest_before").alias("interest_before"),
            F.max("interest_after").alias("interest_after"),
        )
    ).read()

    has_interest = col("interest_after").isNotNull()
    upserts = changes.filter(has_interest).select(
        ACCOUNT, col("interest_after").alias("interest_earned")
    )
    table.merge(upserts, [ACCOUNT], nulls_match=True, unique=True)
    keys_to_delete = changes.filter(
        ~has_interest & col("interest_before").isNotNull()
    ).select(ACCOUNT)
    table.delete_keys(keys_to_delete, nulls_match=True)


def interest_restatement(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Store interest without the backdated transactions, restate it with them, and report the change."""
    warehouse = open_target(spark, target)
    table = warehouse.table("computed_interest")
    report = warehouse.table("interest_restatement")
    transactions, rates = _read_ledger_and_rates(spark, source)
    with ScratchFolder(spark) as scratch:
        account_days = scratch.store(
            ledger.account_days(ledger.flag_backdated(transactions), "backdated")
        )
        on_time_days = account_days.filter(~col("backdated"))
        late_days = account_days.filter("backdated")
        table.replace(
            interest.interest_by_account(
                ledger.intervals(on_time_days, day(period_end)), rates
            )
        )
        restate_interest(table, on_time_days, late_days, rates, report, period_end)
    return report.read()


def _read_ledger_and_rates(spark: SparkSession, source: Source) -> list[DataFrame]:
    return read_sources(spark, source, "transaction_data", "interest_rates")


def _read_intervals_and_rates(
    spark: SparkSession, source: Source, period_end: date
) -> tuple[DataFrame, DataFrame]:
    transactions, rates = _read_ledger_and_rates(spark, source)
    return ledger.ledger_intervals(transactions, period_end), rates


def _read_account_days_and_rates(
    spark: SparkSession, source: Source, period_end: date
) -> tuple[DataFrame, DataFrame]:
    transactions, rates = _read_ledger_and_rates(spark, source)
    return (
        ledger.account_days(ledger.filter_dated_before(transactions, period_end)),
        rates,
    )


def _ensure_interest_table(
    spark: SparkSession, source: Source, target: Target
) -> Warehouse:
    warehouse = open_target(spark, target)
    if not warehouse.table("account_interest").exists():
        account_interest(spark, source, warehouse)
    return warehouse
