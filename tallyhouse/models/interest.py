"""Simple tiered interest on the ledger's balance intervals.

A band's rate is daily and applies to the whole balance. A balance that matches several bands earns interest
from each, and one that matches none earns nothing. Sums are exact decimals, cast to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lag,
    lit,
    max_by,
    some,
    struct,
    when,
)

from tallyhouse.models.ledger import (
    ACCOUNT,
    DATE,
    MONEY_TYPE,
    account_window,
    split_by_month,
)
from tallyhouse.operators.bands import join_bands


def join_rates(spans: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Range-join each span to every rate band that contains its balance."""
    return join_bands(spans, rates, "running_total", "min_balance", "max_balance", how)


def sum_accrued_interest(days_col: str = "difference_days") -> Column:
    """Return an aggregate expression that sums balance * days * rate; null if no row has a rate."""
    return F.sum(col("running_total") * col(days_col) * col("interest_rate"))


def interest_by_account(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the total interest of each account whose balance matched a band at least once."""
    return (
        join_rates(spans, rates)
        .groupBy(ACCOUNT)
        .agg(sum_accrued_interest().cast("double").alias("interest_earned"))
    )


def union_upstream(interest: DataFrame, upstream: DataFrame) -> DataFrame:
    """Append the amounts booked by an upstream system as separate rows, so an account may appear more than once."""
    return interest.unionByName(
        upstream.select(ACCOUNT, col("amount").cast("double").alias("interest_earned"))
    )


def account_summary(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each account's transaction count, final balance and interest (null if no band matches)."""
    # Use running totals as of the last date to avoid double counting when overlapping bands duplicate a span.
    spans = spans.withColumn(
        "transactions_so_far", F.sum("transaction_count").over(account_window())
    )
    return (
        join_rates(spans, rates, "left")
        .groupBy(ACCOUNT)
        .agg(
            F.max("transactions_so_far").alias("transaction_count"),
            max_by("running_total", DATE).alias("final_balance"),
            sum_accrued_interest().cast("double").alias("interest_earned"),
        )
    )


def interest_by_band(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the account count, interval count, total days and interest per band, with zeros for unused bands."""
    account_band_totals = (
        join_rates(spans, rates)
        .groupBy(ACCOUNT, "rate_id")
        .agg(
            count("*").alias("intervals"),
            F.sum("difference_days").alias("days"),
            sum_accrued_interest().alias("interest"),
        )
    )
    return (
        account_band_totals.unionByName(
            rates.select("rate_id"), allowMissingColumns=True
        )
        .groupBy("rate_id")
        .agg(
            count("intervals").alias("accounts"),
            F.sum("intervals").alias("intervals"),
            F.sum("days").alias("account_days"),
            F.sum("interest").cast("double").alias("interest_earned"),
        )
        .fillna(0)
    )


def find_unrated_spans(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the spans that match no band, with the reason: below all bands, above all bands, or in a gap."""
    limits = rates.agg(
        struct(F.min("min_balance").alias("low"), F.max("max_balance").alias("high"))
    ).scalar()
    balance = col("running_total")
    low = col("limits.low")
    high = col("limits.high")
    reason = (
        when(low.isNull() | (balance < low), "below")
        .when(balance > high, "above")
        .otherwise("gap")
    )
    unmatched = join_rates(spans, rates, "left_anti").withColumn("limits", limits)
    return unmatched.select(
        ACCOUNT, DATE, "running_total", "difference_days", reason.alias("reason")
    )


def build_monthly_statements(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the opening and closing balance, net movement and accrued interest per account and month."""
    monthly_totals = (
        split_by_month(join_rates(spans, rates, "left"))
        .groupBy(ACCOUNT, col("period").alias("statement_month"))
        .agg(
            max_by("running_total", DATE).alias("closing_balance"),
            sum_accrued_interest("days").alias("interest"),
        )
    )
    opening_balance = coalesce(
        lag("closing_balance").over(account_window("statement_month")), lit(0)
    )
    return monthly_totals.withColumn("opening_balance", opening_balance).select(
        ACCOUNT,
        "statement_month",
        "opening_balance",
        (col("closing_balance") - col("opening_balance"))
        .cast(MONEY_TYPE)
        .alias("net_amount"),
        "closing_balance",
        coalesce("interest", lit(0)).cast("double").alias("interest_accrued"),
    )


def reconcile_with_upstream(interest: DataFrame, upstream: DataFrame) -> DataFrame:
    """Return each account's computed interest, its upstream totals, and which of the two sources it appears in."""
    combined = interest.withColumn("is_upstream", lit(False)).unionByName(
        upstream.select(ACCOUNT, "amount", lit(True).alias("is_upstream")),
        allowMissingColumns=True,
    )
    origin = (
        when(every("is_upstream"), "upstream")
        .when(some("is_upstream"), "both")
        .otherwise("computed")
    )
    return combined.groupBy(ACCOUNT).agg(
        F.max("interest_earned").alias("computed_interest"),
        count_if("is_upstream").alias("upstream_rows"),
        F.sum("amount").cast(MONEY_TYPE).alias("upstream_amount"),
        origin.alias("origin"),
    )
