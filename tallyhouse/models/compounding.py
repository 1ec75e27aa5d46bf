"""Compound interest: posted interest earns further interest and can move the balance to another rate band.

Each period depends on the rounded result of the previous one, so a window function cannot compute it.
Instead, we fold over each account's movements (at most one per calendar day) and look up the rate by
binary search in a step function built by summing the bands.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_sub,
    datediff,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trunc,
    when,
)

from tallyhouse.functions.dates import day, calendar_months_between
from tallyhouse.models.ledger import ACCOUNT, DATE, MONEY_TYPE
from tallyhouse.operators.bands import step_function

# The rate steps are serialized with every task, so their number is limited. Each band adds at most two.
MAX_RATE_STEPS = 200_000
CENT = Decimal("0.01")
SUMMED_RATE_TYPE = "decimal(12,4)"
UNROUNDED_TYPE = "decimal(38,6)"

RateFunction = Callable[[Column], Column]


def post_monthly(
    daily_totals: DataFrame, rates: DataFrame, period_end: date
) -> DataFrame:
    """Return the interest per account and month, rounded once, and the balance after posting it.

    ``daily_totals`` holds the ``account_days`` rows before ``period_end``.
    """
    return _post_by_fold(daily_totals, _build_rate_function(rates), period_end)


def compound_daily(
    daily_totals: DataFrame, rates: DataFrame, period_end: date
) -> DataFrame:
    """Return each account's accrual days, total interest (rounded and posted daily) and closing balance.

    ``daily_totals`` holds the ``account_days`` rows before ``period_end``.
    """
    return _compound_by_fold(daily_totals, _build_rate_function(rates), period_end)


def _build_rate_function(rates: DataFrame) -> RateFunction:
    """Build a step function that maps a balance to the summed rate of its bands.

    Each band's rate is added at its lower bound and subtracted one cent above its upper bound.
    """
    rate = col("interest_rate")
    band_start = _named_struct(edge=col("min_balance").cast(MONEY_TYPE), change=rate)
    band_end = _named_struct(
        edge=(col("max_balance") + CENT).cast(MONEY_TYPE), change=-rate
    )
    changes = rates.filter("min_balance <= max_balance").select(
        inline(array(band_start, band_end))
    )
    steps = (
        changes.groupBy("edge")
        .agg(F.sum("change").alias("change"))
        .orderBy("edge")
        .take(MAX_RATE_STEPS + 1)
    )
    if len(steps) > MAX_RATE_STEPS:
        raise ValueError(
            f"The rate bands have more than {MAX_RATE_STEPS} distinct limits"
        )
    edges = [step.edge for step in steps]
    summed_rates = list(accumulate((step.change for step in steps), initial=0))
    return step_function(edges, MONEY_TYPE, summed_rates, SUMMED_RATE_TYPE)


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _collect_account_movements(daily_totals: DataFrame) -> DataFrame:
    """Collect each account's dated ``movements`` into one row.

    Map-side aggregation does not shrink lists, so they are built after the shuffle.
    """
    movement = _named_struct(date=col(DATE), amount=col("day_amount"))
    return (
        daily_totals.repartition(ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(
            F.min(DATE).alias("opened"),
            F.sum("day_amount").alias("deposited"),
            collect_list(movement).alias("movements"),
        )
    )


def _closing_event(closing_date: Column) -> Column:
    """Build a period-closing event. Its null amount sorts it before the movement on the same date."""
    return _named_struct(date=closing_date, amount=lit(None).cast(MONEY_TYPE))


def _compound_by_fold(
    daily_totals: DataFrame, rate_fn: RateFunction, period_end: date
) -> DataFrame:
    zero = lit(0).cast(MONEY_TYPE)

    def add_daily_interest(balance: Column, _: Column) -> Column:
        return (balance + F.round(balance * rate_fn(balance), 2)).cast(MONEY_TYPE)

    def apply_event(state: Column, event: Column) -> Column:
        elapsed_days = array_repeat(lit(0), datediff(event["date"], state["since"]))
        balance = aggregate(
            elapsed_days, state["balance"], add_daily_interest
        ) + coalesce(event["amount"], zero)
        return _named_struct(since=event["date"], balance=balance.cast(MONEY_TYPE))

    events = sort_array(array_append("movements", _closing_event(day(period_end))))
    final_state = aggregate(
        events, _named_struct(since=col("opened"), balance=zero), apply_event
    )
    accounts = _collect_account_movements(daily_totals).withColumn(
        "closing_balance", final_state["balance"]
    )
    return accounts.select(
        ACCOUNT,
        datediff(day(period_end), "opened").cast("bigint").alias("accrual_days"),
        (col("closing_balance") - col("deposited"))
        .cast(MONEY_TYPE)
        .alias("interest_total"),
        "closing_balance",
    )


def _post_by_fold(
    daily_totals: DataFrame, rate_fn: RateFunction, period_end: date
) -> DataFrame:
    zero_accrued = lit(0).cast(UNROUNDED_TYPE)

    # Spark copies the fold's state at every step: arrays element by element, but strings in a single copy.
    # Postings are therefore accumulated in a string, one "interest balance" per line, which is lossless.
    def apply_event(state: Column, event: Column) -> Column:
        balance = state["balance"]
        postings = state["postings"]
        elapsed_days = datediff(event["date"], state["since"])
        accrued = (state["accrued"] + balance * rate_fn(balance) * elapsed_days).cast(
            UNROUNDED_TYPE
        )
        new_balance = (balance + event["amount"]).cast(MONEY_TYPE)
        movement_state = _named_struct(
            since=event["date"], balance=new_balance, accrued=accrued, postings=postings
        )
        interest = F.round(accrued, 2).cast(MONEY_TYPE)
        closing_balance = (balance + interest).cast(MONEY_TYPE)
        new_postings = concat_ws(
            "\n", postings, concat_ws(" ", interest, closing_balance)
        )
        closing_state = _named_struct(
            since=event["date"],
            balance=closing_balance,
            accrued=zero_accrued,
            postings=new_postings,
        )
        return when(event["amount"].isNull(), closing_state).otherwise(movement_state)

    def month_start(month_offset: Column) -> Column:
        return add_months(trunc("opened", "month"), month_offset)

    months = sequence(
        lit(0), calendar_months_between(col("opened"), date_sub(day(period_end), 1))
    )
    closing_events = transform(
        months,
        lambda month: _closing_event(least(month_start(month + 1), day(period_end))),
    )
    initial_state = _named_struct(
        since=col("opened"),
        balance=lit(0).cast(MONEY_TYPE),
        accrued=zero_accrued,
        postings=lit(None).cast("string"),
    )
    final_state = aggregate(
        sort_array(concat("movements", closing_events)), initial_state, apply_event
    )
    postings = posexplode(split(final_state["postings"], "\n")).alias(
        "month", "posting"
    )
    amounts = split("posting", " ").cast(f"array<{MONEY_TYPE}>")
    return (
        _collect_account_movements(daily_totals)
        .select(ACCOUNT, "opened", postings)
        .select(
            ACCOUNT,
            month_start(col("month")).alias("posting_month"),
            amounts[0].alias("interest_posted"),
            amounts[1].alias("closing_balance"),
        )
    )
