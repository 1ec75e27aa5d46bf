"""Test interest jobs against hand-calculated values and a day-by-day Python reference implementation."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.operators.bands import MAX_BROADCAST_BANDS, join_bands
from tallyhouse.plans import interest
from tallyhouse.plans.interest_sql import COMPUTED_INTEREST_SQL
from tallyhouse.plans.ledger import balance_intervals, date_spine
from tests.odd_tables import RATES
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    count_spark_jobs,
    query,
)

RATE_BANDS = [
    (1, 0, 499, Decimal("0.01")),
    (2, 500, 999, Decimal("0.02")),
    (3, 1000, 5000, Decimal("0.05")),
]


def source(spark, transactions, rates=RATE_BANDS, upstream=()):
    ledger = [
        (1, account, day, Decimal(amount), "debit")
        for account, day, amount in transactions
    ]
    tables = {
        "transaction_data": ledger,
        "interest_rates": rates,
        "upstream_amounts": upstream,
    }
    return {name: create_df(spark, rows, name) for name, rows in tables.items()}


def march(day):
    return date(2024, 3, day)


def simulate_interest_postings(transactions, rates, end, is_posting_day):
    """Return each account's postings as (day, interest, balance) tuples.

    Interest is posted when ``is_posting_day(day)`` is true and on the last day before ``end``.
    """
    daily_totals = defaultdict(lambda: defaultdict(Decimal))
    for _, account, day, amount, _ in transactions:
        if day is not None and amount is not None and day < end:
            daily_totals[account][day] += amount
    postings = defaultdict(list)
    for account, totals_by_day in daily_totals.items():
        day, balance, accrued = min(totals_by_day), Decimal(0), Decimal(0)
        while day < end:
            balance += totals_by_day[day]
            accrued += balance * sum(
                rate for _, low, high, rate in rates if low <= balance <= high
            )
            if is_posting_day(day) or day + timedelta(1) == end:
                posted = accrued.quantize(Decimal("0.01"), ROUND_HALF_UP)
                balance, accrued = balance + posted, Decimal(0)
                postings[account].append((day, posted, balance))
            day += timedelta(1)
    return postings


def expected_monthly(transactions, rates, end):
    postings = simulate_interest_postings(
        transactions, rates, end, lambda day: (day + timedelta(1)).day == 1
    )
    return [
        (account, day.replace(day=1), *rest)
        for account, rows in postings.items()
        for day, *rest in rows
    ]


def expected_daily(transactions, rates, end):
    postings = simulate_interest_postings(transactions, rates, end, lambda day: True)
    return [
        (account, len(rows), sum(row[1] for row in rows), rows[-1][2])
        for account, rows in postings.items()
    ]


COMPOUNDING_CASES = [
    (interest.interest_monthly_posting, expected_monthly),
    (interest.interest_daily_compounding, expected_daily),
]


def test_account_interest_matches_hand_calculated_values(spark):
    transactions = [
        *[
            (1, march(1), "400"),
            (1, march(4), "150"),
            (1, march(4), "50"),
            (1, march(9), "1000"),
        ],
        *[(2, march(2), "499.50"), (2, march(6), "0.50")],
        (3, march(3), "-20"),
        (None, march(10), "999"),
    ]
    tables = source(spark, transactions, upstream=[(1, Decimal("7.25")), (None, None)])
    assert to_multiset(
        interest.account_interest(spark, tables, period_end=march(11))
    ) == to_multiset(
        [(1, 12.0 + 60.0 + 160.0), (2, 50.0), (None, 19.98), (1, 7.25), (None, None)]
    )


def test_transaction_after_period_end_has_negative_day_count(spark):
    intervals_df = balance_intervals(
        spark, source(spark, [(1, march(31), "1"), (1, date(2024, 4, 3), "1")])
    )
    assert sorted(row.difference_days for row in intervals_df.collect()) == [-2, 3]


def test_date_spine_covers_multi_century_range(spark):
    first, last = date(1500, 1, 1), date(2024, 12, 31)
    assert (
        date_spine(spark, source(spark, [(1, first, "1"), (1, last, "1")])).count()
        == (last - first).days + 1
    )


@pytest.mark.parametrize(("job", "expected"), COMPOUNDING_CASES)
def test_compounding_matches_reference_implementation(spark, any_tables, job, expected):
    transactions = query(any_tables, "FROM transaction_data")
    rates = query(any_tables, "FROM interest_rates")
    assert to_multiset(job(spark, any_tables)) == to_multiset(
        expected(transactions, rates, date(2024, 4, 1))
    )


@pytest.mark.parametrize("extra_bands", [0, 100, 1_000])
@pytest.mark.parametrize(("job", "expected"), COMPOUNDING_CASES)
def test_compounding_with_mid_month_period_end_across_band_counts(
    spark, job, expected, extra_bands
):
    rates = RATES + [
        (100 + i, i * 10, i * 10 + 14, Decimal("0.0007")) for i in range(extra_bands)
    ]
    transactions = [
        *[
            (1, date(2024, 2, 28), "495"),
            (1, march(1), "200"),
            (None, date(2024, 2, 29), "0.50"),
        ],
        *[
            (2, date(2024, 2, 29), "-100.40"),
            (3, march(2), "499.50"),
            (4, march(3), "1"),
        ],
    ]
    tables = source(spark, transactions, rates)
    result_df = job(spark, tables, period_end=march(3))
    assert to_multiset(result_df) == to_multiset(
        expected(tables["transaction_data"].collect(), rates, march(3))
    )
    assert [dtype for _, dtype in result_df.dtypes[2:]] == ["decimal(28,2)"] * 2


@pytest.mark.parametrize(("job", "expected"), COMPOUNDING_CASES)
def test_spark_job_count_is_independent_of_band_count(spark, job, expected):
    def count_jobs(band_count):
        rates = [(i, i * 10, i * 10 + 14, Decimal("0.0007")) for i in range(band_count)]
        tables = source(spark, [(1, date(2024, 1, 1), "25")], rates)
        return count_spark_jobs(spark, lambda: job(spark, tables).collect())

    assert count_jobs(6) == count_jobs(101) == count_jobs(1_000)


@pytest.mark.parametrize(("job", "expected"), COMPOUNDING_CASES)
def test_compounding_with_no_rate_bands(spark, job, expected):
    tables = source(spark, [(1, march(30), "5")], rates=[])
    assert to_multiset(job(spark, tables)) == to_multiset(
        expected(tables["transaction_data"].collect(), [], date(2024, 4, 1))
    )


@pytest.mark.parametrize(("job", "expected"), COMPOUNDING_CASES)
def test_compounding_from_sentinel_date(spark, job, expected):
    tables = source(spark, [(1, date(1900, 1, 1), "950"), (1, march(5), "-3")], RATES)
    assert to_multiset(job(spark, tables)) == to_multiset(
        expected(tables["transaction_data"].collect(), RATES, date(2024, 4, 1))
    )


@pytest.mark.parametrize("band_count", [5, MAX_BROADCAST_BANDS + 1])
def test_band_join_returns_all_matches(spark, band_count):
    rng = random.Random(3)
    lower_bounds = [rng.randint(-2000, 2000) for _ in range(band_count - 1)]
    bands = [(low, low + rng.randint(-5, 300)) for low in lower_bounds] + [
        (-(2**63), 2**63 - 1)
    ]
    boundaries = [boundary for band in bands[-40:] for boundary in band] + [0]
    values = [
        boundary + Decimal(offset)
        for boundary in boundaries
        for offset in ("-0.01", "0", "0.01")
    ]
    values_df = create_df(
        spark, [(value,) for value in [*values, None]], "value decimal(28,2)"
    )
    joined_df = join_bands(
        values_df,
        create_df(spark, bands, "low bigint, high bigint"),
        "value",
        "low",
        "high",
    )
    assert to_multiset(joined_df) == to_multiset(
        (value, *band)
        for value in values
        for band in bands
        if band[0] <= value <= band[1]
    )


def test_restatement_matches_full_recomputation(spark, odd_tables, warehouse):
    report_df = interest.interest_restatement(spark, odd_tables, warehouse)
    assert (
        report_df.filter(
            "interest_before IS NOT NULL AND interest_after IS NULL"
        ).count()
        > 0
    )
    assert_matches_sql(
        warehouse.table("computed_interest").read(), odd_tables, COMPUTED_INTEREST_SQL
    )


def test_even_and_odd_shares_read_from_stored_interest_table(
    spark, warehouse, tmp_path
):
    stored_rows = [(account, 1.0) for account in (-3, -2, 0, 1, 1, None)]
    warehouse.table("account_interest").replace(
        create_df(spark, stored_rows, "customer_id bigint, interest_earned double")
    )
    assert to_multiset(interest.interest_even(spark, {}, warehouse)) == to_multiset(
        [(-2, 1.0), (0, 1.0)]
    )
    interest.interest_odd(spark, {}, warehouse, downstream=str(tmp_path / "partner"))
    assert to_multiset(spark.table("partner.interest_odd")) == to_multiset(
        [(-3, 1.0), (1, 1.0), (1, 1.0)]
    )
