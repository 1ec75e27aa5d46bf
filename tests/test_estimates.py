"""Tests that estimates stay within their error bounds and that the classifier generalizes to held-out rows."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.operators.sketches import heavy_hitters
from tallyhouse.plans import estimates
from tallyhouse.plans.ledger_sql import (
    COUNTED_SQL,
    DATE_SPINE_SQL,
    RUNNING_BALANCES_SQL,
)
from tallyhouse.sources.tables import read_source
from tests.odd_tables import MAX_AMOUNT
from tests.support import to_multiset, create_df, query

SCORED_SQL = f"""{COUNTED_SQL} AND (transaction_date >= '2024-03-01'
                                    OR ifnull(transaction_type, '') NOT IN ('credit', 'debit'))"""


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_key_cardinality(spark, tables):
    rows = estimates.approx_key_cardinality(spark, tables).collect()
    assert len(rows) == 7
    for column, table, row_count, null_count, estimate in rows:
        [(total_count, non_null_count, distinct_count)] = query(
            tables,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
        )
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert_within_tolerance(estimate, distinct_count)


def test_active_accounts(spark, tables):
    accounts_by_day = defaultdict(set)
    for day, account in query(
        tables, "SELECT transaction_date, customer_id FROM transaction_data"
    ):
        accounts_by_day[day] |= {account} - {None}
    rows = estimates.approx_active_accounts(spark, tables).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in query(tables, DATE_SPINE_SQL)
    )
    for day, daily_estimate, rolling_estimate in rows:
        assert_within_tolerance(daily_estimate, len(accounts_by_day[day]))
        assert_within_tolerance(
            rolling_estimate,
            len(
                set().union(
                    *(accounts_by_day[day - timedelta(lag)] for lag in range(30))
                )
            ),
        )


def test_balance_quantile_rank_error_is_within_half_a_percentile(spark, tables):
    balances_by_month = defaultdict(list)
    for _, day, balance in query(
        tables, f"{RUNNING_BALANCES_SQL} ORDER BY running_total"
    ):
        balances_by_month[day.replace(day=1)].append(balance)
    result_df = estimates.approx_balance_quantiles(spark, tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "date",
        "int",
        "bigint",
        "decimal(28,2)",
    ]
    rows = result_df.collect()
    assert len(rows) == 6 * len(balances_by_month)
    for month, percentile, count, estimate in rows:
        balances = balances_by_month[month]
        assert count == len(balances) and balances[0] <= estimate <= balances[-1]
        assert 100 * bisect_left(balances, estimate) / count <= percentile + 0.5
        assert 100 * bisect_right(balances, estimate) / count >= percentile - 0.5


def test_heavy_hitters_finds_key_spread_across_all_partitions(spark):
    key = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 125 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(0, 100_000, numPartitions=16).select(key.alias("key"))
    assert to_multiset(heavy_hitters(df, "key", 0.01)) == to_multiset(
        [(-1, 1000, 100_000)]
    )


def test_trend_is_numerically_stable_for_large_near_constant_balance(spark):
    amounts = [MAX_AMOUNT, Decimal("0.01"), Decimal("0.01")]
    rows = [
        (1, 1, date(2024, 3, 1 + day), amount, None)
        for day, amount in enumerate(amounts)
    ]
    source = {"transaction_data": create_df(spark, rows, "transaction_data")}
    (trend,) = estimates.balance_trend_forecast(spark, source).collect()
    assert trend.slope_per_day == pytest.approx(0.01, rel=1e-12)


@pytest.mark.parametrize("folder", ["small_tables", "sample_tables"])
def test_type_model_is_accurate_on_held_out_rows(spark, request, folder):
    scored_df = estimates.transaction_type_model(spark, request.getfixturevalue(folder))
    held_out = pd.DataFrame(
        scored_df.where("transaction_type IN ('credit', 'debit')").collect(),
        columns=scored_df.columns,
    )
    is_credit = held_out.transaction_type == "credit"
    n_credits = is_credit.sum()
    n_debits = (~is_credit).sum()
    roc_auc = (
        held_out.credit_probability.rank()[is_credit].sum()
        - n_credits * (n_credits + 1) / 2
    ) / (n_credits * n_debits)
    accuracy = (held_out.predicted_type == held_out.transaction_type).mean()
    assert roc_auc >= 0.8
    assert accuracy >= max(n_credits, n_debits) / len(held_out) + 0.1


def test_type_model_scores_all_non_training_rows(spark, tables):
    rows = estimates.transaction_type_model(spark, tables).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        query(tables, SCORED_SQL)
    )
    for *_, predicted, probability in rows:
        assert 0 <= probability <= 1 and (predicted == "credit") == (probability >= 0.5)


def test_type_model_has_no_label_leakage_from_scored_rows(spark, small_tables):
    ledger_df = read_source(spark, small_tables, "transaction_data")
    training_label = when(
        col("transaction_date") < date(2024, 3, 1), col("transaction_type")
    )
    expected_df, actual_df = (
        estimates.transaction_type_model(spark, {"transaction_data": df}).drop(
            "transaction_type"
        )
        for df in (
            ledger_df,
            ledger_df.withColumn("transaction_type", training_label).repartition(5),
        )
    )
    assert to_multiset(expected_df) == to_multiset(actual_df)


@pytest.mark.parametrize(
    ("types", "predicted"), [([], "credit"), (["debit"] * 50, "debit")]
)
def test_type_model_handles_empty_or_single_class_training_set(spark, types, predicted):
    rows = [(1, 1, date(2024, 1, 5), Decimal(3), label) for label in [*types, None]]
    scored_df = estimates.transaction_type_model(
        spark, {"transaction_data": create_df(spark, rows, "transaction_data")}
    )
    assert [row.predicted_type for row in scored_df.collect()] == [predicted]
