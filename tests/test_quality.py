"""Test that data quality checks detect invalid data and report failures to the caller."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, localtimestamp

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators import checks
from tallyhouse.operators.freshness import FreshnessRule, check_freshness
from tallyhouse.plans import orders, quality
from tallyhouse.sources.tables import read_source
from tests.support import to_multiset, create_df

NOW = datetime(2024, 3, 10, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


def test_each_check_type_reports_its_failure_count(spark):
    df = create_df(
        spark,
        [(value,) for value in ["a", "a", "a", "A", "A", "b", None, None]],
        "code string",
    )
    parent_df = create_df(spark, [("b",), ("b",), ("c",), (None,)], "key string")
    check_results = [
        checks.check_column(
            df,
            "code",
            unique=checks.unique(),
            filled=checks.not_null(),
            accepted=checks.accepted_values(["a", "b"]),
            related=checks.relationship(parent_df, "key", checks.WARN),
        ),
        checks.check_column(df, "code", filled_alone=checks.not_null()),
        checks.check_column(df, "code", itself=checks.relationship(df, "code")),
    ]
    expected = {
        "unique": (2, "error"),
        "filled": (2, "error"),
        "accepted": (1, "error"),
        "related": (5, "warn"),
    }
    expected |= {"filled_alone": (2, "error"), "itself": (0, "pass")}
    assert to_multiset(checks.report(check_results)) == to_multiset(
        (name, 8, *result) for name, result in expected.items()
    )


@pytest.mark.parametrize("hot", [[], [1], [2, 4, 9], [1, 2, 3, 4]])
def test_duplicate_key_counts_are_exact_regardless_of_hot_keys(spark, monkeypatch, hot):
    values_by_key = {
        1: [None, None, None],
        2: ["a", "a", "A", "a ", "", None],
        3: ["a", "b"],
        4: ["a"],
        None: ["a", "a"],
    }
    df = create_df(
        spark,
        [(key, value) for key in values_by_key for value in values_by_key[key]],
        "key bigint, origin string",
    )
    monkeypatch.setattr(checks, "hot_keys", lambda *_: hot)
    monkeypatch.setattr("tallyhouse.operators.skew.PARTITION_BYTES", 64)
    assert to_multiset(checks.find_duplicate_keys(df, "key")) == to_multiset(
        [(1, 3, 1), (2, 6, 5), (3, 2, 2)]
    )


def test_warning_is_logged_without_raising(spark, small_tables, warehouse, caplog):
    facts_df = orders.order_facts(spark, small_tables, warehouse)
    warehouse.table("order_facts").append(
        facts_df.limit(1).withColumn("order_key", lit(-1))
    )
    report_df = orders.order_mart_checks(spark, small_tables, warehouse, strict=True)
    assert to_multiset(
        report_df.filter("status <> 'pass'").select("check_name", "status")
    ) == to_multiset([("facts_order_exists", "warn")])
    assert "facts_order_exists" in caplog.text


def test_errors_raise_only_after_all_checks_run(spark, small_tables):
    raw_df = read_source(spark, small_tables, "orders")
    invalid_df = raw_df.filter("o_orderkey > 9").union(
        raw_df.filter("o_orderkey > 99").withColumn("o_orderstatus", lit("X"))
    )
    invalid_df = invalid_df.union(raw_df.limit(1).withColumn("o_orderkey", lit(None)))
    source = {
        "orders": invalid_df,
        "lineitem": read_source(spark, small_tables, "lineitem"),
    }
    with pytest.raises(checks.ChecksFailed) as exc_info:
        orders.order_mart_checks(spark, source, strict=True)
    assert exc_info.value.report.count() == 7
    assert set(exc_info.value.failed) == {
        "orders_key_unique",
        "orders_key_not_null",
        "lineitem_order_exists",
        "facts_key_unique",
        "facts_status_accepted",
    }


def test_mart_build_logs_failed_check(spark, odd_tables, caplog):
    orders.order_facts(spark, odd_tables)
    assert "facts_status_accepted" in caplog.text


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (-ONE_MICROSECOND, -1, "pass"),
        (timedelta(hours=12), 43_200, "pass"),
        (timedelta(hours=12) + ONE_MICROSECOND, 43_200, "warn"),
        (timedelta(hours=24), 86_400, "warn"),
        (timedelta(hours=24) + ONE_MICROSECOND, 86_400, "error"),
        (None, None, "error"),
    ],
)
def test_freshness_thresholds_are_exact(spark, age, seconds, status):
    loaded_at = age and NOW - age
    result_df = check_freshness(
        create_df(spark, [(loaded_at,), (None,)], "load_dt timestamp_ntz"),
        FreshnessRule(),
        NOW,
    )
    assert to_multiset(result_df) == to_multiset([(loaded_at, seconds, status)])


def test_freshness_check_defaults_to_current_time(spark):
    df = spark.range(1).select(
        (localtimestamp() - lit(timedelta(hours=18))).alias("load_dt")
    )
    assert check_freshness(df, FreshnessRule()).first().status == "warn"


def test_validated_ledger_has_unique_ids_and_is_overwritten_on_rerun(
    spark, odd_tables, warehouse
):
    first_result = to_multiset(
        quality.ledger_validated_publish(spark, odd_tables, warehouse)
    )
    assert (
        to_multiset(quality.ledger_validated_publish(spark, odd_tables, warehouse))
        == first_result
    )
    assert set(
        to_multiset(
            warehouse.table("ledger_validated").read().select("transaction_id")
        ).values()
    ) == {1}
    reasons = {
        row.outcome for row in warehouse.table("ledger_quarantine").read().collect()
    }
    assert reasons == {
        "missing_value",
        "bad_type",
        "unknown_customer",
        "conflicting_id",
    }


@pytest.mark.parametrize("max_broadcast", [1, 2, 100])
def test_null_key_and_duplicate_id_validation_is_independent_of_join_strategy(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr("tallyhouse.operators.skew.MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr("tallyhouse.operators.skew.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("tallyhouse.operators.skew.MIN_PROBE_HITS", 2)
    cases = [
        (1, 1, "credit", 3, "accepted"),
        (2, 1, "credit", 2, "conflicting_id"),
        (2, 1, "Credit", 1, "bad_type"),
        (3, 1, "debit", 1, "conflicting_id"),
        (3, None, "debit", 1, "missing_value"),
        (4, 8, "debit", 1, "unknown_customer"),
        (5, 9, "debit", 2, "unknown_customer"),
        (None, 1, "debit", 2, "missing_value"),
        (None, None, None, 1, "missing_value"),
    ]
    expected = [
        (key, account, date(2024, 3, 1), Decimal(5), *rest)
        for key, account, *rest in cases
    ]
    source = {
        "transaction_data": create_df(
            spark,
            [row[:5] for row in expected for _ in range(row[5])],
            "transaction_data",
        ),
        "raw_customer": create_df(
            spark, [(key, *[None] * 5) for key in (1, 1, None)], "raw_customer"
        ),
    }
    assert to_multiset(quality.ledger_validated_publish(spark, source)) == to_multiset(
        expected
    )


def test_surrogate_key_distinguishes_null_positions(spark):
    rows = (
        create_df(spark, [(1, 1), (1, None), (None, 1)], "a bigint, b int")
        .select(surrogate_key(["a", "b"]))
        .collect()
    )
    assert rows[0][0] == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert len(set(rows)) == 3
