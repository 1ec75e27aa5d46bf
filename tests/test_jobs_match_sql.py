"""Test that each job with reference SQL matches it exactly on typical, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse import plans, streaming
from tallyhouse.jobs import discover_dry_runs
from tallyhouse.operators import skew
from tests.support import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for package in (plans, streaming)
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module_info.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module_info.name)).items()
}


def get_reference_sql(job):
    return SQL_STATEMENTS.get(f"{job.__name__.upper()}_SQL")


@pytest.mark.parametrize(
    "job", [job for job in discover_dry_runs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, small_tables, odd_tables, empty_tables, job):
    def check_job(source_dir):
        assert_matches_sql(job(spark, source_dir), source_dir, get_reference_sql(job))

    with ThreadPoolExecutor() as pool:
        typical_future, edge_case_future, empty_future = (
            pool.submit(check_job, source_dir)
            for source_dir in (small_tables, odd_tables, empty_tables)
        )
    typical_future.result()
    edge_case_future.result()
    empty_future.result()


@pytest.mark.parametrize(
    "name",
    [
        "customer_address_affected_load",
        "customer_address_drift",
        "customer_address_load",
        "ledger_seed_file_gate",
        "ledger_validated_publish",
        "masked_interest_share",
        "order_item_summary",
        "order_items",
        "stream_customer_addresses",
    ],
)
def test_job_matches_reference_sql_with_hot_key_handling(
    spark, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_PROBE_HITS", 2)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda spark: 30)
    job = discover_dry_runs()[name]
    assert_matches_sql(job(spark, odd_tables), odd_tables, get_reference_sql(job))


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert {
        name for name, job in discover_dry_runs().items() if not get_reference_sql(job)
    } == {
        "approx_active_accounts",
        "approx_balance_quantiles",
        "approx_key_cardinality",
        "customers_numbered",
        "interest_daily_compounding",
        "interest_monthly_posting",
        "order_items_sorted_export",
        "transaction_type_model",
    }


def test_jobs_do_not_depend_on_reference_sql():
    module_paths = [
        path
        for path in Path(tallyhouse.__file__).parent.rglob("*.py")
        if not path.stem.endswith("_sql")
    ]
    assert [
        path.name
        for path in module_paths
        if "_sql import" in path.read_text() or "_SQL" in path.read_text()
    ] == []
