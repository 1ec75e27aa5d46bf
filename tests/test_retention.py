"""Test storage purges and customer erasure: deleted data, retained data and failure recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.folders import ManagedFolder
from tallyhouse.operators.checks import ChecksFailed
from tallyhouse.plans import publishing, staging
from tallyhouse.plans.retention import customer_erasure, warehouse_storage_purge
from tallyhouse.sinks import loads
from tests.support import to_multiset, inject_failure_once, create_df


@pytest.fixture
def table(spark, warehouse):
    def create_customers_df(*rows):
        return create_df(spark, rows, "customerid bigint, note string")

    table = warehouse.table("people").replace(
        create_customers_df((1, "a"), (2, "b"), (None, "c")), run_id="first"
    )
    return table.merge(
        create_customers_df((2, "d"), (None, "c")), ["customerid"], run_id="second"
    )


def read_ids_on_disk(folder):
    files = Path(folder.location.removeprefix("file:")).rglob("part-*.parquet")
    return [
        key for path in files for key in pq.read_table(path)["customerid"].to_pylist()
    ]


def test_purge_preserves_rows_run_history_and_unmanaged_files(spark, warehouse, table):
    rows_before = to_multiset(table.read())
    table.loads.create_text("notes/keep.txt", "someone else's")
    for _ in range(2):
        assert to_multiset(
            warehouse_storage_purge(spark, warehouse, tables=["people"])
        ) == to_multiset([("people", 4, 4, 4)])
    assert len(read_ids_on_disk(table.loads)) == 4 and table.loads.has("notes/keep.txt")
    reopened_table = warehouse.table("people")
    assert (
        to_multiset(reopened_table.append(table.read(), run_id="first").read())
        == to_multiset(spark.table(table.entry.name))
        == rows_before
    )
    reopened_table.drop()
    assert not reopened_table.has_run("first")


def test_interrupted_erasure_preserves_other_rows_and_completes_on_rerun(
    spark, warehouse, table, monkeypatch
):
    inject_failure_once(
        monkeypatch,
        ManagedFolder,
        "remove",
        when=lambda folder: folder.name.endswith("first"),
    )
    with pytest.raises(RuntimeError, match="made-up crash"):
        customer_erasure(spark, warehouse, customer_ids=[1, 99], tables=["people"])
    assert to_multiset(table.read()) == to_multiset(
        [(2, "d"), (None, "c"), (None, "c")]
    ) and 1 in read_ids_on_disk(table.loads)
    report_df = customer_erasure(
        spark, warehouse, customer_ids=[1, 99], tables=["people"]
    )
    assert to_multiset(report_df) == to_multiset(
        [("people", 0, 3, 0)]
    ) and 1 not in read_ids_on_disk(table.loads)


def test_folders_from_previous_run_are_logged_but_not_deleted(
    spark, warehouse, table, monkeypatch, caplog
):
    monkeypatch.setattr(loads, "_OWN_LOADS", set())
    with pytest.raises(ChecksFailed, match="people") as exc_info:
        customer_erasure(spark, warehouse, customer_ids=[2], tables=["people"])
    assert to_multiset(exc_info.value.report) == to_multiset([("people", 1, 3, 2)])
    for folder in table.expire():
        assert folder in caplog.text
        shutil.rmtree(folder.removeprefix("file:"))
    assert to_multiset(
        customer_erasure(spark, warehouse, customer_ids=[2], tables=["people"])
    ) == to_multiset([("people", 0, 3, 0)])
    assert table.run_ids() == {"first", "second"}


def test_erasure_preserves_row_numbers_and_metadata_and_purges_intermediate_table(
    spark, small_tables, warehouse
):
    expected = to_multiset(
        publishing.customers_numbered(spark, small_tables, warehouse).filter(
            "customerid IS DISTINCT FROM 5"
        )
    )
    table = warehouse.table("customers_numbered")
    definition = table.definition()
    assert 5 in read_ids_on_disk(warehouse.table(publishing.NUMBERED_DETAILS).loads)
    customer_erasure(spark, warehouse, customer_ids=[5], tables=[table.name])
    assert (to_multiset(table.read()), table.definition()) == (expected, definition)
    assert 5 not in read_ids_on_disk(warehouse.folder)


def test_erasure_fails_on_unknown_table_before_modifying_data(spark, warehouse, table):
    with pytest.raises(FileNotFoundError, match="peple"):
        customer_erasure(spark, warehouse, customer_ids=[1], tables=["people", "peple"])
    assert table.read().count() == 4


def test_second_drain_removes_no_rows_and_preserves_quarantine(
    spark, odd_tables, warehouse
):
    staged_count = staging.stage_customer_load(spark, odd_tables, warehouse).count()
    first_report, second_report = (
        staging.stage_drain_only(spark, warehouse).first() for _ in range(2)
    )
    assert (
        first_report.rows_removed,
        second_report.rows_removed,
        second_report.max_load_dt.year,
    ) == (staged_count, 0, 1900)
    assert first_report.quarantine_rows == second_report.quarantine_rows > 0
