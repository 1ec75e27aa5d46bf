"""Tests for the CLI and the shared checkpoint directory."""

import re
from types import SimpleNamespace

import pytest

from tallyhouse import Warehouse
from tallyhouse.cli import main
from tallyhouse.folders import CHECKPOINT_DIR_KEY, ScratchFolder, get_checkpoint_dir
from tallyhouse.plans.publishing import customer_details
from tests.support import settings


@pytest.fixture(autouse=True)
def keep_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "warehouse_full_build" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("as_of", "status"), [("2024-04-01T18:00", 0), ("2024-05-01", 1)]
)
def test_freshness_fails_on_error_status_but_not_on_warning(
    small_tables, capsys, as_of, status
):
    assert main(["source_freshness", small_tables, "--as-of", as_of]) == status
    assert ("error" if status else "warn") in capsys.readouterr().out


def test_freshness_fails_on_missing_table_after_checking_other_tables(
    small_tables, capsys
):
    command = [
        "source_freshness",
        small_tables,
        "--as-of",
        "2024-04-03",
        "--tables",
        "dim_product:load_dt:48:72",
    ]
    assert main(command) == 0
    assert main([*command, "retired_feed"]) == 1
    assert re.findall("pass|missing", capsys.readouterr().out) == [
        "pass",
        "pass",
        "missing",
    ]


@pytest.mark.parametrize(
    ("job", "option"),
    [
        ("customer_detail_delete", "--customer-ids"),
        ("customer_daily_load", "--day"),
        ("customer_daily_backfill", "--first-day, --last-day"),
        ("customer_address_load", "--window"),
        ("order_facts_incremental", "--shipped-from"),
    ],
)
def test_mutating_jobs_require_row_selection_options(
    small_tables, tmp_path, capsys, job, option
):
    with pytest.raises(SystemExit):
        main([job, small_tables, "--target", str(tmp_path)])
    assert f"required: {option}" in capsys.readouterr().err


def test_maintenance_needs_no_source_and_dry_run_needs_no_target(
    small_tables, tmp_path, capsys
):
    assert main(["stage_drain_only", "--target", str(tmp_path / "drained")]) == 0
    assert "1900-01-01" in capsys.readouterr().out
    assert main(["rehearse", small_tables, "--name", "stage_drain_only"]) == 0
    assert "2024-03" in capsys.readouterr().out


def test_jobs_and_reports_are_published_to_target(spark, small_tables, tmp_path):
    common_args = [
        small_tables,
        "--target",
        str(tmp_path / "my warehouse"),
        "--show",
        "0",
    ]
    for _ in range(2):
        assert (
            main(
                [
                    "customer_address_load",
                    *common_args,
                    "--window",
                    "2024-03-01",
                    "2024-03-02T12:00",
                ]
            )
            == 0
        )
    assert main(["interest_by_tier", *common_args, "--period-end", "2024-05-01"]) == 0
    tables = Warehouse(spark, str(tmp_path / "my warehouse")).tables()
    assert [table.name for table in tables] == [
        "customer_address_load",
        "interest_by_tier",
    ]
    for table in tables:
        assert (
            spark.table(f"my_warehouse.{table.name}").count()
            == table.read().count()
            > 0
        )


def test_runs_without_target_write_to_checkpoint_dir(spark, small_tables):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in customer_details(spark, small_tables).inputFiles()
    )


def test_scratch_folder_cleans_up_only_its_own_directory(spark):
    retained_df = ScratchFolder(spark).store(spark.range(2))
    with ScratchFolder(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert (
            get_checkpoint_dir(spark) in scratch.location and len(scratch.names()) == 1
        )
    assert scratch.names() == [] and retained_df.count() == 2


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
