"""Jobs that load the ledger and report balances from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.types import StructType

from tallyhouse.folders import ScratchFolder
from tallyhouse.models import ledger as model
from tallyhouse.models.ledger import ACCOUNT, DATE, MONEY_TYPE, PERIOD_END
from tallyhouse.operators.skew import hot_keys, lookup_join, rebalance
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, Warehouse, open_target
from tallyhouse.sources import csv_files
from tallyhouse.sources.tables import Source, get_declared_schema, read_source


def ledger_schema() -> StructType:
    """Return the schema of a ledger CSV file, which matches the ledger table's schema."""
    return get_declared_schema("transaction_data")


def load_ledger_files(warehouse: Warehouse, folder: str) -> Table:
    """Overwrite ``ledger`` with the valid lines of a folder's CSV files, and ``ledger_bad_lines`` with the rejects."""
    schema = ledger_schema()
    with ScratchFolder(warehouse.spark) as scratch:
        checked_lines = csv_files.check_uploads(
            csv_files.scan_uploads(warehouse.spark.read, folder), schema, scratch
        )
        warehouse.table("ledger_bad_lines").replace(
            rebalance(csv_files.bad_lines(checked_lines))
        )
        return warehouse.table("ledger").replace(
            csv_files.good_lines(checked_lines).select(schema.names)
        )


def ledger_seed_load(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load a folder of ledger CSV files, quarantining malformed lines.

    If ``folder`` is omitted, the source's uploaded lines are first written to a temporary folder.
    """
    with ScratchFolder(spark) as scratch:
        if folder is None:
            csv_files.write_uploads(
                _read_uploaded_lines(spark, source), scratch.location, ledger_schema()
            )
        return load_ledger_files(
            open_target(spark, target), folder or scratch.location
        ).read()


def ledger_seed_file_gate(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load only the ledger files with no invalid lines, and write a validation report covering every file.

    If ``folder`` is omitted, the source's uploaded lines are validated directly.
    """
    warehouse = open_target(spark, target)
    schema = ledger_schema()
    is_invalid = ~col("is_good")
    is_file_valid = count_if(is_invalid) == 0
    valid_amount = F.sum(when(col("is_good"), col("amount")))
    with ScratchFolder(spark) as scratch:
        if folder is None:
            checked_lines = scratch.store(
                csv_files.check_lines(
                    _read_uploaded_lines(spark, source).distinct(), schema
                )
            )
        else:
            checked_lines = csv_files.check_uploads(
                csv_files.scan_uploads(spark.read, folder), schema, scratch
            )
        file_stats = checked_lines.groupBy("file_name").agg(
            count_if("is_good").alias("good_lines"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            is_file_valid.alias("loaded"),
            coalesce(when(is_file_valid, valid_amount), lit(0))
            .cast(MONEY_TYPE)
            .alias("loaded_amount"),
        )
        report = warehouse.table("ledger_file_report").replace(file_stats).read()
        valid_lines = csv_files.good_lines(checked_lines)
        accepted = lookup_join(
            valid_lines,
            report.filter("loaded"),
            "file_name",
            hot_keys(valid_lines, "file_name"),
        )
        warehouse.table("ledger").replace(accepted.select(schema.names))
    return report


def ledger_upload_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """List each rejected line with its line number and first validation error, for the uploading branch to correct."""
    return csv_files.bad_lines(
        csv_files.check_lines(_read_uploaded_lines(spark, source), ledger_schema())
    ).distinct()


def ledger_clustered(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write the ledger clustered by account and date, so that account lookups scan few files."""
    table = open_target(spark, target).table("ledger_clustered")
    return table.replace(_read_ledger(spark, source), cluster_by=[ACCOUNT, DATE]).read()


def ledger_closed_days(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the ledger without its latest day, which may be incomplete."""
    return model.exclude_latest_day(_read_ledger(spark, source))


def running_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's end-of-day balance for every day on which it has transactions."""
    return model.with_running_balance(
        model.account_days(_read_ledger(spark, source))
    ).select(ACCOUNT, DATE, "running_total")


def balance_intervals(
    spark: SparkSession, source: Source, *, period_end: date = PERIOD_END
) -> DataFrame:
    """Return each constant-balance interval and its length in days."""
    intervals = model.ledger_intervals(_read_ledger(spark, source), period_end)
    return intervals.select(
        ACCOUNT, DATE, "running_total", "next_transaction_date", "difference_days"
    )


def daily_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's forward-filled balance for every calendar day since its first transaction."""
    return model.forward_fill_daily_balances(_read_ledger(spark, source))


def date_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count for every date in the ledger's date range, to show days with no transactions."""
    return model.transactions_per_day(_read_ledger(spark, source))


def customer_day_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per account and date in the ledger's date range, as a base for daily reports."""
    return model.account_calendar(_read_ledger(spark, source))


def _read_ledger(spark: SparkSession, source: Source) -> DataFrame:
    return read_source(spark, source, "transaction_data")


def _read_uploaded_lines(spark: SparkSession, source: Source) -> DataFrame:
    return read_source(spark, source, "ledger_csv_lines")
