"""Data retention jobs that purge obsolete table files and erase customer data.

The library only deletes folders written during the current run. Superseded folders from earlier
runs are logged instead, and their rows are counted in the reports. After one of these jobs has run,
those folders can be deleted externally without any table losing rows or run IDs.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.checks import ChecksFailed
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.publishing import ID, NUMBERED_DETAILS
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, Warehouse, open_target

log = logging.getLogger(__name__)

CUSTOMER_TABLES = (
    "customer_details",
    "customer_details_masked",
    "customers_tagged",
    "customers_clustered",
    "customers_numbered",
)

# Intermediate tables maintained by each table's job. Erasure covers these along with the main table.
INTERMEDIATE_TABLES = {"customers_numbered": [NUMBERED_DETAILS]}


def warehouse_storage_purge(
    spark: SparkSession, target: Target, *, tables: Sequence[str]
) -> DataFrame:
    """Reclaim storage from replaced, overwritten and drained rows, and count the rows left in each table's files."""
    warehouse = open_target(spark, target)
    rows_before = {}
    for table in _require_tables(warehouse, tables):
        rows_before[table.name] = table.read().count()
        _purge(table)
    return build_storage_report(warehouse, rows_before)


def build_storage_report(
    warehouse: Warehouse, rows_before: Mapping[str, int]
) -> DataFrame:
    """Report each table's previous and current row counts, and the physical row count across all its files."""
    reports = {}
    for name, before in rows_before.items():
        table = warehouse.table(name)
        after = table.read().count()
        file_rows = table.read_files().count()
        reports[name] = _build_counts_report(
            warehouse.spark, rows_before=before, rows_after=after, file_rows=file_rows
        )
    return union_with_label("relation_name", reports)


def customer_erasure(
    spark: SparkSession,
    target: Target,
    *,
    customer_ids: Sequence[int],
    tables: Sequence[str] = CUSTOMER_TABLES,
) -> DataFrame:
    """Erase customers from tables and their files, raising ``ChecksFailed`` if any file still has their rows.

    Each table is rewritten before its old files are deleted, so an interrupted erasure loses no
    other rows and is safe to retry.
    """
    warehouse = open_target(spark, target)
    should_erase = col(ID).isin(list(customer_ids))
    reports, failed_tables = {}, []
    for table in _require_tables(warehouse, tables):
        intermediate_tables = filter(
            Table.exists, map(warehouse.table, INTERMEDIATE_TABLES.get(table.name, []))
        )
        rows_before = table.read().count()
        residual_rows = sum(
            _erase(target_table, should_erase)
            for target_table in [table, *intermediate_tables]
        )
        rows_left = table.read().count()
        counts = {
            "rows_erased": rows_before - rows_left,
            "rows_left": rows_left,
            "erased_rows_in_files": residual_rows,
        }
        reports[table.name] = _build_counts_report(spark, **counts)
        if residual_rows:
            log.error(
                "%s: %d erased rows remain until the folders logged above are deleted",
                table.name,
                residual_rows,
            )
            failed_tables.append(table.name)
    report = union_with_label("relation_name", reports)
    if failed_tables:
        raise ChecksFailed(failed_tables, report)
    return report


def _require_tables(warehouse: Warehouse, names: Sequence[str]) -> list[Table]:
    """Return the named tables. Raise if any is missing, so a typo fails the job before any table is modified."""
    tables = list(map(warehouse.table, names))
    if missing := [table.name for table in tables if not table.exists()]:
        raise FileNotFoundError(f"There is no table {', '.join(missing)}")
    return tables


def _erase(table: Table, condition: Column) -> int:
    """Delete and purge rows matching ``condition``, and return how many remain in the table's files."""
    _purge(table.delete_where(condition))
    return table.read_files().filter(condition).count()


def _purge(table: Table) -> None:
    for folder in table.compact().expire():
        log.warning(
            "Superseded, but written by an earlier run and so left in place: %s", folder
        )


def _build_counts_report(spark: SparkSession, **counts: int) -> DataFrame:
    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(
        [lit(count).cast("bigint").alias(name) for name, count in counts.items()]
    )
