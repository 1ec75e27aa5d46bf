"""Data quality checks: queries that find violations, and a report with one result per check.

Every check aggregates by value before joining or comparing, which reduces a hot key to one row.
Only ``find_null_rows`` and ``not_null`` treat nulls as violations.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    some,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.quoting import unique_column_name
from tallyhouse.operators.skew import hot_keys, estimate_shuffle_partitions

log = logging.getLogger(__name__)

PASS = "pass"
WARN = "warn"
ERROR = "error"
MISSING = "missing"


class ChecksFailed(Exception):
    """Raised when at least one check fails with an error. ``report`` holds the results of all checks."""

    def __init__(self, failed: Sequence[str], report: DataFrame):
        super().__init__(f"Failed: {', '.join(failed)}")
        self.failed = failed
        self.report = report


class ColumnCheck(NamedTuple):
    """A column-level check. ``failures`` is an aggregate over the ``value`` and ``occurrences`` columns."""

    failures: Column
    severity: str
    per_value: bool = True
    parent_keys: DataFrame | None = None


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys, with their total and distinct row counts.

    Grouping by all columns barely reduces the data, so it is first repartitioned to bound partition
    size regardless of table size. The call eagerly reads ``rows`` twice, to estimate its size and to
    detect hot keys, so it is best suited to plain scans.
    """
    keyed = rows.filter(col(key).isNotNull())
    num_partitions = estimate_shuffle_partitions(keyed)
    is_hot = col(key).isin(hot_keys(keyed, key, num_partitions))
    non_hot_counts = _count_duplicates_by_key(
        keyed.filter(~is_hot), key, num_partitions
    )
    hot_counts = _count_duplicates_by_row(keyed.filter(is_hot), num_partitions)
    # Aggregate before the union to avoid a second shuffle of the non-hot keys.
    return _find_duplicate_keys(non_hot_counts, key).unionByName(
        _find_duplicate_keys(hot_counts, key)
    )


def any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, (col(name).isNull() for name in columns))


def find_null_rows(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, with the column's name in ``null_column``."""
    null_columns = array_compact(
        array(*[when(col(name).isNull(), name) for name in required])
    )
    return rows.filter(any_null(required)).select(
        explode(null_columns).alias("null_column"), "*"
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Find values of ``column`` with no matching parent key, with their row counts."""
    orphans = _parent_coverage(child, column, parent.select(parent_key)).filter(
        _is_orphan()
    )
    return orphans.select(
        col("value").alias("missing_key"), col("occurrences").alias("child_rows")
    )


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Find values with no exact match in ``accepted``, with their row counts."""
    invalid_rows = rows.filter(~col(column).isin(*accepted))
    return _value_counts(invalid_rows, column).withColumnRenamed("value", "bad_value")


def find_value_mismatches(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Find keys and columns where both tables have non-null values but the sets of values differ.

    The tables must have the same columns, with all non-key columns of one type. Only counts of
    differing values are returned, so the report contains no personal data.
    """
    combined = first.withColumn("is_first", lit(True)).unionByName(
        second.withColumn("is_first", lit(False))
    )
    unpivoted = combined.unpivot(
        [key, "is_first"], None, "column_name", "value"
    ).dropna()
    value_presence = unpivoted.groupBy(key, "column_name", "value").agg(
        some("is_first").alias("in_first"), some(~col("is_first")).alias("in_second")
    )
    mismatch_counts = value_presence.groupBy(key, "column_name").agg(
        count_if(~col("in_second")).alias("only_first"),
        count_if(~col("in_first")).alias("only_second"),
        (some("in_first") & some("in_second")).alias("in_both"),
    )
    return mismatch_counts.filter("in_both AND only_first + only_second > 0").drop(
        "in_both"
    )


def unique(severity: str = ERROR) -> ColumnCheck:
    """Build a check that counts values occurring more than once."""
    return ColumnCheck(count(when(col("occurrences") > 1, col("value"))), severity)


def not_null(severity: str = ERROR) -> ColumnCheck:
    """Build a check that counts rows with a null value."""
    return ColumnCheck(
        F.sum(when(col("value").isNull(), col("occurrences"))),
        severity,
        per_value=False,
    )


def accepted_values(accepted: Sequence[str], severity: str = ERROR) -> ColumnCheck:
    """Build a check that counts distinct values not in ``accepted``."""
    return ColumnCheck(
        count_if((col("occurrences") > 0) & ~col("value").isin(*accepted)), severity
    )


def relationship(
    parent: DataFrame, parent_key: str, severity: str = ERROR
) -> ColumnCheck:
    """Build a referential integrity check that counts rows with no matching parent key."""
    return ColumnCheck(
        F.sum(when(_is_orphan(), col("occurrences"))),
        severity,
        parent_keys=parent.select(parent_key),
    )


def check_column(rows: DataFrame, column: str, /, **checks: ColumnCheck) -> DataFrame:
    """Evaluate the named checks in a single pass over the column, returning one result row per check."""
    parents = [
        check.parent_keys for check in checks.values() if check.parent_keys is not None
    ]
    if len(parents) > 1:
        raise ValueError(f"Check each relationship of {column} in a call of its own")
    if parents:
        values = _parent_coverage(rows, column, *parents)
    elif any(check.per_value for check in checks.values()):
        values = _value_counts(rows, column)
    else:
        values = rows.select(col(column).alias("value"), lit(1).alias("occurrences"))

    def build_result(name: str, check: ColumnCheck) -> Column:
        return struct(
            lit(name).alias("check_name"),
            coalesce(F.sum("occurrences"), lit(0)).alias("rows_checked"),
            coalesce(check.failures, lit(0)).alias("failures"),
            when(check.failures > 0, check.severity).otherwise(PASS).alias("status"),
        )

    results = array(*[build_result(name, check) for name, check in checks.items()])
    return values.agg(results.alias("verdicts")).select(inline("verdicts"))


def report(results: Iterable[DataFrame]) -> DataFrame:
    """Union check results into one query, so that checks run in parallel and a failure does not stop the rest."""
    return reduce(DataFrame.unionByName, results)


def log_failures(results: DataFrame) -> list[str]:
    """Log each check that did not pass and return the names (first column) of those with status error or missing."""
    failed = []
    for result in results.collect():
        if result.status != PASS:
            details = ", ".join(
                f"{name}={value}" for name, value in result.asDict().items()
            )
            log.log(
                logging.WARNING if result.status == WARN else logging.ERROR,
                "%s",
                details,
            )
        if result.status in (ERROR, MISSING):
            failed.append(result[0])
    return failed


def require_pass(results: DataFrame) -> None:
    """Raise ``ChecksFailed`` if any check has status error or missing. Warnings are only logged."""
    if failed := log_failures(results):
        raise ChecksFailed(failed, results)


def _count_duplicates_by_key(
    rows: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    # Only rows with a duplicate key are compared on all columns.
    count_col = unique_column_name("sharers", rows)
    counted = rows.repartition(num_partitions, key).withColumn(
        count_col, count("*").over(Window.partitionBy(key))
    )
    return (
        counted.filter(col(count_col) > 1)
        .groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
    )


def _count_duplicates_by_row(rows: DataFrame, num_partitions: int) -> DataFrame:
    # Pre-aggregate per input partition, so that even exact duplicates are not all shuffled to one task.
    salted = rows.withColumn(unique_column_name("origin", rows), spark_partition_id())
    partial_counts = (
        salted.repartition(num_partitions, *salted.columns)
        .groupBy(*salted.columns)
        .agg(count("*").alias("_copies"))
    )
    return (
        partial_counts.repartition(num_partitions, *rows.columns)
        .groupBy(*rows.columns)
        .agg(F.sum("_copies").alias("_copies"))
    )


def _find_duplicate_keys(row_counts: DataFrame, key: str) -> DataFrame:
    return (
        row_counts.groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("occurrences"), count("*").alias("distinct_rows"))
        .filter(col("occurrences") > 1)
    )


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(col(column).alias("value")).agg(count("*").alias("occurrences"))


def _parent_coverage(
    child: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    # Union and aggregate both sides: cheaper than a join, and robust to key skew on either side.
    children = child.select(col(column).alias("value"), lit(False).alias("is_parent"))
    parents = parent_keys.toDF("value").withColumn("is_parent", lit(True))
    return (
        children.unionByName(parents)
        .groupBy("value")
        .agg(
            count_if(~col("is_parent")).alias("occurrences"),
            F.max("is_parent").alias("has_parent"),
        )
    )


def _is_orphan() -> Column:
    return col("value").isNotNull() & ~col("has_parent")
