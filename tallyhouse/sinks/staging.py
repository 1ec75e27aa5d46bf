"""Staging tables with a fixed schema and length limits, truncated between loads."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, length, lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators.changes import INITIAL_WATERMARK, LOADED_AT, high_watermark
from tallyhouse.operators.skew import rebalance
from tallyhouse.sinks.table import Table

MAX_LENGTH = "max_length"


class DrainResult(NamedTuple):
    """The high watermark and row count of a staging table just before truncation."""

    max_load_dt: datetime
    rows_removed: int


def bounded_text(name: str, max_length: int) -> StructField:
    """Return a string field limited to ``max_length`` code points."""
    return StructField(name, StringType(), metadata={MAX_LENGTH: max_length})


def load_stage(
    staging_table: Table,
    quarantine: Table,
    df: DataFrame,
    schema: StructType,
    run_id: str | None = None,
) -> None:
    """Append valid rows to the staging table, creating it if needed. Overlong rows go to ``quarantine`` untruncated."""
    staging_table.create_if_missing(schema)
    is_too_long = _has_overlong_value(staging_table.definition().schema)
    quarantine.append(rebalance(df.filter(is_too_long)), run_id=run_id)
    staging_table.append(df.filter(~is_too_long), run_id=run_id)


def drain_stage(staging_table: Table, schema: StructType) -> DrainResult:
    """Truncate the staging table and return its prior high watermark and row count. Create it if missing."""
    if not staging_table.exists():
        staging_table.create_if_missing(schema)
        return DrainResult(INITIAL_WATERMARK, 0)
    result = DrainResult(
        *staging_table.read().agg(high_watermark(LOADED_AT), count("*")).first()
    )
    if result.rows_removed:
        staging_table.truncate()
    return result


def _has_overlong_value(schema: StructType) -> Column:
    is_too_long = lit(False)
    for field in schema:
        if MAX_LENGTH in field.metadata:
            is_too_long |= length(field.name) > field.metadata[MAX_LENGTH]
    return coalesce(is_too_long, lit(False))
