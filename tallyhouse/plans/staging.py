"""Jobs that load and drain the customer staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.changes import LOADED_AT
from tallyhouse.sinks.staging import bounded_text, drain_stage, load_stage
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import Source, read_source

# The staging table's string columns and their maximum length in characters.
TEXT_COLUMNS = ("customerid", "customername", "segment", "country", "state")
TEXT_LENGTH = 256

STAGE_SCHEMA = StructType(
    [
        *(bounded_text(name, TEXT_LENGTH) for name in TEXT_COLUMNS),
        StructField(LOADED_AT, TimestampNTZType()),
    ]
)


def stage_customer_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append the feed to the staging table, quarantining rows with values that exceed the maximum length."""
    stage, quarantine = _get_stage_and_quarantine(spark, target)
    load_stage(
        stage,
        quarantine,
        read_source(spark, source, "stage_customer_feed"),
        STAGE_SCHEMA,
    )
    return stage.read()


def stage_drain_only(spark: SparkSession, target: Target) -> DataFrame:
    """Truncate the staging table and report its latest load time and removed row count. Quarantined rows are kept."""
    stage, quarantine = _get_stage_and_quarantine(spark, target)
    drain_result = drain_stage(stage, STAGE_SCHEMA)
    return stage.read().select(
        timestamp_literal(drain_result.max_load_dt).alias("max_load_dt"),
        lit(drain_result.rows_removed).cast("bigint").alias("rows_removed"),
        count("*").alias("rows_left"),
        lit(quarantine.read().count() if quarantine.exists() else 0)
        .cast("bigint")
        .alias("quarantine_rows"),
    )


def _get_stage_and_quarantine(
    spark: SparkSession, target: Target
) -> tuple[Table, Table]:
    warehouse = open_target(spark, target)
    return warehouse.table("stage_customer"), warehouse.table(
        "stage_customer_quarantine"
    )
