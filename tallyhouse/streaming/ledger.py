"""Streaming jobs for transactions and uploaded ledger files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.folders import ScratchFolder, store
from tallyhouse.models.ledger import ACCOUNT, DATE
from tallyhouse.models.validation import ID, partial_failure_counts
from tallyhouse.operators.changes import build_key_range_filter, filter_by_batch_keys
from tallyhouse.operators.ordering import cluster
from tallyhouse.operators.skew import rebalance
from tallyhouse.plans.ledger import ledger_schema
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources import csv_files
from tallyhouse.sources.tables import Source, read_source, stream_reader
from tallyhouse.streaming.feeding import stream_or_replay, replay_uploads
from tallyhouse.streaming.runner import from_stored_batch, start_table_stream


def keep_uploaded_ledger(
    table: Table, uploads: DataFrame, *, quarantine: Table, every: str | None = None
) -> StreamingQuery:
    """Append valid CSV lines from a ``scan_uploads`` stream and quarantine the invalid ones."""
    schema = ledger_schema()
    table.create_if_missing(
        StructType([StructField("file_name", StringType()), *schema])
    )

    def write_batch(batch: DataFrame, run_id: str) -> None:
        with ScratchFolder(table.spark) as scratch:
            checked_lines = csv_files.check_uploads(batch, schema, scratch)
            quarantine.append(
                rebalance(csv_files.bad_lines(checked_lines)), run_id=run_id
            )
            table.append(
                csv_files.good_lines(checked_lines).drop("line_no"), run_id=run_id
            )

    return start_table_stream(table, uploads, write_batch, every=every)


def keep_distinct_ledger(
    table: Table, transactions: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append transactions, regardless of how late duplicates arrive.

    Batches are deduplicated against the target table, since streaming state would need a second copy
    of the ledger. IDs increase with arrival order, so the batch's ID ranges prune older files. Of the
    remaining rows, only those whose hash matches a batch row are compared on all columns.
    """
    table.create_if_missing(transactions.schema, cluster_by=[ID])
    row_hash = xxhash64(*transactions.columns)

    @from_stored_batch
    def write_batch(batch: DataFrame, run_id: str, _: ScratchFolder) -> None:
        rows_in_range = table.read().filter(build_key_range_filter(batch, ID)(ID))
        batch_hashes = batch.select(row_hash.alias("new_hash")).distinct()
        hash_matches = rows_in_range.join(
            batch_hashes, row_hash == col("new_hash"), "left_semi"
        )
        combined = hash_matches.withColumn("seen", lit(True)).unionByName(
            batch.withColumn("seen", lit(False))
        )
        new_rows = (
            combined.groupBy(*batch.columns)
            .agg(F.max("seen").alias("seen"))
            .filter("NOT seen")
            .drop("seen")
        )
        table.append(new_rows, run_id=run_id)

    return start_table_stream(table, transactions, write_batch, every=every)


def keep_ledger_checks(
    table: Table,
    transactions: DataFrame,
    *,
    customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain failure counts for the not-null, accepted-value and relationship checks, one row per transaction date.

    Customer IDs are materialized once in sorted order, so each batch reads only the ID ranges of its accounts.
    """
    customer_ids = store(
        cluster(customers.select("customerid").distinct(), ["customerid"])
    ).toDF(ACCOUNT)
    table.create_if_missing(partial_failure_counts(transactions, customer_ids).schema)

    @from_stored_batch
    def write_batch(batch: DataFrame, run_id: str, _: ScratchFolder) -> None:
        matched_ids = filter_by_batch_keys(
            customer_ids.filter(build_key_range_filter(batch, ACCOUNT)(ACCOUNT)),
            batch,
            ACCOUNT,
        )
        counts = table.read().unionByName(partial_failure_counts(batch, matched_ids))
        totals = counts.groupBy(DATE).agg(
            *[F.sum(name).alias(name) for name in counts.columns if name != DATE]
        )
        table.replace(totals, run_id=run_id)

    return start_table_stream(table, transactions, write_batch, every=every)


def stream_ledger_files(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream new CSV files from ``inbox`` into a ledger table, or replay the source's uploads if no inbox is given."""
    warehouse = open_target(spark, target)
    table = warehouse.table("uploaded_ledger")
    start_query = partial(
        keep_uploaded_ledger, quarantine=warehouse.table("uploaded_ledger_bad_lines")
    )
    if inbox is None:
        return replay_uploads(
            read_source(spark, source, "ledger_csv_lines"),
            ledger_schema(),
            table,
            start_query,
        )
    start_query(
        table, csv_files.scan_uploads(stream_reader(spark), inbox)
    ).awaitTermination()
    return table.read()


def stream_ledger_dedup(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream transactions into a deduplicated ledger."""
    table = open_target(spark, target).table("distinct_ledger")
    return stream_or_replay(
        source, ["transaction_data"], table, keep_distinct_ledger, inbox
    )


def stream_ledger_checks(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream transactions into daily counts of data quality failures."""
    table = open_target(spark, target).table("ledger_checks")
    start_query = partial(
        keep_ledger_checks, customers=read_source(spark, source, "raw_customer")
    )
    return stream_or_replay(source, ["transaction_data"], table, start_query, inbox)
