"""Transaction validation: row-level outcomes for publishing and failure counts for monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, when

from tallyhouse.folders import ScratchFolder
from tallyhouse.models.ledger import ACCOUNT, DATE, TRANSACTION_TYPES
from tallyhouse.operators.checks import any_null, find_orphan_keys
from tallyhouse.operators.skew import hot_keys, is_broadcastable, lookup_join

ID = "transaction_id"


def validate_transactions(
    ledger: DataFrame, customers: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Deduplicate transactions, adding a ``copies`` count and an ``outcome`` naming the first failed check.

    The ledger is joined only to the invalid ids and accounts. These are normally few enough to
    broadcast, in which case full rows are shuffled just once, for deduplication, and hot keys
    need no detection or separate handling. Otherwise the result is materialized, so that
    reading it again does not repeat the join shuffles.
    """
    deduplicated = scratch.store(
        ledger.groupBy(*ledger.columns).agg(count("*").alias("copies"))
    )
    orphan_accounts = find_orphan_keys(
        deduplicated, ACCOUNT, customers, "customerid"
    ).toDF(ACCOUNT, "orphans")
    conflicting_ids = (
        deduplicated.groupBy(ID)
        .agg(count("*").alias("rivals"))
        .filter(col("rivals") > 1)
    )
    flagged, all_broadcast = deduplicated, True
    for key, invalid_keys in (
        (ACCOUNT, scratch.store(orphan_accounts)),
        (ID, scratch.store(conflicting_ids)),
    ):
        if is_broadcastable(invalid_keys):
            invalid_keys = broadcast(invalid_keys)
            skewed_keys = []
        else:
            all_broadcast = False
            skewed_keys = hot_keys(deduplicated, key)
        flagged = lookup_join(flagged, invalid_keys, key, skewed_keys, "left")
    outcome = (
        when(any_null(ledger.columns), "missing_value")
        .when(_has_invalid_type(), "bad_type")
        .when(col("orphans").isNotNull(), "unknown_customer")
        .when(col("rivals").isNotNull(), "conflicting_id")
        .otherwise("accepted")
    )
    validated = flagged.select(*deduplicated.columns, outcome.alias("outcome"))
    return validated if all_broadcast else scratch.store(validated)


def partial_failure_counts(
    transactions: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    """Return partial row and failure counts to be summed per date. ``customer_ids`` must be one column of unique ids.

    Rows are pre-aggregated by day and account, so a high-volume account is looked up once per day.
    """
    counts = transactions.groupBy(DATE, ACCOUNT).agg(
        count("*").alias("row_count"),
        count_if(col(ACCOUNT).isNull()).alias("null_customers"),
        count_if(col("amount").isNull()).alias("null_amounts"),
        count_if(_has_invalid_type()).alias("bad_types"),
    )
    joined = counts.join(
        customer_ids.toDF("customerid"), col(ACCOUNT) == col("customerid"), "left"
    )
    orphan_rows = when(
        col(ACCOUNT).isNotNull() & col("customerid").isNull(), col("row_count")
    ).otherwise(0)
    return joined.withColumn("orphan_rows", orphan_rows).drop(ACCOUNT, "customerid")


def _has_invalid_type() -> Column:
    return ~col("transaction_type").isin(*TRANSACTION_TYPES)
