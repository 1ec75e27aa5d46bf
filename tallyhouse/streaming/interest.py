"""Update balances and interest incrementally from a stream of transactions."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import day
from tallyhouse.models import interest, ledger
from tallyhouse.models.ledger import ACCOUNT, PERIOD_END
from tallyhouse.operators.changes import build_key_range_filter
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import Source, read_source
from tallyhouse.streaming.feeding import stream_or_replay
from tallyhouse.streaming.runner import get_state_table, start_table_stream

SUMMARY_COLUMNS = "customer_id bigint, transaction_count bigint, final_balance decimal(28,2), interest_earned double"


def keep_account_interest(
    table: Table,
    transactions: DataFrame,
    *,
    rates: DataFrame,
    period_end: date = PERIOD_END,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each account's transaction count, balance and interest.

    A backdated transaction changes every later balance, so a running total is not enough. Each batch
    appends its daily totals per account to a state table, then recomputes the affected accounts.
    The state table is clustered by account, so files with none of the batch's accounts are skipped.
    """
    table.create_if_missing(StructType.fromDDL(SUMMARY_COLUMNS))
    state_table = get_state_table(
        table, "days", ledger.account_days(transactions).schema, [ACCOUNT]
    )

    def write_batch(batch: DataFrame, run_id: str) -> None:
        batch_totals = state_table.append(
            ledger.account_days(batch), run_id=run_id
        ).read_run(run_id)
        totals_in_range = state_table.read().filter(
            build_key_range_filter(batch_totals, ACCOUNT)(ACCOUNT)
        )
        daily_totals = ledger.filter_by_accounts(
            totals_in_range, batch_totals.select(ACCOUNT).distinct()
        )
        summaries = interest.account_summary(
            ledger.intervals(ledger.merge_account_days(daily_totals), day(period_end)),
            rates,
        )
        table.merge(summaries, [ACCOUNT], nulls_match=True, unique=True, run_id=run_id)

    return start_table_stream(
        table, transactions, write_batch, memories=[state_table], every=every
    )


def stream_account_interest(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream transactions into a table of each account's balance and interest."""
    table = open_target(spark, target).table("current_interest")
    start_query = partial(
        keep_account_interest, rates=read_source(spark, source, "interest_rates")
    )
    return stream_or_replay(source, ["transaction_data"], table, start_query, inbox)
