"""Update the order mart incrementally from a stream of order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.models import orders as model
from tallyhouse.operators.changes import build_key_range_filter, filter_by_batch_keys
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import Source, read_source
from tallyhouse.streaming.feeding import stream_or_replay
from tallyhouse.streaming.runner import get_state_table, start_table_stream

KEY = "order_key"


def keep_order_facts(
    table: Table,
    raw_lines: DataFrame,
    *,
    raw_orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the fact table so that it matches a full refresh bit for bit, regardless of batching.

    Each batch appends exact partial sums per order to a state table, then recomputes the affected
    orders. It reads only the state and order files that overlap its key ranges. When the stream
    first starts, the state is seeded with the table's existing totals.
    """
    orders = model.stage_orders(raw_orders)
    lines = model.stage_lines(raw_lines).select(KEY, "extended_price")
    table.create_if_missing(model.build_order_facts(orders, lines).schema)
    state_table = get_state_table(
        table, "sums", model.partial_price_sums(lines).schema, [KEY]
    )
    initial_totals = table.read().select(KEY, model.GROSS_SALES).toDF(*lines.columns)
    state_table.append(model.partial_price_sums(initial_totals), run_id="opening")

    def write_batch(batch: DataFrame, run_id: str) -> None:
        batch_sums = state_table.append(
            model.partial_price_sums(batch), run_id=run_id
        ).read_run(run_id)
        in_key_range = build_key_range_filter(batch_sums, KEY)(KEY)
        affected_orders, affected_sums = (
            filter_by_batch_keys(df.filter(in_key_range), batch_sums, KEY)
            for df in (orders, state_table.read())
        )
        table.merge(
            affected_orders.join(model.merge_price_sums(affected_sums), KEY),
            [KEY],
            unique=True,
            run_id=run_id,
        )

    return start_table_stream(
        table, lines, write_batch, memories=[state_table], every=every
    )


def stream_order_facts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream order lines into the fact table."""
    table = open_target(spark, target).table("current_order_facts")
    start_query = partial(
        keep_order_facts, raw_orders=read_source(spark, source, "orders")
    )
    return stream_or_replay(source, ["lineitem"], table, start_query, inbox)
