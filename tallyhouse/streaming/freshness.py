"""Detect source outages incrementally from a stream of load timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.changes import LOADED_AT
from tallyhouse.operators.freshness import (
    FreshnessRule,
    merge_load_buckets,
    bucket_load_times,
    find_outages,
)
from tallyhouse.plans.quality import FRESHNESS_RULE
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import Source
from tallyhouse.streaming.feeding import stream_or_replay
from tallyhouse.streaming.runner import get_state_table, start_table_stream


def keep_outages(
    table: Table,
    loads: DataFrame,
    *,
    rule: FreshnessRule = FRESHNESS_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the gaps between loads that violate the freshness rule.

    The state table stores the first and last load per time bucket, so it grows with time rather than
    row count. Each batch recomputes the gaps from this state, so late data can split or close a gap.
    """
    state_table = get_state_table(table, "slots", bucket_load_times(loads, rule).schema)
    table.create_if_missing(find_outages(state_table.read(), rule).schema)

    def write_batch(batch: DataFrame, run_id: str) -> None:
        buckets = merge_load_buckets(
            state_table.read().unionByName(bucket_load_times(batch, rule))
        )
        table.replace(
            find_outages(state_table.replace(buckets, run_id=run_id).read(), rule),
            run_id=run_id,
        )

    return start_table_stream(
        table, loads.select(LOADED_AT), write_batch, memories=[state_table], every=every
    )


def stream_freshness_outages(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the product source's load timestamps into a table of outages."""
    return stream_or_replay(
        source,
        ["dim_product"],
        open_target(spark, target).table("product_outages"),
        keep_outages,
        inbox,
    )
