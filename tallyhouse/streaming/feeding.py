"""Run a streaming job on new files in an inbox folder, or on a replay of historical data.

A replay delivers one batch at a time. The query terminates after each batch and restarts from its
checkpoint for the next. Batches are staged in scratch space, so no raw data is left next to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.folders import ScratchFolder
from tallyhouse.session import session_defaults, shuffle_partitions
from tallyhouse.sinks.table import Table
from tallyhouse.sources.csv_files import scan_uploads, write_uploads
from tallyhouse.sources.tables import Source, read_source, stream_source

REPLAY_BATCHES = 3


def stream_or_replay(
    source: Source,
    names: Sequence[str],
    table: Table,
    start_query: Callable[..., StreamingQuery],
    inbox: str | None,
) -> DataFrame:
    """Stream new files from ``inbox/<name>``, or ``replay`` the source if no inbox is given."""
    if inbox is None:
        return replay(source, names, table, start_query)
    start_query(
        table, *[stream_source(table.spark, f"{inbox}/{name}", name) for name in names]
    ).awaitTermination()
    return table.read()


def replay(
    source: Source,
    names: Sequence[str],
    table: Table,
    start_query: Callable[..., StreamingQuery],
    deliveries: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay raw tables in round-robin batches through ``start_query(table, *streams)`` and return the result."""
    _require_table_absent(table)
    spark = table.spark
    batch_index = monotonically_increasing_id() % deliveries
    with ScratchFolder(spark) as scratch:
        for name in names:
            batched_df = read_source(spark, source, name).withColumn(
                "delivery", batch_index
            )
            batched_df.write.partitionBy("delivery").parquet(
                scratch.path(f"waiting/{name}")
            )
        streams = [stream_source(spark, scratch.make(name), name) for name in names]
        _replay_batches(
            scratch, names, deliveries, lambda: start_query(table, *streams)
        )
    return table.read()


def replay_uploads(
    lines: DataFrame,
    schema: StructType,
    table: Table,
    start_query: Callable[[Table, DataFrame], StreamingQuery],
    deliveries: int = REPLAY_BATCHES,
) -> DataFrame:
    """Write a table of CSV lines to files and replay whole files through ``start_query(table, uploads)``."""
    _require_table_absent(table)
    # Cap file listing parallelism. By default, Spark would launch a listing task per file in every batch.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(table.spark)
        )
    }
    with ScratchFolder(table.spark) as scratch, session_defaults(
        table.spark, listing_conf
    ):
        batched_df = lines.withColumn(
            "delivery", pmod(xxhash64("file_name"), lit(deliveries))
        )
        write_uploads(
            batched_df,
            scratch.path("waiting/uploads"),
            schema,
            partition_by=["delivery"],
        )
        uploads = scan_uploads(table.spark.readStream, scratch.make("uploads"))
        _replay_batches(
            scratch, ["uploads"], deliveries, lambda: start_query(table, uploads)
        )
    return table.read()


def _replay_batches(
    scratch: ScratchFolder,
    names: Sequence[str],
    deliveries: int,
    start_query: Callable[[], StreamingQuery],
) -> None:
    for batch_index in range(deliveries):
        for name in names:
            if scratch.has(f"waiting/{name}/delivery={batch_index}"):
                scratch.move(
                    f"waiting/{name}/delivery={batch_index}", f"{name}/{batch_index}"
                )
        start_query().awaitTermination()


def _require_table_absent(table: Table) -> None:
    if table.exists():
        raise ValueError(
            f"{table.name} exists, and a replay would count its history twice; drop it first"
        )
