"""Write a stream to a table with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.folders import ScratchFolder
from tallyhouse.session import session_defaults
from tallyhouse.sinks.table import Table

# State holds one row per key and is never evicted, so keep it on disk and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Every EXPIRE_AFTER batches, a stream deletes its folders that were superseded that many writes ago.
# This gives readers time to finish and avoids listing the stream's full history in each batch.
EXPIRE_AFTER = 100

# A query copies the session config at startup, so starts from concurrent threads must be serialized.
_QUERY_START_LOCK = threading.Lock()


def start_table_stream(
    table: Table,
    stream: DataFrame,
    write: Callable[[DataFrame, str], object],
    *,
    memories: Sequence[Table] = (),
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write(batch, run_id)`` for each micro-batch and checkpoints next to ``table``.

    After a crash, Spark retries the unfinished batch with the same run ID. To make retries idempotent,
    ``write`` must pass that ID to its state tables (``memories``) first and to ``table`` last.
    The query processes available data and stops, unless ``every`` sets a trigger interval such as "1 minute".
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        run_id = f"{query_id}-{batch_id}"
        with ExitStack() as stack:
            for output_table in (table, *memories):
                stack.enter_context(output_table.loads.listed_once())
            if table.has_run(run_id):
                # The batch is already written, but Spark only commits its state once the rows are consumed.
                batch.write.format("noop").mode("append").save()
                table.publish()
            else:
                write(batch, run_id)
        if (batch_id + 1) % EXPIRE_AFTER == 0:
            table.expire(writes_ago=EXPIRE_AFTER)

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_idempotently)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, session_defaults(stream.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", table.stream_checkpoint()).start()


def from_stored_batch(
    write: Callable[[DataFrame, str, ScratchFolder], object],
) -> Callable[[DataFrame, str], None]:
    """Wrap ``write`` to receive a materialized batch and its scratch folder, so the source is read only once."""

    def materialize_and_write(batch: DataFrame, run_id: str) -> None:
        with ScratchFolder(batch.sparkSession) as scratch:
            write(scratch.store(batch), run_id, scratch)

    return materialize_and_write


def get_state_table(
    table: Table, name: str, schema: StructType, cluster_by: Sequence[str] = ()
) -> Table:
    """Get or create an unpublished state table for the stream into ``table``, stored next to its checkpoint."""
    return Table(table.spark, f"{table.stream_checkpoint()}-{name}").create_if_missing(
        schema, cluster_by=cluster_by
    )
