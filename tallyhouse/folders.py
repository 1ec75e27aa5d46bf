"""Directory helpers for the cluster's shared file system, and scratch space for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are no longer needed once the result has been materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark reads this setting at persist() time. Session config is shared across threads, so changes need a lock.
CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_PERSIST_LOCK = threading.Lock()


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location = self._files.makeQualified(self._path(location)).toString()
        self.name = self.location.rpartition("/")[2]

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self.path(name)))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path(self.location)):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(self.location))
        )

    def size(self, name: str) -> int:
        """Return the total size of ``name`` in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path(self.path(name))).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(self.path(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file. Never overwrites an existing file."""
        with closing(self._files.create(self._path(self.path(name)), False)) as stream:
            stream.write(text.encode())


class ManagedFolder(Folder):
    """A directory created by the current run. The library never deletes any other directory."""

    def remove(self) -> None:
        self._files.delete(self._path(self.location), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._path(self.location))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and order within partitions. Files are deleted on application exit."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    ManagedFolder(
        rows.sparkSession,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    ).remove_at_exit()
    return checkpointed


@contextmanager
def computed_once(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[None]:
    """Persist ``rows`` for the duration of a ``with`` block, so queries containing its plan reuse the result.

    The data is cached on executor disks, so it need not fit in memory, and lost partitions are recomputed.
    Small partitions are coalesced as usual, unless ``keep_partitioning`` is set to avoid a shuffle in
    downstream joins on the same key.
    """
    with _PERSIST_LOCK, session_defaults(
        rows.sparkSession,
        {CACHED_PLAN_PARTITIONING_KEY: str(not keep_partitioning).lower()},
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


class ScratchFolder(ManagedFolder):
    """A new subdirectory of the checkpoint directory, for intermediate results that survive executor loss.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        )
        self._spark = spark

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read the result back.

        This gives Spark accurate size statistics for joins: it broadcasts the data if it is below the
        broadcast threshold, and otherwise shuffles it and can split skewed partitions.
        """
        path = self.path(uuid.uuid4().hex)
        with session_defaults(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def make(self, name: str) -> str:
        """Create an empty subdirectory and return its path."""
        self._files.mkdirs(self._path(self.path(name)))
        return self.path(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this scratch directory."""
        if not self._files.rename(
            self._path(self.path(name)), self._path(self.path(new_name))
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.location}")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory. Files are deleted on application exit."""
    scratch = ScratchFolder(rows.sparkSession)
    try:
        return scratch.store(rows)
    finally:
        scratch.remove_at_exit()
