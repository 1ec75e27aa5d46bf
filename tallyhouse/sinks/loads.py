"""Storage layout of a table's load folders.

Parquet files are immutable, so every write (a "load") goes to a new numbered folder::

    customers/00000001-full/
    customers/00000002-merge-2024-03-27/
    customers/00000003-merge-2024-03-28/
    customers/00000004-merge_from_00000002/

A load is committed once Spark writes ``_SUCCESS`` to its folder. A failed write therefore has no
effect, and the run id in the folder name is committed atomically with the rows. A load with
``_from_`` in its name is a minor compaction: it replaces all loads from that number up to its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.folders import Folder, ManagedFolder
from tallyhouse.functions.quoting import quoted

FULL, EMPTY, APPEND, MERGE, DELETE, DROP = KINDS = (
    "full",
    "empty",
    "append",
    "merge",
    "delete",
    "drop",
)

# SQL expression that extracts a row's load number from its file path.
LOAD_NUMBER = "CAST(left(substring_index(_metadata.file_path, '/', -2), 8) AS INT)"

_FOLDER_NAME = re.compile(
    rf"(\d{{8}})-({'|'.join(KINDS)})(?:_from_(\d{{8}}))?(?:-([\w.-]+))?", re.ASCII
)

# Paths of the loads written by this process, which are the only ones it may delete.
_OWN_LOADS: set[str] = set()


@dataclass(frozen=True)
class TableDefinition:
    """Table metadata stored with each load. Column tags are part of the schema."""

    schema: StructType
    description: str = ""
    cluster_by: Sequence[str] = ()
    key: Sequence[str] = ()
    nulls_match: bool = False

    def same_key(self) -> str:
        """Return the SQL condition that joins ``stored`` to ``changes`` on the key columns."""
        operator = "<=>" if self.nulls_match else "="
        return " AND ".join(
            f"stored.{name} {operator} changes.{name}" for name in map(quoted, self.key)
        )

    def superseded(self) -> str:
        """Return the ``same_key`` condition, restricted to changes from a later ``_load``."""
        return f"{self.same_key()} AND stored._load < changes._load"


@dataclass(frozen=True)
class Load:
    """A single write to a table, parsed from its folder name."""

    folder: str
    path: str
    number: int
    kind: str
    first: int
    run_id: str | None

    @property
    def is_keyed(self) -> bool:
        """Whether the load supersedes earlier rows with matching keys."""
        return self.kind in (MERGE, DELETE)


class LoadFolders(Folder):
    """A table's root folder, with one subfolder per load."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._spark = spark
        self._listing: list[Load] | None = None
        # Committed loads are immutable, so their status and size are safe to cache.
        self._finished: set[str] = set()
        self._sizes: dict[str, int] = {}

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the folder listing for the duration of the block. Assumes no concurrent writers."""
        if self._listing is not None:
            yield
            return
        self._listing = self.begun()
        try:
            yield
        finally:
            self._listing = None

    def begun(self) -> list[Load]:
        """Return all loads, committed or not, newest first."""
        if (listing := self._listing) is not None:
            return listing
        return [
            self._load(match)
            for match in map(_FOLDER_NAME.fullmatch, reversed(self.names()))
            if match
        ]

    def current(self, writes_ago: int = 0) -> list[Load]:
        """Return the committed loads from the last full or empty one, oldest first, except those replaced by compaction."""
        loads = []
        for load in self.begun()[writes_ago:]:
            if (loads and load.number >= loads[0].first) or not self._is_finished(load):
                continue
            if load.kind != DROP:
                loads.insert(0, load)
            if load.kind in (FULL, EMPTY, DROP):
                break
        return loads

    def superseded(self, writes_ago: int = 0) -> list[Load]:
        """Return the loads whose files the table no longer reads, excluding any that may still be in progress."""
        all_loads = self.begun()[writes_ago:]
        current_loads = set(self.current(writes_ago))
        last_commit = next(
            (load.number for load in all_loads if self._is_finished(load)), 0
        )
        return [
            load
            for load in all_loads
            if load.number < last_commit
            and load.kind != DROP
            and load not in current_loads
        ]

    def last_drop(self) -> int:
        """Return the number of the load that last dropped the table, or 0 if there is none."""
        return next(
            (
                load.number
                for load in self.begun()
                if load.kind == DROP and self._is_finished(load)
            ),
            0,
        )

    def of_run(self, run_id: str) -> Load | None:
        """Return the run's first committed, unexpired load since the last drop, if any."""
        loads = [
            load
            for load in reversed(self.begun())
            if load.run_id == run_id and self._is_finished(load)
        ]
        return next((load for load in loads if load.number > self.last_drop()), None)

    def has_run(self, run_id: str) -> bool:
        return self.of_run(run_id) is not None or self._expired_runs().has(
            f"run-{run_id}"
        )

    def run_ids(self) -> set[str]:
        """Return the ids of all runs committed since the last drop."""
        return self._runs_of(self.begun()) | {
            name.removeprefix("run-") for name in self._expired_runs().names()
        }

    def definition(self, load: Load) -> TableDefinition:
        """Read the table definition as of the given load."""
        metadata = json.loads(self.read_text(f"{load.folder}/_definition.json"))
        return TableDefinition(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def bytes_in(self, load: Load) -> int:
        if load.folder not in self._sizes:
            self._sizes[load.folder] = self.size(load.folder)
        return self._sizes[load.folder]

    def write(
        self,
        kind: str,
        rows: DataFrame | None,
        definition: TableDefinition,
        run_id: str | None,
        compacted_from: int | None = None,
    ) -> None:
        """Write a load, or a minor compaction starting at ``compacted_from``. No Spark job runs if ``rows`` is None."""
        load_number = max((load.number for load in self.begun()), default=0) + 1
        folder = f"{load_number:08d}-{kind}" + (
            f"_from_{compacted_from:08d}" if compacted_from else ""
        )
        folder += "" if run_id is None else f"-{run_id}"
        if not (match := _FOLDER_NAME.fullmatch(folder)):
            raise ValueError(
                f"Run id {run_id!r} may hold only letters, digits, '.', '-' and '_'"
            )
        metadata = vars(definition) | {
            "schema": definition.schema.toNullable().jsonValue()
        }
        self.create_text(f"{folder}/_definition.json", json.dumps(metadata))
        _OWN_LOADS.add(self.path(folder))
        if self._listing is not None:
            self._listing = [self._load(match), *self._listing]
        if rows is None:
            self.create_text(f"{folder}/_SUCCESS", "")
        else:
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.mode("append").parquet(self.path(folder))

    def expire(self, writes_ago: int = 0) -> list[Load]:
        """Write run markers for all superseded loads, delete the loads this process wrote, and return the rest."""
        superseded_loads = self.superseded(writes_ago)
        run_markers = self._expired_runs()
        for run_id in self._runs_of(superseded_loads):
            if not run_markers.has(f"run-{run_id}"):
                run_markers.create_text(f"run-{run_id}", "")
        for load in superseded_loads:
            if load.path in _OWN_LOADS:
                ManagedFolder(self._spark, load.path).remove()
                _OWN_LOADS.discard(load.path)
        return self.superseded(writes_ago)

    def _load(self, match: re.Match) -> Load:
        return Load(
            match[0],
            self.path(match[0]),
            int(match[1]),
            match[2],
            int(match[3] or match[1]),
            match[4],
        )

    def _runs_of(self, loads: list[Load]) -> set[str]:
        last_drop = self.last_drop()
        return {
            load.run_id
            for load in loads
            if load.run_id and load.number > last_drop and self._is_finished(load)
        }

    def _expired_runs(self) -> Folder:
        """Return the folder of empty marker files, one per committed run whose load may have been deleted."""
        return Folder(self._spark, self.path(f"_runs-{self.last_drop()}"))

    def _is_finished(self, load: Load) -> bool:
        if load.folder not in self._finished and self.has(f"{load.folder}/_SUCCESS"):
            self._finished.add(load.folder)
        return load.folder in self._finished
