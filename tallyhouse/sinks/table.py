"""Overwrite, append, upsert and delete operations on a plain Parquet table.

Tables are merge-on-read: a read scans the last full load (the base) and all later loads (the
deltas), anti-joined with the keys of later merges and deletes. A merge therefore writes only its
batch, and the whole table is rewritten only once the deltas reach half the size of the base. Each
table supports one writer at a time, and only ``expire`` deletes files.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.contracts import enforce_schema
from tallyhouse.operators.ordering import cluster
from tallyhouse.sinks.catalog import CatalogEntry
from tallyhouse.sinks.loads import (
    APPEND,
    DELETE,
    DROP,
    EMPTY,
    FULL,
    LOAD_NUMBER,
    MERGE,
    TableDefinition,
    Load,
    LoadFolders,
)

# Major compaction: write a new full load once there are this many deltas and their total size
# reaches this fraction of the base load.
COMPACT_AFTER_LOADS = 10
COMPACTION_THRESHOLD = 0.5

# Minor compaction: until then, combine every 2 ** FOLD_BITS consecutive deltas of the same kind, and
# repeat on the results at each level. A table of n small loads is thus read from O(log n) folders.
FOLD_BITS = 4


class DuplicateKeyError(ValueError):
    """Raised when a batch contains a duplicate key, making the row to store ambiguous."""


def _with_cached_listing(method: Callable) -> Callable:
    @functools.wraps(method)
    def wrapper(table: Table, *args, **kwargs):
        with table.loads.listed_once():
            return method(table, *args, **kwargs)

    return wrapper


class Table:
    """A table in a ``Warehouse``. Writes with a ``run_id`` are idempotent: an already committed run is skipped."""

    def __init__(
        self, spark: SparkSession, location: str, entry: CatalogEntry | None = None
    ):
        self.spark = spark
        self.loads = LoadFolders(spark, location)
        self.name = self.loads.name
        self.entry = entry

    def exists(self) -> bool:
        return bool(self.loads.current())

    def has_run(self, run_id: str) -> bool:
        """Return whether a write with this run id has committed since the table was last dropped."""
        return self.loads.has_run(run_id)

    def run_ids(self) -> set[str]:
        """Return the ids of all runs committed since the table was last dropped."""
        return self.loads.run_ids()

    def definition(self) -> TableDefinition:
        """Return the table's schema, tags, description and keys without scanning any data."""
        return self._state()[1]

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        loads, definition = self._state()
        keyed_loads = [load for load in loads if load.is_keyed]
        if not keyed_loads:
            return self._scan(loads, definition)
        base_load, *deltas = [load for load in loads if load.kind != DELETE]
        df = self._surviving([base_load], keyed_loads, definition)
        if earlier_deltas := [
            load for load in deltas if load.number < keyed_loads[-1].number
        ]:
            df = df.union(self._surviving(earlier_deltas, keyed_loads, definition))
        if latest_deltas := deltas[len(earlier_deltas) :]:
            df = df.union(self._scan(latest_deltas, definition))
        return df

    def read_run(self, run_id: str) -> DataFrame:
        """Return the rows written by a committed run."""
        load = self.loads.of_run(run_id)
        if load is None:
            raise KeyError(f"{self.name} has no finished run {run_id}")
        return self._scan([load], self.loads.definition(load))

    def read_files(self) -> DataFrame:
        """Return the rows in all of the table's data files, including superseded ones."""
        return self._scan(self.loads.begun(), self.definition())

    @_with_cached_listing
    def create_if_missing(
        self, schema: StructType, description: str = "", cluster_by: Sequence[str] = ()
    ) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._write(EMPTY, None, TableDefinition(schema, description, cluster_by))
        return self

    @_with_cached_listing
    def replace(
        self,
        df: DataFrame,
        *,
        description: str = "",
        cluster_by: Sequence[str] = (),
        already_clustered: bool = False,
        run_id: str | None = None,
    ) -> Table:
        """Overwrite the table with ``df``, which may read from it. Any view of the same name is replaced.

        With ``cluster_by``, files are sorted and cover non-overlapping ranges of those columns, so
        a filter on them skips most files.
        """
        if not self._resumes(run_id):
            if cluster_by and not already_clustered:
                df = cluster(df, cluster_by)
            self._write(
                FULL, df, TableDefinition(df.schema, description, cluster_by), run_id
            )
        return self

    def append(self, df: DataFrame, *, run_id: str | None = None) -> Table:
        """Append rows, creating the table if it does not exist."""
        return self._add(APPEND, df, run_id)

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        *,
        nulls_match: bool = False,
        unique: bool = False,
        run_id: str | None = None,
    ) -> Table:
        """Upsert ``df`` on ``key_columns``, creating the table if it does not exist.

        Null keys never match, so their rows are always inserted, unless ``nulls_match`` is set.
        Duplicate keys in the batch raise ``DuplicateKeyError``. That check costs an extra pass over
        the batch; set ``unique`` to skip it when the keys are known to be unique.
        """
        self._require_columns(key_columns, df.columns)
        if not unique:
            keyed_df = (
                df if nulls_match else df.dropna(subset=list(map(quoted, key_columns)))
            )
            if (
                duplicate := keyed_df.groupBy(struct(*map(quoted, key_columns)))
                .count()
                .filter("count > 1")
                .first()
            ):
                raise DuplicateKeyError(
                    f"The batch for {self.name} holds {duplicate[0].asDict()} {duplicate[1]} times"
                )
        return self._add(MERGE, df, run_id, key_columns, nulls_match)

    @_with_cached_listing
    def delete_keys(self, keys_df: DataFrame, *, nulls_match: bool = False) -> Table:
        """Delete the rows that match a row of ``keys_df`` on all of its columns.

        Only tombstones are written. ``compact`` removes the rows from the current files, and ``expire`` from storage.
        """
        definition = self._keyed_by(keys_df.columns, nulls_match)
        if self.loads.current()[-1].kind != EMPTY:
            key_schema = StructType(
                [definition.schema[name] for name in keys_df.columns]
            )
            self._write(DELETE, enforce_schema(keys_df, key_schema), definition)
        return self

    @_with_cached_listing
    def delete_where(self, condition: Column) -> Table:
        """Rewrite the table without the rows that match ``condition``. Rows where it is null are kept."""
        current_df = self.read()
        if not current_df.filter(condition).isEmpty():
            self._rewrite(current_df.filter(~coalesce(condition, lit(False))))
        return self

    @_with_cached_listing
    def truncate(self) -> Table:
        """Delete all rows, keeping the table definition."""
        self._write(EMPTY, None, self.definition())
        return self

    @_with_cached_listing
    def drop(self) -> None:
        """Drop the table, so the next write starts without its rows, tags and run ids."""
        if self.exists():
            self._write(DROP, None, self.definition())

    @_with_cached_listing
    def compact(self) -> Table:
        """Compact the base load and all deltas into a new full load."""
        loads = self.loads.current()
        if len(loads) > 1:
            self._rewrite(self.read(), loads[-1].run_id)
        return self

    def expire(self, writes_ago: int = 0) -> list[str]:
        """Delete the loads that neither the table nor its stream still reads, retaining all run ids.

        Only folders written by this process are deleted. Paths written by earlier processes are
        returned for external cleanup. DataFrames that were read more than ``writes_ago`` writes
        ago may become invalid.
        """
        state_prefix = f"{self.stream_checkpoint()}-"
        state_paths = [
            path
            for path in map(self.loads.path, self.loads.names())
            if path.startswith(state_prefix)
        ]
        folders = [self.loads, *(LoadFolders(self.spark, path) for path in state_paths)]
        self.publish()
        return [load.path for folder in folders for load in folder.expire(writes_ago)]

    def stream_checkpoint(self) -> str:
        """Return the checkpoint location of the stream that writes to this table. A drop resets the checkpoint."""
        return self.loads.path(f"stream-{self.loads.last_drop()}")

    def publish(self) -> None:
        """Register the current loads in the catalog as a table, or as a view while there are deltas."""
        if self.exists():
            self.spark.catalog.dropTempView(self.name)
            if self.entry:
                self.entry.point_at_loads(*self._state())
        elif self.entry:
            self.entry.drop()

    def _state(self) -> tuple[list[Load], TableDefinition]:
        loads = self.loads.current()
        if not loads:
            raise FileNotFoundError(f"There is no table at {self.loads.location}")
        return loads, self.loads.definition(loads[-1])

    def _scan(self, loads: list[Load], definition: TableDefinition) -> DataFrame:
        return self.spark.read.schema(definition.schema).parquet(
            *[load.path for load in loads]
        )

    def _surviving(
        self,
        older_loads: list[Load],
        keyed_loads: list[Load],
        definition: TableDefinition,
    ) -> DataFrame:
        """Return the rows of ``older_loads`` that are not superseded by a later load in ``keyed_loads``."""
        later_df = self._scan(
            [load for load in keyed_loads if load.number > older_loads[0].number],
            definition,
        )
        changes_df = later_df.selectExpr(
            *map(quoted, definition.key), f"{LOAD_NUMBER} AS _load"
        ).alias("changes")
        stored_df = (
            self._scan(older_loads, definition)
            .selectExpr("*", f"{LOAD_NUMBER} AS _load")
            .alias("stored")
        )
        join_condition = (
            definition.same_key() if len(older_loads) == 1 else definition.superseded()
        )
        return stored_df.join(changes_df, expr(join_condition), "left_anti").drop(
            "_load"
        )

    def _resumes(self, run_id: str | None) -> bool:
        """Return whether the run has already committed. If so, republish in case it stopped before publishing."""
        if run_id is None or not self.has_run(run_id):
            return False
        self.publish()
        return True

    @_with_cached_listing
    def _add(
        self,
        kind: str,
        df: DataFrame,
        run_id: str | None,
        key_columns: Sequence[str] = (),
        nulls_match: bool = False,
    ) -> Table:
        loads = self.loads.current()
        if not loads:
            return self.replace(df, run_id=run_id)
        if not self._resumes(run_id):
            definition = (
                self._keyed_by(key_columns, nulls_match)
                if kind == MERGE
                else self.definition()
            )
            df = enforce_schema(df, definition.schema)
            if loads[-1].kind == EMPTY:
                self._rewrite(df, run_id)
            else:
                self._write(kind, df, definition, run_id)
        return self

    def _keyed_by(
        self, key_columns: Sequence[str], nulls_match: bool
    ) -> TableDefinition:
        """Return the definition keyed on ``key_columns``, compacting first if existing deltas use a different key."""
        loads, current_definition = self._state()
        self._require_columns(key_columns, current_definition.schema.names)
        new_definition = dataclasses.replace(
            current_definition, key=list(key_columns), nulls_match=nulls_match
        )
        if new_definition != current_definition and any(
            load.is_keyed for load in loads
        ):
            self.compact()
        return new_definition

    def _require_columns(self, key_columns: Sequence[str], columns: list[str]) -> None:
        if not key_columns or not set(map(str.lower, key_columns)) <= set(
            map(str.lower, columns)
        ):
            raise ValueError(
                f"{list(key_columns)} is not a key of {self.name}, whose columns are {columns}"
            )

    def _rewrite(self, df: DataFrame, run_id: str | None = None) -> None:
        definition = self.definition()
        self._write(FULL, _apply_clustering(df, definition), definition, run_id)

    def _write(
        self,
        kind: str,
        df: DataFrame | None,
        definition: TableDefinition,
        run_id: str | None = None,
    ) -> None:
        if self.entry:
            self.entry.require_not_managed()
        self.loads.write(kind, df, definition, run_id)
        self.publish()
        if kind in (APPEND, MERGE, DELETE):
            if self._compaction_is_due():
                self.compact()
            while loads_to_compact := self._due_for_folding():
                self._fold(loads_to_compact, definition)

    def _compaction_is_due(self) -> bool:
        base_load, *deltas = self.loads.current()
        if len(deltas) < COMPACT_AFTER_LOADS:
            return False
        return sum(
            map(self.loads.bytes_in, deltas)
        ) >= COMPACTION_THRESHOLD * self.loads.bytes_in(base_load)

    def _due_for_folding(self) -> list[Load]:
        """Return the trailing deltas that are due for minor compaction, or an empty list if there are too few.

        Candidates have the same kind as the latest delta and the same or a lower compaction level.
        """

        def get_compaction_level(load: Load) -> int:
            return ((load.number - load.first + 1).bit_length() - 1) // FOLD_BITS

        def is_candidate(load: Load) -> bool:
            return load.kind == deltas[-1].kind and get_compaction_level(
                load
            ) <= get_compaction_level(deltas[-1])

        deltas = self.loads.current()[1:]
        candidates = list(takewhile(is_candidate, reversed(deltas)))[::-1]
        return candidates if len(candidates) >= 2 ** FOLD_BITS else []

    def _fold(self, loads: list[Load], definition: TableDefinition) -> None:
        *earlier_loads, last_load = loads
        if last_load.kind == MERGE:
            df = self._surviving(earlier_loads, loads, definition).union(
                self._scan([last_load], definition)
            )
        else:
            df = self._scan(loads, definition)
        self.loads.write(
            last_load.kind,
            _apply_clustering(df, definition),
            definition,
            last_load.run_id,
            loads[0].first,
        )
        self.publish()


def _apply_clustering(df: DataFrame, definition: TableDefinition) -> DataFrame:
    return cluster(df, definition.cluster_by) if definition.cluster_by else df
