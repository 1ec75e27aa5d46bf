"""Spark catalog entries that expose published tables and views to SQL users."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.quoting import quoted, sql_string_literal
from tallyhouse.sinks.loads import DELETE, MERGE, TableDefinition, Load


class CatalogEntry:
    """A table or view name in a database. Tables are external, so changing the entry never touches data."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.name = f"{quoted(database)}.{quoted(name)}"
        self._loads_name = f"{quoted(database)}.{quoted(f'{name}__loads')}"

    def kind(self) -> str | None:
        """Return the table type (EXTERNAL or VIEW), or None if the name is not registered."""
        return self._kind(self.name)

    def require_not_managed(self) -> None:
        """Raise on a name conflict with a managed table, so that a write can fail before it starts."""
        for name in (self.name, self._loads_name):
            self._kind(name)

    def point_at_loads(self, loads: list[Load], definition: TableDefinition) -> None:
        """Register an external table for a single load, or a merge-on-read view for several."""
        if len(loads) == 1:
            self._point_at_folder(loads[0].path, definition)
            self._drop(self._loads_name)
            return
        self._register_loads(loads, definition)
        query = f"SELECT * EXCEPT (_load, _kind) FROM {self._loads_name} AS stored"
        if any(load.is_keyed for load in loads):
            changes_query = f"SELECT * FROM {self._loads_name} WHERE _kind IN ('{MERGE}', '{DELETE}')"
            query += f" ANTI JOIN ({changes_query}) AS changes ON {definition.superseded()} WHERE _kind <> '{DELETE}'"
        self.point_at_query(query, definition.description)

    def point_at_query(
        self, query: str, description: str = "", columns: str = ""
    ) -> None:
        """Register a permanent view, optionally with a parenthesized column list."""
        if self.kind() != "VIEW":
            self._drop(self.name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} {columns} COMMENT {sql_string_literal(description)} AS {query}"
        )

    def drop(self) -> None:
        """Drop the entry and its backing ``__loads`` table from the catalog."""
        self._drop(self.name)
        self._drop(self._loads_name)

    def _point_at_folder(self, path: str, definition: TableDefinition) -> None:
        # If the schema is unchanged, update the location in place so that the table stays
        # available to readers and keeps its metastore grants.
        if (
            self.kind() == "EXTERNAL"
            and self.spark.table(self.name).schema == definition.schema
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(path)}"
            )
            self.spark.sql(
                f"COMMENT ON TABLE {self.name} IS {sql_string_literal(definition.description)}"
            )
        else:
            self._drop(self.name)
            self.spark.catalog.createTable(
                self.name, path, "parquet", definition.schema, definition.description
            )
        cluster_spec = (
            f"({', '.join(map(quoted, definition.cluster_by))})"
            if definition.cluster_by
            else "NONE"
        )
        self.spark.sql(f"ALTER TABLE {self.name} CLUSTER BY {cluster_spec}")

    def _register_loads(self, loads: list[Load], definition: TableDefinition) -> None:
        """Maintain a table with one partition per load. Its comment records the base load and last minor compaction."""
        last_compaction = max(
            (load.number for load in loads if load.first < load.number),
            default=loads[0].number,
        )
        name = self._loads_name
        comment = f"Loads since {loads[0].path}, folded up to {last_compaction}"
        if (
            not self._kind(name)
            or self.spark.catalog.getTable(name).description != comment
        ):
            self._drop(name)
            empty_df = (
                self.spark.read.schema(definition.schema)
                .parquet(loads[0].path)
                .limit(0)
            )
            writer = empty_df.withColumns(
                {"_load": lit(0), "_kind": lit("")}
            ).write.partitionBy("_load", "_kind")
            writer.saveAsTable(
                name, "parquet", path=f"{loads[0].path}/_catalog/{uuid.uuid4().hex}"
            )
            self.spark.sql(f"COMMENT ON TABLE {name} IS {sql_string_literal(comment)}")
        partitions = [
            f"PARTITION (_load = {load.number}, _kind = '{load.kind}') LOCATION {sql_string_literal(load.path)}"
            for load in loads
        ]
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")

    def _kind(self, name: str) -> str | None:
        table_type = (
            self.spark.catalog.getTable(name).tableType
            if self.spark.catalog.tableExists(name)
            else None
        )
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is someone else's managed table, and replacing it would delete its files"
            )
        return table_type

    def _drop(self, name: str) -> None:
        if table_type := self._kind(name):
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
