"""The output target for jobs: a storage folder for table data and a catalog database for metadata."""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import Folder, get_checkpoint_dir
from tallyhouse.functions.quoting import quoted, sql_string_literal
from tallyhouse.sinks.catalog import CatalogEntry
from tallyhouse.sinks.table import Table

_RELATION_NAME = re.compile(r"[a-z][a-z0-9_]*")

# All warehouses in a session share one temp view namespace, so access from parallel jobs must be serialized.
_SESSION_VIEWS_LOCK = threading.Lock()


class Warehouse:
    """Tables stored under ``location``. If ``database`` is set, they can be queried as ``database.table``.

    Only the folder needs to persist: a later session can discover the tables without a metastore.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.database = database
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_string_literal(self.folder.location)}"
            )

    def table(self, name: str) -> Table:
        """Return a handle to a table, which need not exist yet. Names are case-insensitive."""
        name = name.lower()
        if not _RELATION_NAME.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a name of letters, digits and underscores"
            )
        entry = CatalogEntry(self.spark, self.database, name) if self.database else None
        return Table(self.spark, self.folder.path(name), entry)

    def tables(self) -> list[Table]:
        """Return the existing tables, sorted by name."""
        candidates = map(
            self.table, filter(_RELATION_NAME.fullmatch, self.folder.names())
        )
        return [table for table in candidates if table.exists()]

    def publish_view(
        self, name: str, query: DataFrame | str, columns: str = ""
    ) -> DataFrame:
        """Register a query as a view and return a DataFrame that reads from it.

        A DataFrame becomes a temp view. A SQL string becomes a permanent view in the database,
        with ``columns`` as its column list. Replaces an existing view, but never a table.
        """
        table = self.table(name)
        if table.exists() or (table.entry and table.entry.kind() == "EXTERNAL"):
            raise ValueError(
                f"{name} is a table; drop it before publishing a view of that name"
            )
        if isinstance(query, str):
            if not table.entry:
                raise ValueError("A lasting view needs a warehouse with a database")
            table.entry.point_at_query(query, columns=columns)
            return self.spark.table(table.entry.name)
        with _SESSION_VIEWS_LOCK:
            query.createOrReplaceTempView(table.name)
            return self.spark.table(table.name)


# A job's output target: a warehouse, its location, or None for a new scratch warehouse.
Target = Warehouse | str | None


def open_target(spark: SparkSession, target: Target) -> Warehouse:
    """Resolve ``target`` to a warehouse.

    A location gets a database named after its folder. A scratch warehouse is created under the shared
    checkpoint directory and has no database, so it leaves nothing behind in the metastore.
    """
    if isinstance(target, Warehouse):
        return target
    if target is None:
        return Warehouse(spark, f"{get_checkpoint_dir(spark)}/trial-{uuid.uuid4().hex}")
    return Warehouse(
        spark, target, re.sub(r"[^0-9A-Za-z]", "_", Folder(spark, target).name)
    )
