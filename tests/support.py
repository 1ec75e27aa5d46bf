"""Helpers for comparing DataFrames with expected rows and with DuckDB."""

import io
import math
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_arrow_table(rows, ddl_or_table):
    """Build an Arrow table from tuples. ``ddl_or_table`` is a DDL schema or the name of a raw table."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(ddl_or_table, ddl_or_table))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, rows, ddl_or_table):
    return spark.createDataFrame(
        create_arrow_table(rows, ddl_or_table), SCHEMAS.get(ddl_or_table, ddl_or_table)
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def connect(folder):
    """Open a DuckDB connection with each Parquet table in ``folder`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(folder, sql):
    return connect(folder).sql(sql).fetchall()


def assert_matches_sql(result_df, folder, sql):
    """Assert that column names, types and rows match a DuckDB query, ignoring row order and float rounding."""
    column_info = query(folder, f"DESCRIBE {sql}")
    assert result_df.dtypes == [
        (name, DUCKDB_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in column_info
    ]
    assert_same_rows(result_df.collect(), query(folder, sql))


def assert_same_rows(actual, expected):
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_spark_jobs(spark, action):
    """Call ``action`` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that is incremented for each row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def inject_failure_once(monkeypatch, target_class, method_name, when):
    """Patch a method to raise instead of running on the first call for which ``when(self)`` is true."""
    original = getattr(target_class, method_name)
    failures = []

    def fail_once(self, *args, **kwargs):
        if not failures and when(self):
            failures.append(True)
            raise RuntimeError("made-up crash")
        return original(self, *args, **kwargs)

    monkeypatch.setattr(target_class, method_name, fail_once)
