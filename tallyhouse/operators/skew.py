"""Data skew mitigation: shuffle partition sizing, skew-aware joins, and rebalancing before writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    grouping,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.quoting import quoted, unique_column_name
from tallyhouse.session import shuffle_partitions

PROBE_FRACTION = 0.001
MIN_PROBE_HITS = 10
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_ROWS = 200_000
PARTITION_BYTES = 32 * 2**20
MAX_PARTITION_BYTES = 128 * 2**20
# By default, Spark streams shuffle output to disk up to this many partitions. Above it, each map task buffers output.
MAX_STREAMED_PARTITIONS = 200
FIELD_BYTES = 8
VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the shuffle partition count that keeps the average uncompressed size within ``PARTITION_BYTES``.

    Partitions grow to ``MAX_PARTITION_BYTES`` before their count exceeds ``MAX_STREAMED_PARTITIONS``. The
    data is measured in one pass, because compressed file size is a poor predictor of uncompressed size.
    """
    var_cols = [
        F.col(quoted(name))
        for name, dtype in rows.dtypes
        if dtype.startswith(VARIABLE_WIDTH_TYPES)
    ]
    count, *lengths = rows.agg(
        F.count("*"), *[F.sum(octet_length(col.cast("string"))) for col in var_cols]
    ).first()
    size_bytes = count * FIELD_BYTES * (len(rows.columns) + 1) + sum(
        length or 0 for length in lengths
    )
    return max(
        min(size_bytes // PARTITION_BYTES + 1, MAX_STREAMED_PARTITIONS),
        size_bytes // MAX_PARTITION_BYTES + 1,
    )


def hot_keys(rows: DataFrame, key: str, num_partitions: int | None = None) -> list:
    """Return the keys, including null, that each have more rows than an average shuffle partition.

    Frequencies are estimated from a small sample of the key column. The estimate only selects the
    join or aggregation strategy, so an error affects performance but never correctness.
    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    num_partitions = num_partitions or shuffle_partitions(rows.sparkSession)
    sample = rows.select(key).sample(fraction=PROBE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("hits"), grouping(key).alias("is_total")
    )
    frequent = counts.filter(F.col("hits") >= MIN_PROBE_HITS).orderBy(
        desc("is_total"), desc("hits")
    )
    top_counts = frequent.limit(MAX_HOT_KEYS + 1).collect()
    return [
        row[key]
        for row in top_counts[1:]
        if row.hits * num_partitions > top_counts[0].hits
    ]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: Sequence, how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware inner or left join to ``lookup``, which must have at most one row per join key.

    Lookup rows for the ``hot`` keys are broadcast, so rows with those keys are not shuffled.
    All other rows use a regular join. Both inputs are read twice, so this suits plain
    scans; for computed inputs use ``salted_join``.
    """
    if not hot:
        return rows.join(lookup, key, how)
    hot_values = [value for value in hot if value is not None]
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_values)
    hot_joined = rows.filter(is_hot).join(
        broadcast(lookup.filter(F.col(key).isin(hot_values))), key, how
    )
    return rows.filter(~is_hot).join(lookup, key, how).unionByName(hot_joined)


def build_lookup_join_sql(rows: str, lookup: str, key: str) -> str:
    """Build the SQL equivalent of an inner ``lookup_join`` for use in views. Hot keys are sampled on every read."""
    return f"""
        WITH hot AS (
            SELECT {key}, count(*) AS hits FROM {rows} TABLESAMPLE ({100 * PROBE_FRACTION} PERCENT) REPEATABLE (0)
            GROUP BY {key} HAVING hits >= {MIN_PROBE_HITS} ORDER BY hits DESC, {key} LIMIT {MAX_HOT_KEYS}
        ),
        hot_lookup AS (SELECT /*+ BROADCAST(hot) */ * FROM {lookup} SEMI JOIN hot USING ({key})),
        other_rows AS (SELECT /*+ BROADCAST(hot) */ * FROM {rows} ANTI JOIN hot USING ({key}))
        SELECT * FROM other_rows JOIN {lookup} USING ({key})
        UNION ALL
        SELECT /*+ BROADCAST(hot_lookup) */ * FROM {rows} JOIN hot_lookup USING ({key})"""


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: Sequence, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting ``hot`` keys to spread them across tasks. Each input is computed once."""
    if not hot:
        return rows.join(lookup, key, how)
    num_salts = shuffle_partitions(rows.sparkSession)
    salt_col = unique_column_name("salt", rows, lookup)
    is_hot = F.col(key).isin([value for value in hot if value is not None])
    salted = rows.withColumn(
        salt_col,
        when(is_hot | F.col(key).isNull(), row_salt(rows, num_salts)).otherwise(0),
    )
    replicas = lookup.withColumn(
        salt_col, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicas, [key, salt_col], how).drop(salt_col)


def row_salt(rows: DataFrame, num_salts: int) -> Column:
    """Hash each row's values to a salt in ``[0, num_salts)``, so that salting is deterministic across task retries."""
    return pmod(
        xxhash64(*[quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype]),
        num_salts,
    )


def is_broadcastable(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether a narrow, materialized table is within the broadcast row limit."""
    return df.count() <= (max_rows or MAX_BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the broadcast row limit."""
    return broadcast(df) if is_broadcastable(df) else df


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join to a narrow, materialized table, broadcasting it if small enough and otherwise salting the hot keys."""
    if is_broadcastable(lookup, max_rows):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, hot_keys(rows, key), how)


def rebalance(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing one small file per scan task."""
    return rows.hint("rebalance", *columns)
