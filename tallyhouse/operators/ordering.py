"""Sorting, row numbering and lead operations that avoid shuffling a whole table or a hot key to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.folders import checkpoint
from tallyhouse.session import shuffle_partitions

MAX_BROADCAST_FILES = 200_000
MAX_QUANTILE_BLOCKS = 4_000


def cluster(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort within and across partitions by ``keys``, ascending with nulls last.

    Ties are broken by input partition ID, so a heavily skewed value is spread over adjacent
    partitions. Unlike a random salt, this tiebreaker is deterministic across task retries.
    """
    sort_order = [col(key).asc_nulls_last() for key in keys]
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_order, "_origin")
        .sortWithinPartitions(*sort_order)
        .drop("_origin")
    )


def compute_block_offsets(
    df: DataFrame, block_col: str, position_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``_offset`` that converts each block's consecutive positions into 1-based row numbers.

    Blocks are numbered in ascending order, and numbering restarts for each ``within`` group.
    The window runs over one aggregated row per block, not over the input rows.
    """
    sizes = df.groupBy(*within, block_col).agg(
        count("*").alias("size"), F.min(position_col).alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*within).orderBy(block_col)
    ) - col("size")
    return sizes.select(
        *within, block_col, (rows_before - col("first") + 1).alias("_offset")
    )


def add_row_numbers(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add global 1-based row numbers ordered by ``keys``. The result is clustered by ``keys``."""
    indexed = checkpoint(
        cluster(df, keys).withColumns(
            {"_block": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return _add_offsets(
        indexed,
        broadcast(compute_block_offsets(indexed, "_block", "_position")),
        output_col,
    )


def add_file_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a Parquet folder scan, ordered by file name and then by row index."""
    indexed = df.withColumns(
        {"_block": col("_metadata.file_name"), "_position": col("_metadata.row_index")}
    )
    offsets = compute_block_offsets(indexed, "_block", "_position")
    if len(df.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    return _add_offsets(indexed, offsets, output_col)


def _add_offsets(indexed: DataFrame, offsets: DataFrame, output_col: str) -> DataFrame:
    numbered = indexed.join(offsets, "_block").withColumn(
        output_col, col("_position") + col("_offset")
    )
    return numbered.drop("_block", "_position", "_offset")


def with_quantile_block(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Bucket a non-null numeric ``value`` into ascending quantile blocks of roughly equal row count.

    There is up to one block per shuffle partition. Estimating the quantiles costs one pass over ``value``.
    """
    num_blocks = min(shuffle_partitions(df.sparkSession), MAX_QUANTILE_BLOCKS)
    df = df.withColumn("_value", value.cast("double"))
    quantiles = df.approxQuantile(
        "_value", [i / num_blocks for i in range(num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return (
        Bucketizer(splits=splits, inputCol="_value", outputCol=output_col)
        .transform(df)
        .drop("_value")
    )


def with_next_value(
    df: DataFrame, key: str, block_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next greater ``value_col`` within each key, or null for the maximum. Values must be distinct per key.

    ``block_col`` must be non-decreasing in ``value_col``. The lead window is partitioned by key and block,
    so a hot key is spread across tasks, and the last row of a block takes the first value of the next.
    """
    block_starts = df.groupBy(key, block_col).agg(F.min(value_col).alias("start"))
    next_block_starts = block_starts.select(
        key,
        block_col,
        lead("start")
        .over(Window.partitionBy(key).orderBy(block_col))
        .alias("_following"),
    ).filter(col("_following").isNotNull())
    next_in_block = lead(value_col).over(
        Window.partitionBy(key, block_col).orderBy(value_col)
    )
    joined = df.join(next_block_starts, [key, block_col], "left")
    return joined.withColumn(output_col, coalesce(next_in_block, "_following")).drop(
        "_following"
    )
