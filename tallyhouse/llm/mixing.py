"""Weighted mixing of data sources by deterministic hash-threshold sampling.

Each document has a fixed hash. A source is repeated for as many full epochs as its target allows, and
the remainder is sampled up to the hash at which the target is reached. That threshold comes from a
histogram of word counts by hash bucket, in which only the boundary bucket is refined, so documents are
never sorted and texts are only filtered. The thresholds of different budgets are nested: the mix for
a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    least,
    lit,
    md5,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.folders import ScratchFolder, store
from tallyhouse.functions.quoting import unique_column_name
from tallyhouse.llm.columns import (
    WORD_PATTERN,
    find_all_matches,
    or_empty,
    flatten_struct,
)
from tallyhouse.operators.skew import broadcast_or_salted_join

HASH_BITS = 60
BUCKET_BITS = 12


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources get weight 0 and are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def mix_sources(
    docs: DataFrame, weight: Column, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Add each row's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``budget`` times the total word count is allocated to the sources by weight. Each source is capped
    at ``max_epochs`` epochs, and any excess is redistributed to the others by weight. Documents are
    never split, so a source misses its target by at most half of the document at its threshold.

    A null source is treated like any other, a null text has size 0, and rows that share an id are
    sampled together. The result depends on ``seed`` but not on partitioning.

    Empty input returns no rows. Existing columns with the same names as the added ones are replaced.
    """
    return apply_mix(docs, plan_mix(docs, weight, [budget], max_epochs, seed), budget)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``target``, full ``epochs`` and partial-epoch hash ``threshold`` per source and budget."""
    sizes = docs.select(
        "source",
        _source_key().alias("source_key"),
        _sampling_hash(lit(seed)).alias("hash"),
        _word_count(),
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        sizes = scratch.store(sizes)
        sources = sizes.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
        targets = scratch.store(
            _allocate_budgets(sources.withColumn("weight", weight), budgets, max_epochs)
        )
        plan = targets.join(
            _find_hash_thresholds(sizes.filter("size > 0"), targets, scratch),
            ["source_key", "budget"],
            "left",
        )
        return store(
            plan.drop("wanted").fillna({"threshold": 0}).withColumn("seed", lit(seed))
        )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add the columns of ``mix_sources`` for one of a plan's budgets."""
    key_col = unique_column_name("key", docs)
    struct_col = unique_column_name("record", docs)
    plan_fields = struct("source_size", "target", "epochs", "threshold", "seed")
    budget_plan = plan.filter(col("budget") == budget).select(
        col("source_key").alias(key_col), plan_fields.alias(struct_col)
    )
    allocation = col(struct_col)
    copies = allocation["epochs"] + (
        _sampling_hash(allocation["seed"]) < allocation["threshold"]
    ).cast("long")
    output_fields = struct(
        _word_count(),
        *[allocation[name].alias(name) for name in ("source_size", "target")],
        copies.alias("copies"),
    )
    joined = broadcast_or_salted_join(
        docs.withColumn(key_col, _source_key()), budget_plan, key_col, "left"
    )
    return flatten_struct(
        joined.withColumn(struct_col, output_fields).drop(key_col), struct_col
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed.withColumn("epoch", explode(epochs))


def _word_count() -> Column:
    return size(find_all_matches(or_empty(), WORD_PATTERN)).cast("long").alias("size")


def _source_key() -> Column:
    """Hash the source into a non-null join key of bounded length."""
    return or_empty(md5(col("source").cast("string")))


def _sampling_hash(seed: Column) -> Column:
    """Hash the id, so that cleaning a text does not change the mix. Fall back to the text if the id is null."""
    text = when(col("doc_id").isNull(), col("text"))
    return shiftrightunsigned(
        xxhash64(seed.cast("long"), "doc_id", text), 64 - HASH_BITS
    )


def _allocate_budgets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute targets with the water-filling algorithm, using window functions over one row per source.

    Sources reach their cap in order of cap per unit weight. For each source, assuming all earlier ones
    are capped, the remaining budget gives a level per unit weight. The highest level is the solution.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    budget_window = Window.partitionBy("budget")
    running_window = budget_window.orderBy(try_divide(cap, weight), "source_key")
    remaining = col("budget") * F.sum("source_size").over(budget_window) - (
        F.sum(cap).over(running_window) - cap
    )
    level = try_divide(
        remaining,
        F.sum(weight).over(budget_window)
        - (F.sum(weight).over(running_window) - weight),
    )
    levels = sources.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in budgets})))
    )
    levels = levels.withColumn("level", coalesce(level, lit(0.0)))
    targets = levels.withColumn(
        "target", least(cap, weight * F.max("level").over(budget_window))
    ).drop("level")
    target_words = "bigint(round(target))"
    source_size = "greatest(source_size, 1)"
    return targets.selectExpr(
        "*",
        f"{target_words} DIV {source_size} AS epochs",
        f"{target_words} % {source_size} AS wanted",
    )


def _find_hash_thresholds(
    sizes: DataFrame, targets: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Refine each boundary bucket down to a single hash, which is included if that is closer to the target."""
    pending = targets.select("source_key", "budget", "wanted", lit(0).alias("boundary"))
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket_rows = broadcast_or_salted_join(sizes, pending, "source_key")
        bucket_rows = bucket_rows.filter(
            shiftright("hash", shift + BUCKET_BITS) == col("boundary")
        )
        histogram = bucket_rows.groupBy(
            "source_key",
            "budget",
            "wanted",
            shiftright("hash", shift).alias("boundary"),
        ).agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source_key", "budget").orderBy("boundary")
        ) - col("words")
        boundaries = histogram.withColumn(
            "wanted", col("wanted") - preceding_words
        ).filter("0 <= wanted AND wanted < words")
        boundaries = scratch.store(boundaries)
        resolved.append(boundaries.filter("lowest = highest"))
        pending = boundaries.filter("lowest < highest")
        if pending.isEmpty():
            break
    threshold = col("lowest") + (2 * col("wanted") >= col("words")).cast("long")
    return reduce(DataFrame.union, resolved).select(
        "source_key", "budget", threshold.alias("threshold")
    )
