"""Lossless candidate generation for the Jaccard join, without materializing pairs of shingle sets.

This is a prefix filter on *signatures*: pairs of adjacent tokens in a set's sorted token list, which
unrelated texts share far less often than single shingles. Each token missing from a matching set
invalidates two signatures, and each extra token invalidates one. A set of n tokens therefore loses at
most 2 (1 - t) n signatures against a match of similarity t, and any longer prefix contains shared ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    size,
    sort_array,
    struct,
)

from tallyhouse.folders import ScratchFolder
from tallyhouse.llm.shingle_order import combine_hashes
from tallyhouse.operators.skew import broadcast_or_salted_join


def prefix_signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Return a set's rarest signatures: the maximum number a matching set can lack, plus some extra."""
    max_missing = 2 * (100 - percent) * len(tokens) // 100
    n_extra = -(-len(tokens) * _extra_signatures_per_200_tokens(percent) // 200)
    prefix = tokens[: max_missing + n_extra]
    return combine_hashes(np.concatenate([tokens[-1:], prefix[:-1]]), prefix).view(
        np.int64
    )


def candidate_groups(
    sets: DataFrame, percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Return the sorted ``groups`` of each ``set_hash`` that may have a match. Similar sets share a group.

    Sets that share a signature form a group identified by their minimum hash, so near-duplicates
    end up in a few groups however many signatures they share. The extra signatures let each set
    skip its most frequent ones, so shared boilerplate alone does not make it a candidate.
    """
    postings = sets.select(
        "set_hash", "n_shingles", explode("signatures").alias("signature")
    )
    shared = postings.groupBy("signature").agg(
        count("*").alias("frequency"),
        F.min("set_hash").alias("group"),
        F.max("set_hash").alias("largest"),
    )
    shared = scratch.store(shared.filter("group != largest").drop("largest"))
    by_frequency_desc = sort_array(
        collect_set(struct("frequency", "signature", "group")), asc=False
    )
    ranked = (
        broadcast_or_salted_join(postings, shared, "signature")
        .groupBy("set_hash")
        .agg(
            by_frequency_desc["group"].alias("groups"),
            _min_shared_signatures(F.min("n_shingles"), percent).alias("sure"),
        )
    )
    groups = array_distinct(F.slice("groups", col("sure"), size("groups")))
    members = scratch.store(
        ranked.filter(size("groups") >= col("sure")).select(
            "set_hash", groups.alias("groups")
        )
    )
    return _merge_groups(members)


def _merge_groups(members: DataFrame) -> DataFrame:
    """Merge each group into the lowest group of the set whose hash identifies it.

    The groups of many near-duplicates contain mostly the same sets, so they collapse into one. Only
    one hop is followed, because the transitive closure could merge a whole corpus into one group.
    """
    parents = members.select(
        col("set_hash").alias("group"), array_min("groups").alias("home")
    )
    joined = broadcast_or_salted_join(
        members.select("set_hash", explode("groups").alias("group")),
        parents,
        "group",
        "left",
    )
    return joined.groupBy("set_hash").agg(
        sort_array(collect_set(coalesce("home", "group"))).alias("groups")
    )


def _extra_signatures_per_200_tokens(percent: int) -> int:
    """Return the extra signatures per 200 tokens. This must not exceed the number shared with any match."""
    return max(1, min(100 - percent, 4 * percent - 200))


def _min_shared_signatures(n_shingles: Column, percent: int) -> Column:
    """Return the minimum prefix overlap with any match: the extra signatures of the smallest possible match."""
    min_match_size = ceil(n_shingles * percent / 100)
    return ceil(min_match_size * _extra_signatures_per_200_tokens(percent) / 200).cast(
        "int"
    )
