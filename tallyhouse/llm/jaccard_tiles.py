"""Candidate verification: count set overlaps per fragment and sum them per pair.

Each candidate group is partitioned into blocks, and each pair of blocks forms a *tile*. A task holds
one fragment of one tile, so its memory is bounded regardless of group or text size. A tile outputs a
spanning forest of its links and a link count per set, rather than the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.folders import ScratchFolder
from tallyhouse.llm.components import connected_components
from tallyhouse.operators.skew import broadcast_or_salted_join

BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
TOKENS_AT_ONCE = 2048
TILE = ("group", "low", "high")


def all_links(
    candidates: DataFrame, segments: DataFrame, percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Return, for every tile, each linked ``node``, its local ``root`` and its linked row count ``n_links``."""
    return _compare_blocks(
        _pair_with_all_blocks(assign_blocks(_explode_memberships(candidates), scratch)),
        segments,
        percent,
        scratch,
    )


def connecting_links(
    candidates: DataFrame, segments: DataFrame, percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Return enough of ``all_links`` to give the same components, in linear time per group of near-duplicates.

    Each block is first compared only with itself and its neighbours in a binary tree of blocks. Sets that
    end up in the group's largest component are marked ``settled``: the second pass compares them with all
    remaining sets, but not with each other.
    """
    assignments = scratch.store(
        assign_blocks(_explode_memberships(candidates), scratch)
    )
    tree_neighbours = expr(
        "array(floor((block - 1) / 2), block, 2 * block + 1, 2 * block + 2)"
    )
    first_pass_blocks = F.filter(
        tree_neighbours, lambda block: block.between(0, col("n_others") - 1)
    )
    links = _compare_blocks(
        assignments.withColumn("others", first_pass_blocks), segments, percent, scratch
    )
    pending = assignments.filter("n_others > 2")
    if pending.isEmpty():
        return links
    with_roots = pending.join(
        connected_components(links.select("node", "root"), scratch), "node", "left"
    )
    with_roots = scratch.store(with_roots.withColumn("root", coalesce("root", "node")))
    largest = (
        with_roots.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(max_by("root", "count").alias("largest"))
    )
    members = broadcast_or_salted_join(
        with_roots, scratch.store(largest), "group"
    ).withColumn("settled", expr("root = largest"))
    return links.union(
        _compare_blocks(
            _pair_with_all_blocks(assign_blocks(members, scratch)),
            segments,
            percent,
            scratch,
        )
    )


def assign_blocks(members: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Assign each group member a ``block`` by hash, with ``settled`` members in the last blocks.

    Each member must be compared with the first ``n_others`` blocks of its group.
    """

    def count_blocks(condition: Column) -> Column:
        total_shingles = F.sum(when(condition, col("n_shingles")))
        return ceil(
            greatest(count_if(condition) / BLOCK_SETS, total_shingles / BLOCK_SHINGLES)
        )

    settled = col("settled")
    n_open = col("n_open")
    n_settled = col("n_settled")
    sizes = members.groupBy("group").agg(
        count_blocks(~settled).alias("n_open"),
        count_blocks(settled).alias("n_settled"),
        count("*").alias("n_sets"),
    )
    assignments = broadcast_or_salted_join(
        members, scratch.store(sizes.filter("n_sets > 1 AND n_open > 0")), "group"
    )
    node_hash = xxhash64("node")
    block = when(settled, n_open + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_open)
    )
    n_others = when(settled, n_open).otherwise(n_open + n_settled)
    assignments = assignments.withColumns({"block": block, "n_others": n_others})
    return assignments.drop("n_open", "n_settled", "n_sets")


def partial_overlaps(seats: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the ``sets`` and their pairwise ``overlaps`` per tile and fragment.

    ``seats`` holds the block assignments. Overlaps are packed into the smallest integer type that fits.
    """

    @arrow_udf("binary")
    def count_overlaps(blocks: pa.Array, tokens: pa.Array) -> pa.Array:
        matrices = (
            _intersection_sizes(
                [np.frombuffer(segment, np.uint64) for segment in tile_tokens.as_py()],
                block_ids.values.to_numpy(),
            )
            for block_ids, tile_tokens in zip(blocks, tokens)
        )
        return pa.array(
            [
                matrix.astype(np.min_scalar_type(matrix.max())).tobytes()
                for matrix in matrices
            ],
            pa.binary(),
        )

    tile_segments = (
        seats.join(segments, "node")
        .withColumn("other", explode("others"))
        .select(
            "group",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            struct("block", "node", "n_shingles", "copies", "earlier").alias("set"),
            posexplode("segments").alias("fragment", "tokens"),
        )
    )
    fragments = tile_segments.groupBy(*TILE, "fragment").agg(
        sort_array(collect_list(struct("set", "tokens"))).alias("members")
    )
    overlaps = count_overlaps(col("members.set.block"), col("members.tokens"))
    return fragments.select(
        *TILE, col("members.set").alias("sets"), overlaps.alias("overlaps")
    )


def link_similar_sets(partials: DataFrame, percent: int) -> DataFrame:
    """Sum the overlaps per pair and return each linked ``node``, its local ``root`` and ``n_links`` per tile."""
    tiles = partials.groupBy(*TILE).agg(
        first("sets").alias("sets"), collect_list("overlaps").alias("overlaps")
    )
    has_both_blocks = (col("low") == array_min("sets.block")) & (
        col("high") == array_max("sets.block")
    )
    return tiles.filter(has_both_blocks).mapInArrow(
        partial(_link_batches, percent=percent), "node long, root long, n_links long"
    )


def _explode_memberships(candidates: DataFrame) -> DataFrame:
    """Return one row per set and group, with the set's preceding groups in ``earlier``."""
    members = candidates.select("*", posexplode("groups").alias("place", "group"))
    earlier = F.slice("groups", 1, col("place")).alias("earlier")
    return members.select(
        "node", "n_shingles", "copies", "group", earlier, lit(False).alias("settled")
    )


def _pair_with_all_blocks(seats: DataFrame) -> DataFrame:
    return seats.withColumn("others", sequence(lit(0), col("n_others") - 1))


def _compare_blocks(
    seats: DataFrame, segments: DataFrame, percent: int, scratch: ScratchFolder
) -> DataFrame:
    return scratch.store(link_similar_sets(partial_overlaps(seats, segments), percent))


def _link_batches(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["sets"], batch["overlaps"])
        tile_links = [
            _link_tile(sets.values, overlaps.as_py(), percent)
            for sets, overlaps in tiles
        ]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*tile_links)],
            ["node", "root", "n_links"],
        )


def _link_tile(
    sets: pa.StructArray, partials: list[bytes], percent: int
) -> tuple[np.ndarray, ...]:
    blocks, nodes, sizes, copies = (
        sets.field(name).to_numpy()
        for name in ("block", "node", "n_shingles", "copies")
    )
    low, high = _split_tile_sides(blocks)
    overlap = np.zeros((len(low), len(high)), np.int64)
    for counts in partials:
        overlap += np.frombuffer(counts, f"u{len(counts) // overlap.size}").reshape(
            overlap.shape
        )
    is_similar = 100 * overlap >= percent * (sizes[low, None] + sizes[high] - overlap)
    # Two sets can share several groups. Count their link only in the first to avoid double counting.
    is_first_shared_group = (
        _intersection_sizes(
            [groups.values.to_numpy() for groups in sets.field("earlier")], blocks
        )
        == 0
    )
    rows, columns = np.nonzero(
        is_similar & is_first_shared_group & (low[:, None] < high)
    )
    a, b = low[rows], high[columns]
    n_links = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    linked = np.flatnonzero(n_links)
    return (
        nodes[linked],
        nodes[_component_roots(len(nodes), a, b)[linked]],
        n_links[linked],
    )


def _split_tile_sides(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the set indices of a tile's low and high blocks, which may be the same block."""
    return np.flatnonzero(blocks == blocks[0]), np.flatnonzero(blocks == blocks[-1])


def _intersection_sizes(sets: Sequence[np.ndarray], blocks: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between a tile's blocks by multiplying indicator matrices of shared tokens."""
    low, high = _split_tile_sides(blocks)
    _, tokens, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_indices = np.repeat(
        np.arange(len(sets)), [len(token_set) for token_set in sets]
    )[is_shared[tokens]]
    chunk_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]], TOKENS_AT_ONCE
    )
    counts = np.zeros((len(low), len(high)), np.int32)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        indicators = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        indicators[set_indices[in_chunk], columns[in_chunk]] = 1
        counts += (indicators[low] @ indicators[high].T).astype(np.int32)
    return counts


def _component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given edges between ``a`` and ``b``."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
