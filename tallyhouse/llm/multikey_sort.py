"""Vectorized multikey quicksort (Bentley and Sedgewick) that partitions all unsorted ranges in each step."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from tallyhouse.llm.byte_blocks import WORD_BYTES, start_offsets, concat_ranges


def sort_strings(
    words: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort the strings of ``length`` bytes (at least 8) that begin at ``starts`` in a ``sliding_uint64_view``."""
    key_offsets = np.minimum(np.arange(0, length, WORD_BYTES), length - WORD_BYTES)

    def get_keys(items: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return words[starts[items] + key_offsets[depths]].astype(np.uint64)

    return multikey_quicksort(get_keys, len(key_offsets), groups)


def sort_texts(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort variable-length strings by ascending size, then by content as in ``sort_strings``."""

    def get_keys(items: np.ndarray, depths: np.ndarray) -> np.ndarray:
        key_offsets = np.clip((depths - 1) * WORD_BYTES, 0, sizes[items] - WORD_BYTES)
        return np.where(
            depths == 0,
            sizes[items].astype(np.uint64),
            words[starts[items] + key_offsets],
        )

    return multikey_quicksort(
        get_keys, 1 + math.ceil(sizes.max(initial=0) / WORD_BYTES), groups
    )


def multikey_quicksort(
    get_keys: Callable, n_keys: int, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort items by their keys within ``groups``, whose ids must be in ascending order.

    Each range is partitioned three ways around a pivot key, and only the equal partition advances to the
    next key. Returns the sorted item indices and a mask of the items that differ from their predecessor.
    """
    order = np.arange(len(groups))
    is_boundary = np.diff(groups, prepend=-1) != 0
    starts = np.flatnonzero(is_boundary)
    sizes = np.diff(starts, append=len(groups))
    depths = np.zeros_like(starts)
    rng = np.random.default_rng(0)
    while len(unsorted := np.flatnonzero((sizes > 1) & (depths < n_keys))):
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        offsets = start_offsets(sizes)
        items = order[positions]
        keys = get_keys(items, np.repeat(depths, sizes))
        pivots = np.repeat(
            keys[offsets + (rng.random() * sizes).astype(np.int64)], sizes
        )
        partition_ids = (
            np.repeat(np.arange(0, 3 * len(sizes), 3), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = items[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids)
        non_empty = np.flatnonzero(partition_sizes)
        sizes = partition_sizes[non_empty]
        depths = depths[non_empty // 3] + (non_empty % 3 == 1)
        starts = positions[start_offsets(sizes)]
        is_boundary[starts] = True
    return order, is_boundary
