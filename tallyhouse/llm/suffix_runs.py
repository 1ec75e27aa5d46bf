"""Runs of consecutive suffixes, the unit in which suffixes are shuffled to their buckets and sorted.

Only a suffix's first ``length`` bytes matter, but shuffling those for every suffix would multiply the
corpus size by ``length``. So suffixes are ordered first by their minimizer (``lead``): the bytes at the
position with the lowest hash (``anchor``) within that prefix. Equal suffixes have equal minimizers, and
dozens of consecutive suffixes share one anchor, so they are shuffled together as a single substring.

Runs are pandas rows with the document's ``id`` and ``variant``, the run's ``start`` and ``size`` in bytes,
its ``anchor`` relative to that start, and its ``text``. A *span* has only the first four columns.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.byte_blocks import (
    WORD_BYTES,
    iter_blocks,
    start_offsets,
    concat_ranges,
    sliding_uint64_view,
)
from tallyhouse.llm.multikey_sort import sort_strings, sort_texts

POSITION_COLUMNS = ["id", "variant", "start"]
SPAN_COLUMNS = [*POSITION_COLUMNS, "size"]
BLOCK_BYTES = 2**17
SORT_BATCH_SIZE = 2**17

# An odd multiplier that hashes eight bytes into the upper 32 bits of a uint64; the lower 32 bits hold a position.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)


class Suffix(NamedTuple):
    """The global sort key of a suffix. Ties between equal suffixes are broken by corpus order."""

    lead: bytes
    from_anchor: int
    text: bytes
    id: int
    variant: int
    start: int


def lead_size(length: int) -> int:
    return WORD_BYTES * max(1, length // (4 * WORD_BYTES))


def suffix_at(run: tuple, offset: int, length: int) -> Suffix:
    """Return the suffix that starts ``offset`` bytes into a run."""
    lead = run.text[run.anchor : run.anchor + lead_size(length)]
    return Suffix(
        lead,
        offset - run.anchor,
        run.text[offset : offset + length],
        run.id,
        run.variant,
        run.start + offset,
    )


def slice_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray | int) -> pd.Series:
    return pd.Series(
        [data[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())],
        dtype=object,
    )


def split_into_runs(batch: pa.RecordBatch, length: int) -> Iterator[pd.DataFrame]:
    """Yield runs and their ``lead`` for every suffix of at least ``length`` bytes, one DataFrame per block."""
    ids, variants, starts = (batch[name].to_numpy() for name in POSITION_COLUMNS)
    for block in iter_blocks(
        (text.as_py() for text in batch["text"]), length, BLOCK_BYTES
    ):
        anchors = _minimizer_positions(block.data, length)
        stops = block.starts + block.n_windows
        boundaries = np.unique(
            np.concatenate(
                [np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, block.starts, stops]
            )
        )
        segments = np.searchsorted(block.starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < stops[segments]
        run_starts = boundaries[:-1][in_bounds]
        sizes = np.diff(boundaries)[in_bounds] + length - 1
        segments = segments[in_bounds]
        rows = block.rows[segments]
        yield pd.DataFrame(
            {
                "id": ids[rows],
                "variant": variants[rows],
                "start": starts[rows]
                + (block.starts_in_text - block.starts)[segments]
                + run_starts,
                "size": sizes,
                "anchor": anchors[run_starts] - run_starts,
                "text": slice_bytes(block.data, run_starts, sizes),
                "lead": slice_bytes(block.data, anchors[run_starts], lead_size(length)),
            }
        )


def split_duplicate_runs(runs: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the first run of each text, in corpus order, and the spans of the duplicates, which need no sorting."""
    runs = _sort_and_deduplicate_runs(runs)
    is_duplicate = runs["text"].duplicated()
    return runs[~is_duplicate], _merge_adjacent_spans(
        runs.loc[is_duplicate, SPAN_COLUMNS]
    )


def assign_buckets(
    runs: pd.DataFrame, splitters: list[Suffix], splitter_leads: np.ndarray, length: int
) -> pd.DataFrame:
    """Assign each run the ``bucket`` of its suffixes by range partitioning.

    Bucket n ends with splitter n, whose lead is ``splitter_leads[n]``. To avoid skew, runs that share
    a splitter's lead are split where their suffixes cross it, so even a passage found in every
    document is spread over buckets of the usual size.
    """
    run_leads = runs["lead"].to_numpy().astype(splitter_leads.dtype)
    runs = runs.drop(columns="lead").assign(
        bucket=np.searchsorted(splitter_leads, run_leads)
    )
    is_tied = runs["bucket"] != np.searchsorted(splitter_leads, run_leads, "right")
    subruns = [
        subrun
        for run in runs[is_tied].itertuples(index=False)
        for subrun in _split_run_by_bucket(splitters, run, length)
    ]
    return pd.concat([runs[~is_tied], pd.DataFrame(subruns)]) if subruns else runs


def find_duplicate_spans(
    runs: pd.DataFrame, texts: bytes, length: int
) -> Iterator[pd.DataFrame]:
    """Sort the suffixes of a bucket and yield the spans of those that equal their predecessor.

    ``texts`` is the concatenation of the runs' texts. Runs are sorted by lead, then by full text, and
    only those that share a lead with a different run are expanded into suffixes.
    """
    runs = _sort_and_deduplicate_runs(
        runs.assign(begin=start_offsets(runs["size"].to_numpy()))
    )
    words, (offsets, sizes, anchors) = (
        sliding_uint64_view(texts),
        runs[["begin", "size", "anchor"]].to_numpy().T,
    )
    by_lead, differs = sort_strings(
        words, offsets + anchors, lead_size(length), np.zeros_like(sizes)
    )
    order, groups = _drop_singleton_groups(by_lead, np.cumsum(differs))

    by_text, differs = sort_texts(words, offsets[order], sizes[order], groups)
    yield runs.iloc[order[by_text[~differs]]][SPAN_COLUMNS]
    distinct = np.sort(by_text[differs])
    order, groups = _drop_singleton_groups(order[distinct], groups[distinct])

    batch_ids = (
        start_offsets(sizes[order] - length + 1)[np.searchsorted(groups, groups)]
        // SORT_BATCH_SIZE
    )
    boundaries = np.flatnonzero(np.diff(batch_ids)) + 1
    for batch_rows, batch_groups in zip(
        np.split(order, boundaries), np.split(groups, boundaries)
    ):
        yield _find_duplicate_suffixes(
            runs.iloc[batch_rows], batch_groups, words, length
        )


def _find_duplicate_suffixes(
    runs: pd.DataFrame, groups: np.ndarray, words: np.ndarray, length: int
) -> pd.DataFrame:
    """Return the spans of duplicate suffixes, excluding each first occurrence.

    The sort is stable and each group's runs are in corpus order, so the earliest occurrence sorts first.
    """
    n_suffixes = runs["size"].to_numpy() - length + 1
    starts = concat_ranges(runs["begin"].to_numpy(), n_suffixes)
    suffix_array, differs = sort_strings(
        words, starts, length, np.repeat(groups, n_suffixes)
    )
    duplicates = np.sort(suffix_array[~differs])
    first_indices = np.flatnonzero(np.diff(starts[duplicates], prepend=-2) != 1)
    source_runs = runs.iloc[
        np.searchsorted(start_offsets(n_suffixes), duplicates[first_indices], "right")
        - 1
    ]
    start = (
        source_runs["start"] - source_runs["begin"] + starts[duplicates[first_indices]]
    )
    return source_runs.assign(
        start=start, size=np.diff(first_indices, append=len(duplicates)) + length - 1
    )[SPAN_COLUMNS]


def _sort_and_deduplicate_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Sort and deduplicate runs by position, so a repeated input row does not count as a later occurrence."""
    return runs.sort_values(POSITION_COLUMNS).drop_duplicates(POSITION_COLUMNS)


def _drop_singleton_groups(
    items: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton = np.bincount(groups)[groups] > 1
    return items[non_singleton], groups[non_singleton]


def _merge_adjacent_spans(spans: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent or overlapping spans. The input must be in corpus order, with no nested spans."""
    ids, variants, starts, sizes = (spans[name].to_numpy() for name in SPAN_COLUMNS)
    ends = starts + sizes
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = (
        (ids[1:] != ids[:-1])
        | (variants[1:] != variants[:-1])
        | (starts[1:] > ends[:-1])
    )
    return spans[is_new_span].assign(
        size=ends[np.roll(is_new_span, -1)] - starts[is_new_span]
    )


def _minimizer_positions(data: bytes, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, return the leftmost lowest-hash position at which a whole lead fits."""
    n_leads = len(data) - lead_size(length) + 1
    n_candidates = length - lead_size(length) + 1
    ranks = sliding_uint64_view(data)[
        :n_leads
    ] * HASH_MULTIPLIER & ~POSITION_MASK | np.arange(n_leads, dtype=np.uint64)
    window_size = 1
    while step := min(window_size, n_candidates - window_size):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        window_size = window_size + step
    return (ranks & POSITION_MASK).view(np.int64)


def _split_run_by_bucket(
    splitters: list[Suffix], run: tuple, length: int
) -> Iterator[tuple]:
    def find_bucket(offset: int) -> int:
        return bisect_left(splitters, suffix_at(run, offset, length))

    start, offsets = 0, range(run.size - length + 1)
    while start in offsets:
        bucket = find_bucket(start)
        stop = bisect_right(offsets, bucket, start + 1, key=find_bucket)
        text = run.text[start : stop + length - 1]
        yield run._replace(
            start=run.start + start,
            size=len(text),
            anchor=run.anchor - start,
            text=text,
            bucket=bucket,
        )
        start = stop
