"""Encode word shingles as 64-bit tokens, globally ordered by ascending frequency and range-partitioned into fragments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.columns import or_empty
from tallyhouse.llm.workers import limit_arrow_batch_size

# Shingles are counted per hash prefix (cell), so the rank table has a fixed size regardless of the corpus.
CELL_BITS = 20
REMAINDER_BITS = 64 - CELL_BITS
NUM_COUNT_PARTITIONS = 1024
COUNTS_SCHEMA = "part int, counts binary"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleOrder(NamedTuple):
    """A global shingle ordering: each cell's frequency rank, and the pivot tokens that start each new fragment."""

    width: int
    ranks: np.ndarray
    pivots: np.ndarray


def build_shingle_order(docs: DataFrame, width: int, n_fragments: int) -> ShingleOrder:
    """Count shingles across all documents, and choose pivots that balance them across fragments."""
    texts = docs.select(or_empty().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(partial(_count_cells, width=width), COUNTS_SCHEMA)
    counts = np.zeros(2**CELL_BITS, np.int64)
    with limit_arrow_batch_size(docs.sparkSession):
        for partition, merged_counts in (
            partial_counts.repartition("part")
            .mapInArrow(_merge_counts, COUNTS_SCHEMA)
            .collect()
        ):
            counts.reshape(NUM_COUNT_PARTITIONS, -1)[partition] = np.frombuffer(
                merged_counts, np.int64
            )
    cells_by_frequency = np.argsort(counts, kind="stable")
    pivots = np.searchsorted(
        np.cumsum(counts[cells_by_frequency]),
        np.arange(1, n_fragments) * counts.sum() / n_fragments,
    )
    return ShingleOrder(
        width,
        np.argsort(cells_by_frequency).astype(np.uint32),
        pivots.astype(np.uint64) << REMAINDER_BITS,
    )


def ordered_tokens(text: bytes, order: ShingleOrder) -> np.ndarray:
    """Return a text's distinct shingle hashes in global order, with each cell prefix replaced by its rank."""
    hashes = shingle_hashes(text, order.width)
    return np.sort(
        order.ranks[hashes >> REMAINDER_BITS].astype(np.uint64) << REMAINDER_BITS
        | hashes & (2**REMAINDER_BITS - 1)
    )


def split_into_segments(text: bytes, order: ShingleOrder) -> list[bytes]:
    """Split a text's ordered tokens into one serialized segment per fragment."""
    tokens = ordered_tokens(text, order)
    return [
        segment.tobytes()
        for segment in np.split(tokens, np.searchsorted(tokens, order.pivots))
    ]


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash the distinct ``width``-word shingles after ASCII lowercasing. A text with fewer words forms one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes[: max(1, len(word_hashes) - width + 1)]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = combine_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ first >> 29) * HASH_MULTIPLIER + second


def _count_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**CELL_BITS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(
                counts,
                (shingle_hashes(text.as_py(), width) >> REMAINDER_BITS).view(np.int64),
                1,
            )
    yield _counts_to_record_batch(
        {
            partition: cell_counts
            for partition, cell_counts in enumerate(
                counts.reshape(NUM_COUNT_PARTITIONS, -1)
            )
            if cell_counts.any()
        }
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_partition = defaultdict(int)
    for batch in batches:
        for row in batch.to_pylist():
            counts_by_partition[row["part"]] += np.frombuffer(row["counts"], np.int64)
    yield _counts_to_record_batch(counts_by_partition)


def _counts_to_record_batch(
    counts_by_partition: Mapping[int, np.ndarray],
) -> pa.RecordBatch:
    counts = pa.array(
        [cell_counts.tobytes() for cell_counts in counts_by_partition.values()],
        pa.binary(),
    )
    return pa.record_batch(
        {"part": pa.array(counts_by_partition.keys(), pa.int32()), "counts": counts}
    )
