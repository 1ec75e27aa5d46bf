"""Chunk texts of any length into bounded-size blocks for vectorized processing of sliding byte windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WORD_BYTES = 8


class ByteBlock(NamedTuple):
    """Concatenated text chunks. Each array has one entry per chunk."""

    data: bytes
    rows: np.ndarray
    starts_in_text: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


def iter_blocks(
    texts: Iterable[bytes], width: int, block_size: int
) -> Iterator[ByteBlock]:
    """Yield blocks of roughly ``block_size`` bytes, with each ``width``-byte window in exactly one chunk."""
    chunks, buffered_bytes = [], 0
    for row_index, text in enumerate(texts):
        for start in range(0, len(text) - width + 1, block_size):
            chunks.append(
                (row_index, start, text[start : start + block_size + width - 1])
            )
            buffered_bytes += len(chunks[-1][2])
            if buffered_bytes >= block_size:
                yield _build_block(chunks, width)
                chunks, buffered_bytes = [], 0
    if chunks:
        yield _build_block(chunks, width)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, preserving sort order. The end is zero-padded."""
    return np.ndarray(len(data), ">u8", data + bytes(WORD_BYTES), strides=1)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` in order."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def _build_block(chunks: list[tuple[int, int, bytes]], width: int) -> ByteBlock:
    row_indices, starts, texts = zip(*chunks)
    sizes = np.fromiter(map(len, texts), np.int64)
    return ByteBlock(
        b"".join(texts),
        np.array(row_indices),
        np.array(starts),
        start_offsets(sizes),
        sizes - width + 1,
    )
