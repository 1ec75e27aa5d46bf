"""Exact substring deduplication with a distributed suffix array.

1. Sample suffixes at a fixed stride, sort them, and pick evenly spaced samples as splitters.
2. Use the splitters to range-partition all suffixes into buckets by their leading bytes (``suffix_runs``).
3. Sort each bucket with multikey quicksort. A suffix that equals its predecessor is a duplicate.
4. Compare each bucket's first suffix with the previous bucket's splitter, which is that bucket's last suffix.

The result is exact: comparisons use bytes rather than hashes, and sampling only affects bucket sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.folders import ScratchFolder, store
from tallyhouse.llm.byte_blocks import WORD_BYTES, start_offsets
from tallyhouse.llm.columns import document_key, let, or_empty, join_on_document_key
from tallyhouse.llm.suffix_runs import (
    SPAN_COLUMNS,
    Suffix,
    split_into_runs,
    lead_size,
    find_duplicate_spans,
    split_duplicate_runs,
    assign_buckets,
)
from tallyhouse.llm.workers import broadcast, limit_arrow_batch_size
from tallyhouse.session import shuffle_partitions

# One splitter per bucket is broadcast, so the bucket count is capped. Beyond the cap, buckets grow instead.
MAX_BUCKETS = 2**20
MIN_BUCKET_SUFFIXES = 2**16
SAMPLES_PER_BUCKET = 32
RUNS_PER_SHUFFLE_BATCH = 200_000

# Columns serialized for each run, in addition to its text. Known duplicate spans have no anchor or text.
NUMERIC_COLUMNS = [*SPAN_COLUMNS, "anchor"]
NO_ANCHOR = -1


def remove_repeats(
    docs: DataFrame, length: int = 100, bucket_suffixes: int = 2**22
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Matches may
    overlap, never cross documents, and are computed on the original input. Adds ``removed_spans``, the maximal
    byte ranges ``[start, end)``, and ``kept_bytes``, which is binary because a removal may split a character.

    Null, empty or shorter texts have nothing removed. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. ``bucket_suffixes`` sets the target
    number of suffixes per task, at about 30 bytes of memory each. Long texts are processed in blocks.

    Empty input returns an empty DataFrame, and existing columns with the same names are overwritten.
    """
    if length < WORD_BYTES:
        raise ValueError(f"Repeats must be at least {WORD_BYTES} bytes long")
    texts = docs.select(
        document_key().alias("key"), or_empty().cast("binary").alias("text")
    )
    texts = texts.select("key.*", lit(0).alias("start"), "text").where(
        F.length("text") >= length
    )
    splitters = broadcast(
        docs.sparkSession, choose_splitters(texts, length, bucket_suffixes)
    )

    serialized_runs = texts.mapInArrow(
        partial(_serialize_runs_by_bucket, splitters=splitters, length=length),
        "bucket int, numbers binary, text binary",
    )
    spans = (
        serialized_runs.repartitionById(len(splitters.value) + 1, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_runs: _find_bucket_duplicates(
                bucket_runs, splitters.value, length
            ),
            "id long, variant long, start long, size long",
        )
    )
    key = struct("id", "variant")
    with limit_arrow_batch_size(docs.sparkSession):
        removed_spans = store(
            spans.groupBy(key.alias("key")).agg(
                _union_of_spans().alias("removed_spans")
            )
        )
    docs_with_spans = join_on_document_key(docs, removed_spans).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return docs_with_spans.withColumn(
        "kept_bytes",
        let(or_empty().cast("binary"), partial(_remove_spans, col("removed_spans"))),
    )


def choose_splitters(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> list[Suffix]:
    """Choose boundary suffixes that range-partition the global order into buckets of roughly equal size."""
    n_suffixes = F.length("text").cast("long") - length + 1
    total_suffixes = texts.agg(F.sum(n_suffixes)).first()[0] or 0
    target_parallelism = min(
        shuffle_partitions(texts.sparkSession), total_suffixes // MIN_BUCKET_SUFFIXES
    )
    n_buckets = min(
        MAX_BUCKETS,
        max(1, math.ceil(total_suffixes / bucket_suffixes), target_parallelism),
    )
    stride = math.ceil(max(1, total_suffixes / (n_buckets * SAMPLES_PER_BUCKET)))

    sample_offset = pmod(xxhash64("id", "variant"), stride)
    starts = when(
        sample_offset < n_suffixes, sequence(sample_offset, n_suffixes - 1, lit(stride))
    )
    sample = texts.withColumn("start", explode(starts))
    sample = sample.withColumn(
        "text", substring("text", col("start").cast("int") + 1, length)
    )
    sample = sample.mapInArrow(
        partial(_extract_suffixes, length=length),
        "lead binary, from_anchor long, text binary, id long, variant long, start long",
    )
    with ScratchFolder(texts.sparkSession) as scratch:
        sorted_sample = (
            scratch.store(sample)
            .orderBy(*Suffix._fields)
            .withColumn("rank", monotonically_increasing_id())
        )
        splitter_rows = (
            sorted_sample.where((col("rank") + 1) % SAMPLES_PER_BUCKET == 0)
            .drop("rank")
            .collect()
        )
    return sorted(
        {
            Suffix(bytes(row.lead), row.from_anchor, bytes(row.text), *row[3:])
            for row in splitter_rows
        }
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in split_into_runs(batch, length):
            yield pa.RecordBatch.from_pandas(
                runs.assign(from_anchor=-runs["anchor"])[list(Suffix._fields)]
            )


def _serialize_runs_by_bucket(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast, length: int
) -> Iterator[pa.RecordBatch]:
    """Serialize and compress runs by bucket. Duplicates within a batch are resolved map-side and shuffled as spans."""
    splitter_prefixes = np.array(
        [splitter.lead for splitter in splitters.value], f"S{lead_size(length)}"
    )
    compress = zstandard.ZstdCompressor().compress
    for shuffle_batch in _iter_shuffle_batches(batches, length):
        runs, duplicates = split_duplicate_runs(shuffle_batch)
        duplicates = duplicates.assign(
            anchor=NO_ANCHOR,
            text=b"",
            bucket=(duplicates["id"] ^ duplicates["variant"])
            % (len(splitter_prefixes) + 1),
        )
        runs = pd.concat(
            [
                assign_buckets(runs, splitters.value, splitter_prefixes, length),
                duplicates,
            ]
        )
        numeric_data, texts = (
            runs[NUMERIC_COLUMNS].to_numpy(np.int64),
            runs["text"].to_numpy(),
        )
        indices_by_bucket = runs.groupby("bucket").indices
        yield pa.record_batch(
            {
                "bucket": pa.array(indices_by_bucket.keys(), pa.int32()),
                "numbers": [
                    compress(numeric_data[indices].T.tobytes())
                    for indices in indices_by_bucket.values()
                ],
                "text": [
                    compress(b"".join(texts[indices]))
                    for indices in indices_by_bucket.values()
                ],
            }
        )


def _iter_shuffle_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pd.DataFrame]:
    pending = []
    for batch in batches:
        for runs in split_into_runs(batch, length):
            pending.append(runs)
            if sum(map(len, pending)) >= RUNS_PER_SHUFFLE_BATCH:
                yield pd.concat(pending)
                pending = []
    if pending:
        yield pd.concat(pending)


def _find_bucket_duplicates(
    serialized_runs: pa.Table, splitters: list[Suffix], length: int
) -> pa.Table:
    """Return the spans of a bucket's suffixes that have an earlier occurrence in this or a preceding bucket."""
    numeric_data, texts = (
        map(zstandard.decompress, serialized_runs[name].to_pylist())
        for name in ("numbers", "text")
    )
    numeric_data = np.hstack(
        [
            np.frombuffer(buffer, np.int64).reshape(len(NUMERIC_COLUMNS), -1)
            for buffer in numeric_data
        ]
    )
    rows = pd.DataFrame(numeric_data.T, columns=NUMERIC_COLUMNS)
    is_known_duplicate = rows["anchor"] == NO_ANCHOR
    runs = rows[~is_known_duplicate]
    if bucket := serialized_runs["bucket"][0].as_py():
        prev_splitter = splitters[bucket - 1]
        boundary_row = [
            prev_splitter.id,
            prev_splitter.variant,
            prev_splitter.start,
            length,
            -prev_splitter.from_anchor,
        ]
        runs = pd.concat([runs, pd.DataFrame([boundary_row], columns=NUMERIC_COLUMNS)])
        texts = [*texts, prev_splitter.text]
    spans = pd.concat(
        [
            rows.loc[is_known_duplicate, SPAN_COLUMNS],
            *find_duplicate_spans(runs, b"".join(texts), length),
        ]
    )
    return pa.Table.from_pandas(spans, preserve_index=False)


def _union_of_spans() -> Column:
    """Return an aggregate expression that merges overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts,
            lambda start, i: coalesce(start > get(bounds.ends, i - 1), lit(True)),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: coalesce(get(bounds.starts, i + 1) > end, lit(True)),
        )
        return arrays_zip(starts, ends).cast("array<struct<start: int, end: int>>")

    starts, ends = (
        sort_array(collect_list(bound))
        for bound in (col("start"), col("start") + col("size"))
    )
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge_intervals)


def _remove_spans(spans: Column, text: Column) -> Column:
    """Return the bytes of ``text`` outside the spans. Casts between binary and string preserve the bytes."""
    segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(text)),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")
