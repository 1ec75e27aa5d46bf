"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A short item embedded in a long document has near-zero Jaccard similarity with it, so the search uses
containment, the fraction of the *item's* shingles that appear in the document:

1. Items are partitioned by size, in powers of two. A partition's upper bound sets the length of its
   bottom-k MinHash sketches, which exceeds the number of shingles a matching document may be missing.
   Frequent shingles (stock phrases shared by many items) rank last, so a document that quotes a
   question template is not paired with every item that uses the template.
2. A document's sketch contains all its hashes up to the maximum hash in any item sketch, so it grows
   with the document. The overlap between sketches estimates containment and selects candidate pairs.
3. Candidates are verified against their full shingle sets, one row per shingle, so a document that
   contains an entire benchmark takes linear work and is distributed across all tasks.

The sketch length in step 1 guarantees that step 2 has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from tallyhouse.folders import ScratchFolder, store
from tallyhouse.functions.quoting import unique_column_name
from tallyhouse.llm.columns import (
    document_key,
    let,
    find_all_matches,
    or_empty,
    sliding_windows,
    join_on_document_key,
)
from tallyhouse.operators.skew import (
    broadcast_if_small,
    is_broadcastable,
    broadcast_or_salted_join,
)

WORD = r"[\p{L}\p{M}\p{N}]+"

# Extra sketch hashes beyond the number a document may be missing, so one chance match does not create a candidate.
SPARE_VALUES = 3

# A shingle is considered frequent (a stock phrase) if it appears in more than this many items.
STOCK_PHRASE_ITEMS = 8

# Broadcast threshold, in hashes, for item sketches and full shingle sets. Larger inputs use a shuffle join.
MAX_BROADCAST_SHINGLES = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each pair of document ``key`` and ``item_id`` whose ``containment`` is at least ``percent / 100``.

    Shingles are sequences of ``width`` words, ignoring case and punctuation. Null or shorter texts
    have no shingles and never match. Duplicate rows count once. Texts that share an ``item_id`` are
    searched separately, and the highest containment is reported. Text is never truncated, other
    columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < percent <= 100:
        raise ValueError("The containment must be above 0 percent, and at most 100")
    texts = docs.select(document_key().alias("key"), "text")
    hashes = explode(_shingle_hashes(width)).alias("hash")
    with ScratchFolder(docs.sparkSession) as scratch:
        items = scratch.store(item_shingles(benchmark, width))
        index = scratch.store(sketch_items(items, percent, scratch))
        max_hash = index.agg(F.max("hash")).first()[0]

        doc_sketches = texts.select("key", hashes).filter(col("hash") <= lit(max_hash))
        overlaps = broadcast_or_salted_join(
            doc_sketches, index, "hash", max_rows=MAX_BROADCAST_SHINGLES
        ).groupBy("key", "item", "needed")
        candidates = scratch.store(
            overlaps.count().filter("count >= needed").select("key", "item")
        )

        doc_shingles = texts.join(
            broadcast_if_small(candidates), "key", "left_semi"
        ).select("key", hashes)
        matches = _count_shared_shingles(candidates, doc_shingles, items).filter(
            100 * col("count") >= percent * col("size")
        )
        return store(
            matches.groupBy("key", "item_id").agg(
                F.max(col("count") / col("size")).alias("containment")
            )
        )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` from ``find_contamination``, and their maximum ``containment``.

    Clean rows get an empty list and a containment of 0. Items with a null id flag the row but are not listed.
    Empty input produces an empty result, and existing columns with these names are replaced.
    """
    matches = find_contamination(docs, benchmark, width, percent)
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    joined = join_on_document_key(
        docs, broadcast(matches_by_doc) if is_broadcastable(matches) else matches_by_doc
    )
    return joined.withColumns(
        {
            "contaminated": col("containment").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "containment": coalesce("containment", lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop rows matched by ``find_contamination`` and return the rest unchanged."""
    key_col = unique_column_name("key", docs)
    contaminated_keys = broadcast_if_small(
        find_contamination(docs, benchmark, width, percent).select(
            col("key").alias(key_col)
        )
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return one row per ``item`` (a generated id) and shingle ``hash``, with ``item_id`` and shingle count ``size``."""
    items = benchmark.select(
        "item_id", _shingle_hashes(width).alias("shingles")
    ).distinct()
    items = items.withColumns(
        {"item": monotonically_increasing_id(), "size": F.size("shingles").cast("long")}
    )
    return items.select("item", "item_id", "size", explode("shingles").alias("hash"))


def sketch_items(items: DataFrame, percent: int, scratch: ScratchFolder) -> DataFrame:
    """Return one row per ``item`` and sketch ``hash``, with the minimum overlap for a candidate as ``needed``.

    Frequent shingles are added, rarest first, only while a matching document could be missing all other sketch hashes.
    """
    frequent_shingles = scratch.store(
        items.groupBy("hash").count().filter(col("count") > STOCK_PHRASE_ITEMS)
    )
    item_window = Window.partitionBy("item")
    size = col("size")
    rank = col("place")
    ranked = broadcast_or_salted_join(
        items, frequent_shingles, "hash", "left"
    ).withColumn(
        "place",
        row_number().over(item_window.orderBy(asc_nulls_first("count"), "hash")),
    )
    partition_bound = F.pow(2, ceil(log2(size)))
    max_length = _max_missing_shingles(partition_bound, percent) + SPARE_VALUES
    min_length = _max_missing_shingles(size, percent) + 1
    sketches = ranked.filter(
        rank <= when(isnull("count"), max_length).otherwise(min_length)
    )
    return sketches.select(
        "item",
        "hash",
        (count("*").over(item_window) - _max_missing_shingles(size, percent)).alias(
            "needed"
        ),
    )


def _count_shared_shingles(
    candidates: DataFrame, doc_shingles: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the shingles shared by the document and item in each candidate pair.

    If the items can be broadcast, document shingles that appear in no item are filtered out before the shuffle.
    """
    if is_broadcastable(items, MAX_BROADCAST_SHINGLES):
        doc_shingles = doc_shingles.join(
            broadcast(items.select("hash")), "hash", "left_semi"
        )
    candidate_shingles = broadcast_or_salted_join(
        candidates, items, "item", max_rows=MAX_BROADCAST_SHINGLES
    )
    return (
        candidate_shingles.join(doc_shingles.distinct(), ["key", "hash"], "left_semi")
        .groupBy("key", "item", "item_id", "size")
        .count()
    )


def _max_missing_shingles(size: Column, percent: int) -> Column:
    return floor(size.cast("long") * (100 - percent) / 100).cast("int")


def _shingle_hashes(width: int) -> Column:
    """Return the distinct 64-bit shingle hashes of the ``text`` column."""
    words = find_all_matches(lower(or_empty()), WORD)
    return array_distinct(
        let(
            words,
            lambda tokens: sliding_windows(
                tokens, width, lambda shingle, _: xxhash64(*shingle)
            ),
        )
    )
