"""An exact Jaccard self-join on word shingles by vertical partitioning (after Rong et al., 2017).

1. Order all shingles globally and split that order into fragments at pivots (``shingle_order``).
2. Deduplicate identical sets into one node, so exact duplicates generate no pairs.
3. Group the sets that may have a match, using a lossless filter (``jaccard_candidates``).
4. Split the candidate sets at the pivots, count partial overlaps independently per fragment, and
   sum them per pair (``jaccard_tiles``).
5. Compute the connected components of the resulting links (``components``).

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tallyhouse.folders import ScratchFolder, store
from tallyhouse.functions.quoting import unique_column_name
from tallyhouse.llm.columns import document_key, or_empty
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard_candidates import candidate_groups, prefix_signatures
from tallyhouse.llm.jaccard_tiles import all_links, connecting_links
from tallyhouse.llm.shingle_order import (
    build_shingle_order,
    split_into_segments,
    ordered_tokens,
)
from tallyhouse.llm.workers import broadcast, limit_arrow_batch_size
from tallyhouse.operators.skew import broadcast_if_small, broadcast_or_salted_join


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    n_fragments: int = 4,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    connected component), ``n_links`` (the number of directly linked rows), the row's ``key``, and
    ``representative`` (the minimum key in the component). Other columns are not read, and empty
    input returns no rows.

    Words are split on ASCII whitespace, and A-Z are lowercased. Long texts are not truncated, a text
    shorter than ``width`` words is a single shingle, and a null or wordless text has no shingles or
    links. Duplicate rows link to each other. A row with a null id links as usual, and its
    ``component_id`` is null only if every id in the component is null.

    Counting links requires comparing all distinct sets in a group of near-duplicates. If
    ``count_links`` is false, sets already known to be connected are not compared, and ``n_links`` is
    null for every linked row.
    """
    if not 50 < percent <= 100:
        raise ValueError("The similarity must be above 50 percent, and at most 100")
    order = broadcast(docs.sparkSession, build_shingle_order(docs, width, n_fragments))
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        or_empty().cast("binary").alias("text"),
    )
    sets = texts.mapInArrow(
        partial(_compute_set_signatures, order=order, percent=percent),
        "doc_id long, key struct<id: long, variant: long>, digest string, n_shingles long, signatures array<long>",
    )
    with ScratchFolder(docs.sparkSession) as scratch, limit_arrow_batch_size(
        docs.sparkSession
    ):
        sets = scratch.store(sets.withColumn("set_hash", xxhash64("digest")))
        nodes = scratch.store(_distinct_sets(sets))
        candidates = scratch.store(
            nodes.join(candidate_groups(sets, percent, scratch), "set_hash")
        )
        segments = scratch.store(_build_segments(texts, candidates, order))
        links = (all_links if count_links else connecting_links)(
            candidates, segments, percent, scratch
        )
        rows = broadcast_or_salted_join(
            sets.drop("signatures"),
            scratch.store(_assign_components(nodes, links, scratch)),
            "digest",
            "left",
        )
        return store(
            rows.select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                when(isnull("n_links"), 0)
                .when(lit(count_links), col("n_links"))
                .alias("n_links"),
                "key",
                coalesce("representative", "key").alias("representative"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each component, unchanged. Documents without words are all kept."""
    linked = jaccard_components(docs, width, percent, count_links=False).filter(
        "n_links IS DISTINCT FROM 0"
    )
    key_col = unique_column_name("key", docs)
    key_counts = linked.groupBy(
        col("key").alias(key_col), expr("key = representative").alias("stays")
    ).count()
    duplicate_keys = broadcast_if_small(
        store(key_counts.filter("NOT stays OR count > 1"))
    )
    keyed = docs.withColumn(key_col, document_key())
    deduped = keyed.join(duplicate_keys, key_col, "left_anti")
    representative_keys = duplicate_keys.filter("stays")
    if not representative_keys.isEmpty():
        deduped = deduped.union(
            keyed.join(representative_keys, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def _compute_set_signatures(
    batches: Iterator[pa.RecordBatch], order: Broadcast, percent: int
) -> Iterator[pa.RecordBatch]:
    """Compute the digest, size and prefix signatures of each text's shingle set.

    Only a set's first occurrence in a batch gets signatures, so duplicates do not create hot keys.
    """
    for batch in batches:
        digests = []
        sizes = []
        signatures = []
        seen = set()
        for text in batch["text"]:
            tokens = ordered_tokens(text.as_py(), order.value)
            digests.append(xxhash.xxh3_128_hexdigest(tokens))
            sizes.append(len(tokens))
            signatures.append(
                None if digests[-1] in seen else prefix_signatures(tokens, percent)
            )
            seen.add(digests[-1])
        columns = {
            "digest": digests,
            "n_shingles": sizes,
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "key": batch["key"], **columns}
        )


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a node id, its row count, and its minimum key and id."""
    nodes = sets.filter("n_shingles > 0").groupBy("digest", "set_hash", "n_shingles")
    nodes = nodes.agg(
        count("*").alias("copies"),
        F.min("key").alias("key"),
        F.min("doc_id").alias("doc_id"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _build_segments(
    texts: DataFrame, candidates: DataFrame, order: Broadcast
) -> DataFrame:
    """Split the candidate sets at the pivots. Re-shingling the few candidates is cheaper than storing all sets."""

    @arrow_udf("array<binary>")
    def segment_texts(batch: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_segments(text.as_py(), order.value) for text in batch],
            pa.list_(pa.binary()),
        )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key", "node")), "key"
    ).select("node", "text")
    return candidate_texts.dropDuplicates(["node"]).select(
        "node", segment_texts("text").alias("segments")
    )


def _assign_components(
    nodes: DataFrame, links: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the component and link count, by digest, of each set with an exact or near duplicate."""
    roots = connected_components(links.select("node", "root"), scratch)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("partners"))
    members = (
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": col("copies") - 1 + coalesce("partners", lit(0)),
            }
        )
    )
    members = scratch.store(
        members.filter("n_links > 0").select(
            "digest", "key", "doc_id", "root", "n_links"
        )
    )
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min("key").alias("representative")
    )
    return broadcast_or_salted_join(members, scratch.store(components), "root").drop(
        "root", "key", "doc_id"
    )
