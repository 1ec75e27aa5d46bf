"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is
encoded in the longest context in which it was observed, after an escape from each longer one (method
C, with exclusion). The counts are frozen after training, so a text's code length is an exact sum over
its bytes. The predicted language is the one with the shortest code length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    log2,
    when,
)

from tallyhouse.folders import ScratchFolder
from tallyhouse.llm.byte_blocks import (
    WORD_BYTES,
    ByteBlock,
    iter_blocks,
    start_offsets,
    concat_ranges,
    sliding_uint64_view,
)
from tallyhouse.llm.columns import or_empty, with_struct_fields
from tallyhouse.llm.workers import broadcast
from tallyhouse.operators.skew import broadcast_or_salted_join

UNDETERMINED = "und"
ALPHABET = 256
MAX_ORDER = 6
BLOCK_BYTES = 2**20
# Maximum number of precomputed n-gram costs in a model, across all languages.
MAX_COMMON_COSTS = 2**19
# Buffered counts from successive blocks are aggregated and flushed once they reach this many rows.
MAX_PENDING_COUNTS = 2**19

# Padding for contexts that extend before the start of a text. This byte never occurs in UTF-8.
BEFORE_TEXT = b"\xff"


class NodeCosts(NamedTuple):
    """Costs in bits, sorted by node. A node is an integer made of a sentinel 1 followed by its bytes."""

    nodes: np.ndarray
    bits: np.ndarray

    def find(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up nodes and return a mask of those found and their costs in bits (0 if not found)."""
        indices = np.searchsorted(self.nodes, nodes, "right") - 1
        is_known = self.nodes[indices] == nodes
        return is_known, self.bits[indices] * is_known


class ContextTree(NamedTuple):
    """One language's costs for encoding a byte seen in a context, and for escaping from a context.

    Escape costs include the correction for excluding the context's bytes from the next shorter context.
    """

    seen: NodeCosts
    escapes: NodeCosts


class FrequentNgrams(NamedTuple):
    """The most frequent n-grams and their costs in bits, with one row per tree and one column per n-gram.

    They make up most of any text, so their costs are precomputed instead of recomputed for every block.
    """

    grams: pd.Index
    bits: np.ndarray


class LanguageModel(NamedTuple):
    order: int
    trees: dict[str, ContextTree]
    common: FrequentNgrams


def train_language_model(
    labelled: DataFrame, order: int = 4, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Train a PPM model by counting contexts of up to ``order`` bytes in ``text``, per ``lang``.

    Rows with a null in either column are ignored, and duplicate rows are each counted. ``max_nodes``
    is split equally among the languages, and the rarest nodes of a language over its limit are
    pruned, so the model can be broadcast regardless of corpus size.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    texts = labelled.select(
        col("lang").cast("string"), col("text").cast("binary")
    ).dropna()
    grams = texts.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = array(
        *[col("gram") % ALPHABET**size + ALPHABET**size for size in range(1, order + 2)]
    )
    nodes = grams.select("lang", explode(suffixes).alias("node"), "n")
    with ScratchFolder(labelled.sparkSession) as scratch:
        nodes = scratch.store(nodes.groupBy("lang", "node").agg(F.sum("n").alias("n")))
        thresholds = scratch.store(_pruning_thresholds(nodes, max_nodes))
        retained_nodes = (
            broadcast_or_salted_join(nodes, thresholds, "lang")
            .where("n >= floor")
            .drop("floor")
            .toArrow()
            .to_pandas()
        )
    trees = {
        lang: _build_context_tree(group.set_index("node")["n"])
        for lang, group in retained_nodes.groupby("lang")
    }
    return LanguageModel(
        order, trees, _build_frequent_ngrams(retained_nodes, trees, order)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its posterior probability ``score``, and ``bits_per_byte``.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model has no languages. Ties go to the first language by name.
    Texts are never truncated, and duplicate rows get the same result.

    Empty input returns no rows. Existing columns with the same names as the added ones are replaced.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, broadcast_model.value)

    return with_struct_fields(
        docs,
        predict(
            or_empty(when(col("text").rlike(r"\p{L}"), col("text"))).cast("binary")
        ),
    )


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the code lengths in bits, with one row per text and one column per language."""
    bits = np.zeros((len(texts), len(model.trees)))
    for block, grams in _iter_ngram_blocks(texts, model.order):
        for column, segment_bits in enumerate(
            _segment_code_lengths(grams, start_offsets(block.n_windows), model)
        ):
            np.add.at(bits[:, column], block.rows, segment_bits)
    return bits


def _segment_code_lengths(
    grams: np.ndarray, starts: np.ndarray, model: LanguageModel
) -> Iterator[np.ndarray]:
    """Yield, for each language, the code lengths of the n-gram segments that begin at ``starts``."""
    indices = model.common.grams.get_indexer(grams)
    is_rare = indices < 0
    rare_indices, rare_grams = pd.factorize(grams[is_rare], sort=True)
    indices[is_rare] = len(model.common.grams) + rare_indices
    for tree, common_bits in zip(model.trees.values(), model.common.bits):
        costs = np.concatenate([common_bits, _gram_bits(rare_grams, tree, model.order)])
        yield np.add.reduceat(costs.take(indices), starts)


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[ByteBlock, np.ndarray]]:
    """Yield each block with its n-grams: every byte and the ``order`` bytes before it, packed into an integer."""
    for block in iter_blocks(
        (BEFORE_TEXT * order + text.as_py() for text in texts), order + 1, BLOCK_BYTES
    ):
        grams = sliding_uint64_view(block.data) >> 8 * (WORD_BYTES - order - 1)
        grams = grams.take(concat_ranges(block.starts, block.n_windows))
        yield block, grams.view(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for counts in _count_block_ngrams(
                grams for _, grams in _iter_ngram_blocks(texts, order)
            ):
                totals = counts.group_by("gram", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                columns = {
                    "lang": pa.repeat(lang, len(totals)),
                    "gram": totals["gram"],
                    "n": totals["n_sum"],
                }
                yield from pa.table(columns).to_batches()


def _count_block_ngrams(gram_blocks: Iterable[np.ndarray]) -> Iterator[pa.Table]:
    """Yield per-block n-gram counts, buffering several blocks per table because most n-grams recur across blocks."""
    pending = []
    for grams in gram_blocks:
        pending.append(
            pa.table(list(np.unique(grams, return_counts=True)), ["gram", "n"])
        )
        if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
            yield pa.concat_tables(pending)
            pending = []
    if pending:
        yield pa.concat_tables(pending)


def _pruning_thresholds(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Return the minimum count that keeps each language within its node limit, using a quarter-octave histogram."""
    max_nodes_per_lang = max_nodes // max(1, nodes.select("lang").distinct().count())
    histogram = nodes.groupBy("lang", floor(4 * log2("n"))).agg(
        F.min("n").alias("n"), count("*").alias("nodes")
    )
    cumulative_nodes = F.sum("nodes").over(
        Window.partitionBy("lang").orderBy(desc("n"))
    )
    within_limit = histogram.withColumn(
        "fits", cumulative_nodes <= max_nodes_per_lang
    ).where("fits")
    return within_limit.groupBy("lang").agg(F.min("n").alias("floor"))


def _build_context_tree(counts: pd.Series) -> ContextTree:
    """Convert node counts to costs. A context's escape count is its number of distinct following bytes."""
    nodes = counts.index.to_numpy()
    contexts = nodes >> 8
    escapes = counts.groupby(contexts).size()
    totals = counts.groupby(contexts).sum() + escapes
    # The empty context backs off to a uniform distribution in which every byte has count 1.
    backoff_totals = totals.reindex(
        _backoff_nodes(totals.index.to_numpy()), fill_value=ALPHABET
    ).to_numpy()
    excluded = (
        counts.reindex(_backoff_nodes(nodes), fill_value=1).groupby(contexts).sum()
    )
    seen_probs = counts / totals.loc[contexts].to_numpy()
    escape_probs = escapes / totals * backoff_totals / (backoff_totals - excluded)
    return ContextTree(
        *(
            NodeCosts(probs.index.to_numpy(), -np.log2(probs.to_numpy()))
            for probs in (seen_probs.sort_index(), escape_probs)
        )
    )


def _build_frequent_ngrams(
    nodes: pd.DataFrame, trees: dict[str, ContextTree], order: int
) -> FrequentNgrams:
    sentinel = ALPHABET ** (order + 1)
    counts = (
        nodes.loc[nodes["node"] >= sentinel, ["node", "n"]].groupby("node")["n"].sum()
    )
    grams = counts.nlargest(MAX_COMMON_COSTS // max(1, len(trees))).index - sentinel
    return FrequentNgrams(
        grams,
        np.array(
            [_gram_bits(grams.to_numpy(), tree, order) for tree in trees.values()]
        ),
    )


def _backoff_nodes(nodes: np.ndarray) -> np.ndarray:
    """Drop the oldest byte of each node. The empty context maps to 0."""
    sentinels = ALPHABET ** np.arange(WORD_BYTES)
    sentinel = sentinels[np.searchsorted(sentinels, nodes, "right") - 1] >> 8
    return np.where(sentinel > 0, nodes & (sentinel - 1) | sentinel, 0)


def _gram_bits(grams: np.ndarray, tree: ContextTree, order: int) -> np.ndarray:
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for size in range(order + 1, 0, -1):
        nodes = grams[pending] % ALPHABET**size + ALPHABET**size
        is_seen, costs = tree.seen.find(nodes)
        bits[pending] += costs
        pending = pending[~is_seen]
        bits[pending] += tree.escapes.find(nodes[~is_seen] >> 8)[1]
    bits[pending] += np.log2(ALPHABET)
    return bits


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    sizes = pc.binary_length(texts).to_numpy()
    undetermined = (sizes == 0) | (not model.trees)
    bits = code_lengths(texts, model) if model.trees else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    labels = np.array([*model.trees, UNDETERMINED], object)
    columns = {
        "lang_pred": pa.array(
            labels[np.where(undetermined, -1, bits.argmin(axis=1))], pa.string()
        ),
        "score": pa.array(
            np.where(
                undetermined, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            )
        ),
        "bits_per_byte": pa.array(min_bits / np.maximum(sizes, 1), mask=undetermined),
    }
    return pa.record_batch(columns).to_struct_array()
