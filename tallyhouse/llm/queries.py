"""Report queries that run each corpus operator with production settings on a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.folders import store
from tallyhouse.llm import chat
from tallyhouse.llm.decontamination import mark_contaminated
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.mixing import mix_sources, round_robin_weights
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.url_filter import (
    UrlRule,
    has_banned_word,
    classify_urls,
    looks_like_spam,
)

log = logging.getLogger(__name__)

PSEUDONYM_KEY_CONF = "spark.tallyhouse.pseudonyms.secret"
PUBLIC_DEMO_KEY = "public key for trial runs"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in ``PSEUDONYM_KEY_CONF``, or log a warning and fall back to the public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse the pseudonyms of this run",
        PSEUDONYM_KEY_CONF,
    )
    return PUBLIC_DEMO_KEY


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with round-robin weights 3, 1 and 2, a budget of 1.5x the total word count, and at most two epochs."""
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from model training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. Base detections match the four plain phrases and count even if suppressed."""

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection["evidence"] == "phrase"
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        join_labels(base_detections["label"]).alias("base_labels"),
        join_labels(concat(base_detections["label"], "labels")).alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to the spam rate of its host and related hosts.

    Pages are unlabeled, so a page counts as spam if its URL has a banned word or its text looks like spam.
    """
    is_spam = has_banned_word(col("url")) | looks_like_spam(col("html"))
    labeled_pages = read_table(spark, folder, "pages").select(
        "page_id", "url", is_spam.alias("spam")
    )
    classified_pages = classify_urls(store(labeled_pages), col("spam"), URL_RULES)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text messages, then hash the turns and loss text parsed back from the output."""
    formatted = chat.format_conversations(
        messages.withColumn("parts", chat.text_parts(col("text")))
    )
    turns = chat.parse_turns(col("text"))
    loss_text = chat.extract_loss_text(col("text"), col("loss_spans"))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted.withColumns({"turns": turns, "trained": loss_text}).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        size("attachments").cast("long").alias("n_attachments"),
        "n_tokens",
    )


def pii_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced, and what kinds there were."""
    pseudonymized = pseudonymize(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        array_join("pii_kinds", ",").alias("kinds"),
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing the 100-byte substrings that occur earlier in the corpus."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(read_table(spark, folder, "documents"), length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words the standard mix samples from each document, as ``taken``."""
    mixed = standard_mix(read_table(spark, folder, "documents"))
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality metrics and rule results. ``base_failed`` flags documents that are too short or repetitive."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("failed_rules", lit(["length", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated, and which benchmark items it contains."""
    annotated_docs = mark_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return annotated_docs.select(
        "doc_id",
        "contaminated",
        "containment",
        size("item_ids").cast("long").alias("n_items"),
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at a 90% Jaccard similarity threshold on three-word shingles."""
    components = jaccard_components(
        read_table(spark, folder, "documents"), width=3, percent=90
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")
