"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymize and mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of name. Every stage processes
text of any length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import build_session
from tallyhouse.folders import ScratchFolder
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import explode_copies
from tallyhouse.llm.pseudonyms import pseudonymize_column
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import get_pseudonym_key, read_table, standard_mix


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty text. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Exact duplicates also form a cluster, and null ids sort last. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80 percent of a benchmark item's five-word shingles.

    Each row is evaluated on its own text, regardless of id, so null and empty texts are kept.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, percent=80
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms. Every row stays, every text keeps its length, and null stays null."""
    return docs.withColumn(
        "text", pseudonymize_column(docs["text"], get_pseudonym_key(spark))["text"]
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample zero, one or two copies of each document according to its source weight, numbered by ``epoch``.

    Null is treated as its own source, and duplicate rows are sampled together. Input columns named
    ``size``, ``source_size``, ``target``, ``copies`` or ``epoch`` are not preserved.
    """
    return explode_copies(standard_mix(docs)).drop(
        "size", "source_size", "target", "copies"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", hide_personal_data),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the checkpoint directory.

    Each output is deleted once the next is written. The final output is deleted on application exit.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dirs = []
    for _, stage in STAGES:
        scratch_dirs.append(ScratchFolder(spark))
        docs = scratch_dirs[-1].store(stage(spark, docs, sf_dir))
        scratch_dirs[-1].remove_at_exit()
        if len(scratch_dirs) > 1:
            scratch_dirs.pop(0).remove()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
