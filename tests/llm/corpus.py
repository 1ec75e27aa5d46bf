"""Synthetic documents for the corpus tests."""

import random
import re

import pyarrow.parquet as pq

from tests.support import create_df

FUNCTION_WORDS = "the of and to a in is that".split()


def generate_prose(seed, n_words):
    """Generate random words, mixed with enough function words to resemble prose."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices("abdefghiklmnoprstuvwé", k=rng.randint(4, 8)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in ``text`` with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices("jqxyz", k=6))
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Build a DataFrame of up to three partitions from ``(doc_id, text)`` pairs or texts numbered from 0."""
    rows = [
        doc if isinstance(doc, tuple) else (index, doc)
        for index, doc in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def read_parquet_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def values_by_doc_id(df, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
