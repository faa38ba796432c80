"""Helpers for small test corpora. All texts, names and numbers in this directory are synthetic."""

import random

from pyspark.sql import functions as F

# Column names the operators use internally, plus some that commonly break column resolution.
COLLIDING_COLUMNS = (
    "document",
    "document_",
    "found",
    "result",
    "position",
    "hash",
    "line",
    "words",
    "count",
    "key",
    "group",
    "doc",
    "base",
    "label",
    "origin",
    "node",
    "_share",
    "_draw",
    "a.b",
    "Digest",
)


def documents(spark, texts, ids=None, n_partitions=3):
    rows = list(zip(ids or range(len(texts)), texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        n_partitions
    )


def with_colliding_columns(df, *output_columns):
    """Add columns that collide with the operators' internal columns and ``output_columns``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *output_columns)}
    )


def assert_colliding_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
