"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame

from tests.support import make_df


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or texts (ID defaults to index)."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return make_df(spark, records, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one with a dotted name."""
    return df.selectExpr("*", *[f"'theirs' AS `{name}`" for name in (*names, "a.b")])


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words
