"""Exact duplicates, found in two passes with a Bloom filter and only built-in functions.

Every text is hashed once. The first pass over the hashes builds a filter of those that may be
repeated. In the second, rows that the filter clears are unique for certain and pass straight
through; only the others are shuffled and compared by their full SHA-256.

Texts are equal if they are identical once each run of ASCII white space is one space. A null
text equals the empty one. Of equal texts the smallest ``doc_id`` stays, a null id coming last,
and of repeated rows one stays. An empty table gives an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    lower,
    row_number,
    sha2,
    unhex,
)

from wardflow.llm.bloom import MAX_WORDS, BloomFilter, transform_candidates
from wardflow.llm.columns import normalise_whitespace, make_unique_column_name
from wardflow.operators.joins import with_group_totals
from wardflow.scratch import checkpointed


def find_duplicates(docs: DataFrame, max_filter_words: int = MAX_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Other columns of ``docs`` are ignored. ``max_filter_words`` bounds the broadcast filter; it
    decides how many rows are shuffled, never the result.
    """
    suspects, unique = _split_by_bloom_filter(docs, max_filter_words)
    same_row = Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(same_row) == 1
    )
    compared = with_group_totals(
        suspects,
        ["digest"],
        spread_by="doc_id",
        keep_id=(F.min("doc_id"), F.min),
        group_size=(count("*"), F.sum),
    ).withColumn("kept", is_kept)
    passed = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    return passed.unionByName(compared).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, max_filter_words: int = MAX_WORDS) -> DataFrame:
    """The rows that ``find_copies`` keeps, with all their columns unchanged.

    Each task reduces its copies of a text to one before the shuffle.
    """
    suspects, _ = _split_by_bloom_filter(docs, max_filter_words)
    same_text = Window.partitionBy(_text_digest()).orderBy(
        asc_nulls_last("doc_id"), "text"
    )
    rank = make_unique_column_name(docs, "rank")

    def first_of_each_text(rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn(rank, row_number().over(same_text))
        return ranked.filter(col(rank) == 1).drop(rank)

    return transform_candidates(docs, suspects, first_of_each_text)


def _split_by_bloom_filter(
    docs: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    digests = checkpointed(docs.select("doc_id", _text_digest().alias("digest")))
    return BloomFilter.of_repeats(digests, "digest", max_words).split(digests, "digest")


def _text_digest() -> Column:
    return unhex(sha2(normalise_whitespace(col("text")), 256))
