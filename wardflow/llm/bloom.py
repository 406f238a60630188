"""Bloom filters made of built-in functions, which keep most rows of a table out of a shuffle.

A key picks one 64-bit word, and one bit in each of that word's four lanes. A filter is a table
of words, so building it is an aggregation and probing it is a single broadcast join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from wardflow.llm.columns import make_unique_column_name
from wardflow.scratch import checkpointed

KEYS_PER_WORD = 4
LANES = 4
LANE_BITS = 16

# A larger filter is folded onto this many words, which bounds the broadcast at 64 MB of values.
# It then lets more keys through, but still misses none.
MAX_WORDS = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A set of keys that may claim a key it lacks, but never denies one it has."""

    words: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, rows: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """The filter of all values of ``key`` in stored ``rows``. Null is a value."""
        size = min(_estimate_filter_words(rows), max_words)
        word, bits = _hash_to_word_and_bits(key, size)
        words = rows.groupBy(word.alias("word")).agg(
            bit_or(_build_bitmask(bits)).alias("bits")
        )
        return cls(checkpointed(words), size)

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """The filter of the values that occur more than once: the bits that are set twice.

        Only counts per bit are shuffled, after each task has added up its own.
        """
        needed = _estimate_filter_words(rows)
        size = min(needed, max_words)
        word, bits = _hash_to_word_and_bits(key, size * -(-needed // size))
        lanes = [
            shiftrightunsigned("bits", lane * LANE_BITS).bitwiseAND(2**LANE_BITS - 1)
            != 0
            for lane in range(LANES)
        ]
        words = (
            rows.select(word.alias("word"), explode(array(*bits)).alias("bit"))
            .groupBy("word", "bit")
            .count()
            .filter(col("count") > 1)
            .groupBy("word")
            .agg(bit_or("bit").alias("bits"))
            .filter(reduce(and_, lanes))
            .groupBy((col("word") % size).alias("word"))
            .agg(bit_or("bits").alias("bits"))
        )
        return cls(checkpointed(words), size)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be in the set, and those whose key is not. Neither moves."""
        word, bits = _hash_to_word_and_bits(key, self.size)
        number = make_unique_column_name(rows, "word")
        stored = make_unique_column_name(rows, "bits")
        words = broadcast(self.words.toDF(number, stored))
        probed = rows.join(words, word == col(number), "left")
        is_member = (
            col(stored)
            .bitwiseAND(_build_bitmask(bits))
            .eqNullSafe(_build_bitmask(bits))
        )
        return tuple(
            probed.filter(side).drop(number, stored) for side in (is_member, ~is_member)
        )


def transform_candidates(
    docs: DataFrame, listed: DataFrame, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``change`` to the documents with a ``doc_id`` in ``listed``, and to a few others.

    The rest pass straight through, with nulls in any columns that ``change`` adds.
    """
    suspects, others = BloomFilter.of_keys(listed, "doc_id").split(docs, "doc_id")
    return others.unionByName(change(suspects), allowMissingColumns=True)


def bloom_anti_join(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """An anti join on ``doc_id`` that shuffles hardly any of the documents that stay."""
    return transform_candidates(
        docs, listed, lambda rows: rows.join(listed, "doc_id", "left_anti")
    )


def bloom_prefilter(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The documents worth shuffling for an inner join with ``listed`` on ``doc_id``."""
    return BloomFilter.of_keys(listed, "doc_id").split(docs, "doc_id")[0]


def _estimate_filter_words(rows: DataFrame) -> int:
    return rows.count() // KEYS_PER_WORD + 1


def _hash_to_word_and_bits(key: str, size: int) -> tuple[Column, list[Column]]:
    """A key's word and its bit in each lane. It is hashed as text, whatever its integer type."""
    digest = xxhash64(col(key).cast("string"))
    choices = xxhash64(digest)
    places = [
        (
            shiftright(choices, 8 * lane).bitwiseAND(LANE_BITS - 1) + lane * LANE_BITS
        ).cast("int")
        for lane in range(LANES)
    ]
    bits = [call_function("shiftleft", lit(1).cast("long"), place) for place in places]
    return pmod(digest, lit(size)), bits


def _build_bitmask(bits: list[Column]) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
