"""Remove passages that already occurred earlier in the corpus, using word-level suffix trees.

``repeat_starts`` prunes the suffixes that cannot start a maximal repeat. The remaining suffixes
are materialised with their text and ``suffix_trees`` finds the repeats among them, so a hash
collision never removes a word. Each suffix is truncated where the next one starts, which keeps
their total size linear in the corpus size; a longer repeat is reported as overlapping spans.

Occurrences are ordered by ``doc_id``, then by start position. A null text has no words. Rows that
share a ``doc_id`` are treated as one document: the same word positions are removed from each, and
duplicate rows do not match each other. Rows with a null id are not matched and keep their text.
Other columns are ignored, and empty input returns an empty result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    sort_array,
    struct,
)

from wardflow.llm.batches import (
    Batches,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    split_batches,
    to_record_batches,
    iter_tuples,
)
from wardflow.llm.bloom import transform_candidates, bloom_prefilter
from wardflow.llm.repeat_starts import mark_candidate_windows
from wardflow.llm.suffix_trees import find_repeated_suffixes
from wardflow.scratch import checkpointed, staging

MIN_WORDS = 50
GROUP_BYTES = 2**24
LABEL_CACHE_SIZE = 2**17

_SUFFIX_SCHEMA = "doc_id long, start int, label string"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: int, end: int>>"
)


def find_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return each document's ``repeats``: spans of ``min_words`` or more words seen earlier.

    Documents without repeats are omitted. A repeat has a ``start`` and a ``length`` in words, and
    may overlap others. ``group_bytes`` is the approximate text size per task; it does not affect
    the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = _select_id_and_text(docs).filter(col("doc_id").isNotNull())
    with staging(docs.sparkSession) as stage:
        marks = stage(
            mark_candidate_windows(docs, min_words, group_bytes)
            .groupBy("doc_id")
            .agg(
                sort_array(collect_set(struct("start", "windows", "begins"))).alias(
                    "marks"
                )
            )
        )
        suffixes = stage(
            _build_suffixes(
                bloom_prefilter(docs, marks).join(marks, "doc_id"), min_words
            )
        )
        is_leaf = col("label").isNotNull()
        known_repeats = suffixes.filter(~is_leaf).select(
            "doc_id", "start", lit(min_words).alias("length")
        )
        return checkpointed(
            find_repeated_suffixes(suffixes.filter(is_leaf), min_words, group_bytes)
            .unionByName(known_repeats)
            .groupBy("doc_id")
            .agg(sort_array(collect_list(struct("start", "length"))).alias("repeats"))
        )


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove repeated passages from each row's text.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed``, which
    lists the maximal removed spans as zero-based word indices with an exclusive ``end``. A word
    is removed together with its trailing whitespace; all other whitespace is preserved.
    """
    repeats = find_duplicate_substrings(docs, min_words, group_bytes)
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def remove_repeats(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc_id, *_remove_spans(*rest))
            for doc_id, *rest in iter_tuples(split_batches(batches, "text"))
        )
        return to_record_batches(rows, schema, lambda row: len(row[1] or ""))

    return (
        transform_candidates(
            _select_id_and_text(docs),
            repeats,
            lambda df: df.join(repeats, "doc_id", "left"),
        )
        .select("doc_id", col("text").cast("binary"), "repeats.start", "repeats.length")
        .mapInArrow(remove_repeats, _RESULT_SCHEMA)
    )


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(docs).select(col("doc_id").cast("long"), "text")


def _build_suffixes(marked_docs: DataFrame, min_words: int) -> DataFrame:
    """Build the suffix tree leaves. A window already seen in the same task gets a null label."""
    schema = ddl_to_arrow_schema(_SUFFIX_SCHEMA)

    def iter_leaves(docs: Iterable[tuple]) -> Iterator[tuple]:
        first_seen = {}
        for doc_id, text, *marks in docs:
            words = (text or b"").split()
            for start, last in _find_window_ranges(zip(*marks)):
                if start + min_words > len(words):
                    break
                label = b" ".join(words[start : last + min_words]) + b" "
                position = (doc_id, start)
                if start == last and first_seen.setdefault(label, position) < position:
                    label = None
                yield doc_id, start, label
                if len(first_seen) > LABEL_CACHE_SIZE:
                    first_seen.clear()

    def build_leaf_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = iter_leaves(iter_tuples(split_batches(batches, "text")))
        return to_record_batches(rows, schema, lambda row: len(row[2] or ""))

    mark_columns = ["marks.start", "marks.windows", "marks.begins"]
    sorted_docs = marked_docs.sortWithinPartitions("doc_id")
    return sorted_docs.select(
        "doc_id", col("text").cast("binary"), *mark_columns
    ).mapInArrow(build_leaf_batches, _SUFFIX_SCHEMA)


def _find_window_ranges(marks: Iterable[tuple[int, int, bool]]) -> list[list[int]]:
    """Pair each window that starts a repeat with the last window that continues it."""
    ranges = []
    for start, n_windows, starts_repeat in marks:
        if starts_repeat:
            ranges += ([window, window] for window in range(start, start + n_windows))
        elif ranges and ranges[-1][1] == start - 1:
            ranges[-1][1] += n_windows
    return ranges


def _remove_spans(
    text: bytes | None, starts: list[int] | None, lengths: list[int] | None
) -> tuple:
    if not text or not starts:
        return text, len((text or b"").split()), 0, []
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words = len(offsets) - 1

    coverage_deltas = np.zeros(n_words + 1, np.int64)
    np.add.at(coverage_deltas, np.minimum(starts, n_words), 1)
    np.add.at(coverage_deltas, np.minimum(np.add(starts, lengths), n_words), -1)
    is_removed = np.cumsum(coverage_deltas) > 0
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
    retained_ranges = np.concatenate([[0], offsets[span_bounds], [len(text)]]).reshape(
        -1, 2
    )
    spans = list(map(tuple, span_bounds.reshape(-1, 2).tolist()))
    return (
        b"".join(text[start:end] for start, end in retained_ranges),
        n_words,
        int(is_removed.sum()),
        spans,
    )
