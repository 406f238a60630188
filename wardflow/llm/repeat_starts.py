"""Find the suffixes that can start a maximal repeat, so the suffix trees can omit the rest.

Most text is unique, and most positions in a repeat only extend it. Both cases can be detected
from a small sample of positions. Each window of ``min_words`` words uses its minimum-hash n-gram
as an anchor, so identical windows have identical anchors and adjacent windows usually share one
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Across the corpus:

* if an anchor occurs only once, its windows cannot be repeated;
* if an anchor is always preceded by the same words, its windows only extend the previous window;
* the windows of any other anchor may start a repeat. Hot anchors are always treated this way,
  so each task can resolve its occurrences of a very frequent passage locally.

The classification depends only on a window's words, so all copies of a passage split identically.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from wardflow.llm.batches import (
    Batches,
    ddl_to_arrow_schema,
    split_batches,
    concat_ranges,
    find_run_boundaries,
)
from wardflow.llm.words import hash_ngrams, hash_words, mix_hashes

HOT_ANCHOR_THRESHOLD = 256
ANCHOR_BUFFER_SIZE = 2**19

# One anchor occurrence, shared by ``windows`` consecutive windows from word offset ``start``.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("context", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
    ]
)
# Sentinel context values: "differs from all other contexts" and "already marked as a repeat start".
_DISTINCT, _SETTLED = 0, 1
_RESULT_SCHEMA = "doc_id long, start int, windows int, begins boolean"


def mark_candidate_windows(
    docs: DataFrame, min_words: int, bucket_bytes: int
) -> DataFrame:
    """Return runs of possibly repeated windows, with ``begins`` flagging candidate repeat starts.

    Each task compares the anchors of roughly ``bucket_bytes`` of text.
    """
    num_buckets = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // bucket_bytes + 1
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def partition_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for occurrences in _buffer_arrays(
            _find_anchor_occurrences(batch, min_words)
            for batch in split_batches(batches, "text")
        ):
            yield _pack_by_bucket(
                np.concatenate(_resolve_hot_anchors(occurrences)), num_buckets
            )

    def compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = (
            b"".join(batch["uses"].to_pylist())
            for batch in split_batches(batches, "uses")
        )
        for occurrences, is_start in _find_repeat_starts(
            _buffer_arrays(np.frombuffer(buf, _OCCURRENCE_DTYPE) for buf in payloads)
        ):
            columns = [
                np.ascontiguousarray(occurrences[name]) for name in schema.names[:-1]
            ]
            yield pa.record_batch([*columns, is_start], schema=schema)

    bucketed = docs.mapInArrow(
        partition_anchors, "bucket long, uses binary"
    ).repartition(num_buckets, "bucket")
    return bucketed.groupBy("bucket").applyInArrow(compare_anchors, _RESULT_SCHEMA)


def _find_anchor_occurrences(docs: pa.RecordBatch, min_words: int) -> np.ndarray:
    hashes, bounds = hash_words(docs["text"])
    window_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - min_words + 1, 0)
    )
    if not len(window_starts):
        return np.empty(0, _OCCURRENCE_DTYPE)
    anchor_words = max(1, 2 * min_words // 5)
    num_ngrams = min_words - anchor_words + 1
    ngrams = hash_ngrams(hashes, anchor_words)
    selected = (
        window_starts
        + sliding_window_view(ngrams, num_ngrams).argmin(axis=1)[window_starts]
    )
    run_bounds = find_run_boundaries(selected)
    first_window = window_starts[run_bounds[:-1]]
    anchor_pos = selected[run_bounds[:-1]]
    doc_index = np.searchsorted(bounds, first_window, side="right") - 1

    # The ``num_ngrams`` words before an anchor include the word preceding each of its windows.
    context = np.zeros(len(anchor_pos), np.uint64)
    for offset in range(1, num_ngrams + 1):
        context = mix_hashes(context) + hashes[anchor_pos - offset]

    occurrences = np.empty(len(anchor_pos), _OCCURRENCE_DTYPE)
    occurrences["anchor"] = mix_hashes(ngrams[anchor_pos])
    occurrences["context"] = np.where(
        anchor_pos - num_ngrams < bounds[doc_index], _DISTINCT, context | np.uint64(2)
    )
    occurrences["doc_id"] = docs["doc_id"].to_numpy()[doc_index]
    occurrences["start"] = first_window - bounds[doc_index]
    occurrences["windows"] = np.diff(run_bounds)
    return occurrences


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= ANCHOR_BUFFER_SIZE:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _resolve_hot_anchors(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pending occurrences, sorted by anchor, and the resolved hot-anchor occurrences.

    One occurrence of each hot anchor also stays pending, as a marker for those from other tasks.
    """
    occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    bounds = find_run_boundaries(occurrences["anchor"])
    counts = np.diff(bounds)
    is_pending = np.repeat(counts < HOT_ANCHOR_THRESHOLD, counts)
    resolved = occurrences.compress(~is_pending)
    resolved["context"] = _SETTLED
    marker_indices = bounds[:-1][counts >= HOT_ANCHOR_THRESHOLD]
    occurrences["context"][marker_indices] = _DISTINCT
    is_pending[marker_indices] = True
    return occurrences.compress(is_pending), resolved


def _pack_by_bucket(occurrences: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack occurrences into one binary row per bucket.

    Resolved occurrences need not be co-located by anchor, so they are distributed evenly.
    """
    position_hash = mix_hashes(
        mix_hashes(occurrences["doc_id"].astype(np.uint64))
        + occurrences["start"].astype(np.uint64)
    )
    bucket_key = np.where(
        occurrences["context"] == _SETTLED, position_hash, occurrences["anchor"]
    )
    bucket = (bucket_key >> np.uint64(24)).astype(np.int64) % num_buckets
    order = np.argsort(bucket, kind="stable")
    starts = find_run_boundaries(bucket[order])[:-1]
    packed = [part.tobytes() for part in np.split(occurrences.take(order), starts[1:])]
    return pa.record_batch({"bucket": bucket[order][starts], "uses": packed})


def _find_repeat_starts(
    buffers: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a bucket's repeated anchor occurrences with a mask of candidate repeat starts."""
    pending = np.empty(0, _OCCURRENCE_DTYPE)
    for buffer in buffers:
        is_resolved = buffer["context"] == _SETTLED
        pending, hot = _resolve_hot_anchors(
            np.concatenate([pending, buffer.compress(~is_resolved)])
        )
        resolved = np.concatenate([buffer.compress(is_resolved), hot])
        yield resolved, np.ones(len(resolved), bool)

    bounds = find_run_boundaries(pending["anchor"])
    counts = np.diff(bounds)
    min_context = np.minimum.reduceat(pending["context"], bounds[:-1])
    max_context = np.maximum.reduceat(pending["context"], bounds[:-1])
    is_repeated = np.repeat(counts > 1, counts)
    is_start = np.repeat(
        (min_context != max_context) | (min_context == _DISTINCT), counts
    )
    yield pending.compress(is_repeated), is_start[is_repeated]
