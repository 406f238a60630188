"""Shingle sets, bottom-k sketches, and similarity comparison within a block of documents."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.batches import lengths_to_offsets, concat_ranges, find_run_boundaries
from wardflow.llm.words import hash_ngrams, hash_words

# Maximum probability that the sketch comparison misses a pair of near duplicates.
FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection by Jaccard similarity of word shingle sets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words has a single
    shingle containing all of them. A text with no words has no shingles and matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.sketch_size < 1025
        ):
            raise ValueError(f"out of range: {self}")

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so similarities exactly equal to it match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, ascending. The first k form its sketch."""
        hashes, bounds = hash_words(pc.ascii_lower(texts))
        shingles = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(bounds.tolist()):
            if end - start < self.shingle_words:
                sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(doc_shingles[find_run_boundaries(doc_shingles)[:-1]])
        return sets

    def least_agreement(self) -> int:
        """Return the minimum number of values two near duplicates share in a full union sketch.

        The bound holds except with probability ``FALSE_NEGATIVE_RATE``.
        """
        n, p = self.sketch_size, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1, sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))
        )

    def least_overlap(self, sizes: np.ndarray, min_agreement: int) -> np.ndarray:
        """Return, for each set size, the minimum sketch overlap with any near duplicate.

        Small sets can differ in only a few values, which is tighter than the probabilistic bound.
        """
        numerator, denominator = self.ratio()
        max_difference = sizes * (denominator - numerator) // numerator
        full_sketch_overlap = np.maximum(
            min_agreement, self.sketch_size - max_difference
        )
        return np.minimum(-(-sizes * numerator // denominator), full_sketch_overlap)

    def merge_groups(
        self, texts: pa.Array, groups: np.ndarray, min_agreement: int
    ) -> np.ndarray:
        """Merge the ``groups`` of near duplicates and return each text's smallest merged group id.

        Texts already in the same group are not compared, so a duplicate cluster takes linear time.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        unique_hashes, codes = np.unique(np.concatenate(sets), return_inverse=True)
        columns = np.arange(self.sketch_size)
        padded = np.append(codes, len(unique_hashes))
        sketches = padded[
            np.where(columns < sizes[:, None], offsets[:-1, None] + columns, -1)
        ]
        rank_lookup = np.zeros(len(unique_hashes) + 1, np.int32)
        numerator, denominator = self.ratio()
        groups = groups.copy()

        for row in np.flatnonzero(sizes[:-1]):
            size = sizes[row]
            row_codes = codes[offsets[row] : offsets[row + 1]]
            size_mask = denominator * np.minimum(sizes, size) >= numerator * np.maximum(
                sizes, size
            )
            candidates = row + np.flatnonzero(
                (size_mask & (groups != groups[row]))[row:]
            )
            if not len(candidates):
                continue
            rank_lookup[row_codes] = np.arange(1, size + 1)
            estimates = self._estimate(
                rank_lookup[sketches[candidates]], size + sizes[candidates]
            )
            candidates = candidates[estimates >= min_agreement / self.sketch_size]
            is_shared = (
                rank_lookup[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                > 0
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            rank_lookup[row_codes] = 0
            matches = candidates[
                denominator * overlap
                >= numerator * (size + sizes[candidates] - overlap)
            ]
            if len(matches):
                matched_groups = groups[np.append(matches, row)]
                groups[np.isin(groups, matched_groups)] = matched_groups.min()
        return groups

    def _estimate(self, ranks: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Estimate one query set's Jaccard similarity to each candidate from their union sketch.

        ``ranks`` holds the rank of each candidate sketch value in the query set, or 0 if absent.
        """
        in_both = (ranks > 0) & (ranks <= self.sketch_size)
        running_overlap = np.cumsum(in_both, axis=1, dtype=np.int32)
        rank_in_union = (
            ranks + np.arange(1, self.sketch_size + 1, dtype=np.int32) - running_overlap
        )
        match_counts = (in_both & (rank_in_union <= self.sketch_size)).sum(axis=1)
        return match_counts / np.minimum(
            self.sketch_size, summed_sizes - running_overlap[:, -1]
        )
