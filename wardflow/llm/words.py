"""Word and n-gram hashing. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardflow.llm.batches import lengths_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(NamedTuple):
    """The 64-bit word hashes for a batch of texts, and the offset where each text's words start."""

    hashes: np.ndarray
    bounds: np.ndarray


def hash_words(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array] = lambda x: x
) -> WordHashes:
    """Normalise and hash each word, skipping any that become empty. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    vocab = normalise(encoded.dictionary)
    vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[codes]
    return WordHashes(
        hashes[codes[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so each output bit depends on many input bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count]
    for offset in range(1, ngram_size):
        combined = mix_hashes(combined) + hashes[offset : offset + count]
    return combined
