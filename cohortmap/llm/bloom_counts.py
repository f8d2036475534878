"""A log-frequency Bloom filter: approximate counts in a few bits per key, without storing the keys.

Each count is quantized to a logarithmic level, and its key is inserted once per level up to and including that one.
A lookup probes successive levels until one is absent, so it never underestimates the level, and overestimates it by k
only after k consecutive false positives (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).
"""

from collections.abc import Iterator

import numpy as np

from cohortmap.llm.batches import ragged_indices
from cohortmap.llm.words import combine_hashes

# Each entry sets three bits in each of two 64-bit words. The false positive rate is about 1%, nearly as low as with
# six independent bits, for a third of the memory accesses.
_BITS_PER_ENTRY, _WORDS_PER_ENTRY = 10, 2

# With at least this base, the level of any 64-bit count fits in 16 bits.
MIN_LOG_BASE = 1.01


def level_lower_bounds(base: float) -> np.ndarray:
    """Return the minimum count of each level, starting at level 1. Each is about `base` times the previous one."""
    return np.unique(
        np.ceil(base ** np.arange(np.log(2.0**62) / np.log(base)))
    ).astype(np.int64)


def level_count_estimates(base: float) -> np.ndarray:
    """Return the estimated count of each level, starting at level 0: the geometric mean of its minimum and maximum."""
    lower_bounds = level_lower_bounds(base).astype(float)
    return np.r_[
        0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)), lower_bounds[-1]
    ]


def _iter_bit_positions(
    keys: np.ndarray, level: np.ndarray, num_words: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bitmasks for keys at a given level, in filters of `num_words` words."""
    keys, one = keys.astype(np.uint64), np.uint64(1)
    for hash_index in range(_WORDS_PER_ENTRY):
        hashes = combine_hashes(keys, level * _WORDS_PER_ENTRY + hash_index)
        bitmasks = (
            one << (hashes & 63)
            | one << (hashes >> 6 & 63)
            | one << (hashes >> 12 & 63)
        )
        yield ((hashes >> 32).view(np.int64) * num_words) >> 32, bitmasks


def build_bloom_filter(keys: np.ndarray, counts: np.ndarray, base: float) -> bytes:
    """Build a Bloom filter sized for the given distinct keys and their counts."""
    key_indices, level_indices = ragged_indices(
        np.searchsorted(level_lower_bounds(base), counts, "right")
    )
    words = np.zeros(8 + len(key_indices) * _BITS_PER_ENTRY // 64, np.uint64)
    for word_indices, bitmasks in _iter_bit_positions(
        keys[key_indices], (level_indices + 1).view(np.uint64), np.int64(len(words))
    ):
        np.bitwise_or.at(words, word_indices, bitmasks)
    return words.tobytes()


def probe_levels(
    filters: np.ndarray,
    byte_offsets: np.ndarray,
    byte_sizes: np.ndarray,
    keys: np.ndarray,
    base: float,
) -> np.ndarray:
    """Estimate each key's level from its filter, given by an offset and size in `filters`. Size 0 means empty."""
    words = filters.view(np.uint64)
    levels = np.zeros(len(keys), np.int16)
    active_indices = np.flatnonzero(byte_sizes)
    for level in range(1, len(level_count_estimates(base))):
        word_offsets = byte_offsets[active_indices] >> 3
        missing_bits = np.zeros(len(active_indices), np.uint64)
        for word_indices, bitmasks in _iter_bit_positions(
            keys[active_indices], np.uint64(level), byte_sizes[active_indices] >> 3
        ):
            missing_bits |= bitmasks & ~words[word_offsets + word_indices]
        active_indices = active_indices[missing_bits == 0]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels
