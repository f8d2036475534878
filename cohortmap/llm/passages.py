"""Split texts into passages and extract language-agnostic numeric features from each passage."""

import string

import numpy as np
import pyarrow as pa

from cohortmap.llm.batches import offsets, ragged_indices
from cohortmap.llm.words import TokenizedTexts, combine_hashes, window_hashes

# Byte classes: lowercase, uppercase, digits, periods and commas, other punctuation, spaces, newlines, non-ASCII.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
    b" ",
    b"\n",
    bytes(range(128, 256)),
]
_INDIVIDUAL_BYTE_FEATURES = (string.ascii_lowercase + string.punctuation).encode()
_BYTE_FEATURE_MATRIX = np.array(
    [
        [code in byte_class for byte_class in _BYTE_CLASSES]
        + [code == byte for byte in _INDIVIDUAL_BYTE_FEATURES]
        for code in range(256)
    ],
    float,
)
_WORD_LENGTH_BINS = 16
_WORD_HASH_BUCKETS = 64

FEATURE_COUNT = (
    _BYTE_FEATURE_MATRIX.shape[1] + _WORD_LENGTH_BINS + _WORD_HASH_BUCKETS + 4
)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `passage_words` words; a text with no words yields one empty
    passage. The features are the square roots of the relative frequencies of byte classes, word lengths and word hash
    buckets, the fractions of repeated words and trigrams, and the passage length.
    """
    words = TokenizedTexts(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    num_passages = passage_counts.sum()
    text_idx, word_pos = ragged_indices(words.counts)
    passage_idx = (
        offsets(passage_counts)[text_idx]
        + word_pos * passage_counts[text_idx] // words.counts[text_idx]
    )

    def compute_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            row_idx * num_bins + bin_idx, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    # Each word's byte range extends to the next word in the same text, so it includes trailing whitespace.
    word_ends = np.minimum(
        np.append(words.starts[1:], len(words.data)), words.text_starts[text_idx + 1]
    )
    word_idx, byte_offset = ragged_indices(word_ends - words.starts)
    byte_values = np.frombuffer(words.data, np.uint8)[
        words.starts[word_idx] + byte_offset
    ]

    hashes = words.hashes()
    repeats_previous_word = (word_pos > 0) & (hashes == np.roll(hashes, 1))
    is_repeated_in_passage = _flag_duplicates(
        combine_hashes(passage_idx.view(np.uint64), hashes)
    )
    is_repeated_trigram = _flag_duplicates(
        combine_hashes(text_idx.view(np.uint64), window_hashes(hashes, 3))
    )
    is_repeated_trigram &= word_pos + 3 <= words.counts[text_idx]
    features = [
        np.sqrt(
            compute_frequencies(passage_idx[word_idx], byte_values, 256)
            @ _BYTE_FEATURE_MATRIX
        ),
        np.sqrt(
            compute_frequencies(
                passage_idx,
                np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
            )
        ),
        np.sqrt(
            compute_frequencies(
                passage_idx,
                (hashes % _WORD_HASH_BUCKETS).view(np.int64),
                _WORD_HASH_BUCKETS,
            )
        ),
        *(
            compute_frequencies(passage_idx, mask, 2)[:, 1:]
            for mask in (
                repeats_previous_word,
                is_repeated_in_passage,
                is_repeated_trigram,
            )
        ),
        np.sqrt(np.bincount(passage_idx, minlength=num_passages) / passage_words)[
            :, None
        ],
    ]
    return np.hstack(features).astype(np.float16), passage_counts


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    """Flag values that occurred earlier. Relies on dictionary codes being assigned in order of first appearance."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
