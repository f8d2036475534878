"""Vectorized tokenization of text batches into flat arrays of word offsets and 64-bit hashes."""

import numpy as np
import pyarrow as pa

from cohortmap.llm.batches import to_utf8_bytes, offsets, ragged_indices

# Word separator bytes. All are ASCII, so multi-byte UTF-8 characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 constants: the increment and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def combine_hashes(prefix_hash: np.ndarray, last_hash: np.ndarray) -> np.ndarray:
    """Hash a word sequence by combining the hash of its prefix with the hash of its last word."""
    return mixed(prefix_hash * _GOLDEN + last_hash)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` words starting at each position. Windows can cross text boundaries."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    ngram_hashes = hashes.copy()
    for offset in range(1, length):
        ngram_hashes *= _GOLDEN
        ngram_hashes += padded[offset : offset + len(hashes)]
    return mixed(ngram_hashes)


class TokenizedTexts:
    """A batch of texts tokenized into words.

    Word i is `data[starts[i]:ends[i]]`, and text t contains words `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    A null text has no words. `lower` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        encoded_texts = to_utf8_bytes(texts)
        # Spaces delimit the texts and pad the buffer so that an 8-byte read from any word start stays in bounds.
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = data.lower() if lower else data
        self._in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        word_boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.text_starts = 1 + offsets(
            np.array([len(text) + 1 for text in encoded_texts], np.int64)
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        buffers = pa.py_buffer(offsets(self.lengths)), pa.py_buffer(word_bytes)
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_length` bytes if given."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mixed(
                uint64_view[start]
                << (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
            )

        word_hashes = hash_chunk(self.starts, lengths) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = ragged_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        byte_offset = 8 * (chunk_idx + 1)
        tail_hashes = hash_chunk(
            self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
        )
        np.add.at(
            word_hashes,
            word_idx,
            combine_hashes(tail_hashes, byte_offset.view(np.uint64)),
        )
        return mixed(word_hashes)
