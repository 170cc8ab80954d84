"""Vectorized word tokenization and hashing for batches of text."""

import numpy as np
import xxhash

from txrisk.llm.tasks import sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """A batch of ``texts`` split into ASCII-lowercased words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at offset ``text_starts[t]`` in ``data`` and contains
    the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: list[bytes], separators: bytes):
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in ``word_indices``."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words in the index range ``[start, stop)``, which must not be empty."""
        return self.data[self.starts[start] : self.ends[stop - 1]].split()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            sizes.astype(np.uint64) * _GOLDEN_RATIO_64
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            next_blocks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending.tolist():
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each word n-gram, indexed by its first word. N-grams may cross text boundaries."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)
