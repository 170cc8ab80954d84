"""Load public tokenizer files and batch-encode texts, encoding each distinct word only once."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken

from txrisk.llm.tasks import sizes_to_offsets, to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Larger slices have a lower ratio of distinct words, so they benefit more from deduplication.
ENCODING_SLICE_BYTES = 12 * 2**20

# Pre-tokenization pattern for byte-level vocabularies. A token never spans two matches.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of UTF-8 leading bytes that may start a whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(name: str) -> bytes:
    """Read a tokenizer file by path, or by name in ``$TOKENIZER_DIR``. Executors receive its contents with the task."""
    return (Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / name).read_bytes()


def encode_by_word(
    texts: list[bytes],
    find_word_starts: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.LargeBinaryArray], pa.ListArray],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``texts`` and return the concatenated token ids and per-text offsets.

    ``find_word_starts`` marks the byte positions where a text can be split without changing its token ids. The
    resulting words are deduplicated, so each is encoded only once.
    """
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    if not data:
        return np.empty(0, np.int32), text_offsets
    is_boundary = np.append(find_word_starts(np.frombuffer(data, np.uint8)), True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    dict_encoded = words.dictionary_encode()
    token_ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return (
        token_ids.values.to_numpy(),
        token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
    )


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary built from the contents of a rank file. Special tokens are encoded as plain text."""

    ranks: bytes = field(compare=False, repr=False)
    # Cache key for the worker's encoder. Each task has its own copy, so lookups must avoid comparing entire files.
    digest: bytes = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "digest", hashlib.sha256(self.ranks).digest())

    @classmethod
    def load(cls, name: str = "byte_bpe_50k.tiktoken") -> Self:
        """Load a vocabulary from a file; see :func:`read_tokenizer`."""
        return cls(read_tokenizer(name))

    @property
    def end_id(self) -> int:
        """The EOS token id: the first id past the vocabulary, which encoding never produces."""
        return len(_load_vocabulary(self)[1])

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return len(_load_vocabulary(self)[0].encode_ordinary(text))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the concatenated token ids and per-text offsets."""
        return encode_by_word(texts, _find_word_starts, self._encode_words)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode ``words``, using one call per run of space-prefixed words, which cannot merge with the previous word."""
        encoding, token_sizes = _load_vocabulary(self)
        word_offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = words.buffers()[2].to_pybytes()
        is_space_prefixed = _find_word_starts(np.frombuffer(data, np.uint8))[
            word_offsets[:-1]
        ] & (np.diff(word_offsets) > 1)
        runs = pairwise(
            [0, *word_offsets[:-1][~is_space_prefixed].tolist(), word_offsets[-1]]
        )
        token_ids = np.concatenate(
            [
                encoding.encode_to_numpy(
                    data[start:stop].decode(), disallowed_special=()
                )
                for start, stop in runs
            ]
        )
        return to_list_array(
            token_ids.astype(np.int32),
            np.searchsorted(sizes_to_offsets(token_sizes[token_ids]), word_offsets),
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    return np.append((data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]], False)


@lru_cache(maxsize=2)
def _load_vocabulary(
    vocabulary: ByteVocabulary,
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the tiktoken encoder and the size of each token in bytes."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.ranks.splitlines())
    }
    token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    token_sizes[list(ranks.values())] = [len(token) for token in ranks]
    return (
        tiktoken.Encoding(
            "ranks",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        token_sizes,
    )
