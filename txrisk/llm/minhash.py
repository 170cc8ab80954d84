"""Per-batch MinHash and LSH forest computations (Bawa, Condie and Ganesan, 2005)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from txrisk.llm.tasks import sizes_to_offsets, to_list_array, to_utf8_bytes
from txrisk.llm.words import WHITESPACE, TokenizedTexts, mix64, hash_ngrams

DIGIT_BYTES = 2

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForest:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. Each tree reads the MinHash signature from a different offset. Texts with the same first ``root_depth``
    digits share a root, under which regions of more than ``region_size`` texts are split on up to ``path_depth`` more
    digits. The tree count keeps the probability that a pair exactly at the threshold shares no root below
    ``miss_rate``. A task resolving an oversized bucket holds two blocks of about ``block_shingles`` shingles each.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    root_depth: int = 5
    path_depth: int = 8
    region_size: int = 8
    block_shingles: int = 100_000

    @property
    def trees(self) -> int:
        """The number of trees, each using a different ordering of the signature."""
        tree_miss_rate = max(
            1 - (self.percent / 100) ** self.root_depth, self.miss_rate
        )
        return max(
            ceil(log(self.miss_rate) / log(tree_miss_rate)),
            ceil(self.path_depth / self.root_depth),
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        shingle_sets = list(self._sets(texts))
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets([len(hashes) for hashes in shingle_sets]),
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count, shingle set ``fingerprint`` and MinHash ``signature``."""
        multipliers = (
            mix64(
                np.arange(1, self.trees * self.root_depth + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        shingle_sets = list(self._sets(texts))
        columns = [
            pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
                pa.binary(),
            ),
            pa.array(
                [
                    _minhash_signature(hashes.astype(np.uint32), multipliers)
                    for hashes in shingle_sets
                ],
                pa.binary(),
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "signature"]
        )

    def parities(self, texts: pa.Array) -> pa.BinaryArray:
        """Build a parity bitmap for each text, in which every shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference,
        so it can prune candidate pairs without false negatives.
        """

        def build_bitmap(hashes: np.ndarray) -> bytes:
            n_bits = 64 << (len(hashes) // 32).bit_length()
            return np.packbits(
                np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
            ).tobytes()

        return pa.array(
            [build_bitmap(hashes) for hashes in self._sets(texts)], pa.binary()
        )

    def allows(self, difference_size, total_size):
        """Check the Jaccard threshold given the size of two sets' symmetric difference and the sum of their sizes."""
        return difference_size * (100 + self.percent) <= total_size * (
            100 - self.percent
        )

    def confirms(self, texts: pa.Array, others: pa.Array) -> pa.BooleanArray:
        """Verify each pair of texts using the exact Jaccard similarity of their unhashed shingles."""
        shingle_sets = (
            map(self._exact_set, to_utf8_bytes(side)) for side in (texts, others)
        )
        return pa.array(map(self._are_linked, *shingle_sets), pa.bool_())

    def neighbours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Generate candidate pairs from entries sorted by ``root`` and ``path``.

        Each entry descends the tree until at most ``region_size`` entries share its prefix, and is paired with those.
        It is also paired with the next entry under its root, its longest prefix match among later entries at any depth.
        """
        window_size, carryover = self.region_size, []
        for batch in batches:
            entries = pa.concat_batches([*carryover, batch])
            carryover = [entries[-window_size:]]
            doc_ids = entries["doc_id"].to_numpy()
            roots = entries["root"].to_numpy()
            digits = np.frombuffer(
                b"".join(to_utf8_bytes(entries["path"])), np.uint16
            ).reshape(-1, self.path_depth)
            adjacent_lcp = np.where(
                roots[1:] == roots[:-1],
                (digits[1:] == digits[:-1]).cumprod(axis=1).sum(axis=1),
                -1,
            )
            # lcp[i, k] is the longest common prefix length of entries i and i + k + 1, or -1 if their roots differ.
            lcp_windows = sliding_window_view(
                np.pad(adjacent_lcp, (0, window_size), constant_values=-1), window_size
            )
            lcp = np.minimum.accumulate(lcp_windows, axis=1)
            split_depth = sliding_window_view(
                np.pad(lcp[:, -1], (window_size, 0), constant_values=-1),
                window_size + 1,
            ).max(axis=1)
            is_candidate = lcp > split_depth[:, None]
            is_candidate[:, 0] = lcp[:, 0] >= 0
            left_indices, offsets = np.nonzero(is_candidate)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[left_indices],
                    "partner": doc_ids[left_indices + offsets + 1],
                }
            )

    def spanning_links(self, rows: pa.Table) -> pa.Table:
        """Return spanning forest edges (``a``, ``b``) between components with matching ``asks`` and ``answers`` rows.

        Pairs are prefiltered by parity bitmap and verified on their full shingle sets. Already connected pairs are
        skipped, so there are fewer edges than rows.
        """
        sizes, is_query, is_target = (
            rows[name].to_numpy() for name in ("n_shingles", "asks", "answers")
        )
        components = rows["component"].to_numpy().copy()
        bitmaps = rows["parity"].to_pylist()
        get_shingles = cache(
            lambda row: self._exact_set(rows["text"][row].as_py().encode())
        )
        widths = np.array([len(bitmap) for bitmap in bitmaps])
        edges = []
        for width in np.unique(widths[is_query]):
            queries = np.flatnonzero(is_query & (widths == width))
            targets = np.flatnonzero(
                is_target & (100 * sizes >= self.percent * sizes[queries].min())
            )
            if not len(targets):
                continue
            common_width = min(width, widths[targets].min())
            target_bitmaps = np.stack(
                [_fold_bitmap(bitmaps[target], common_width) for target in targets]
            )
            for row in queries.tolist():
                distances = np.bitwise_count(
                    target_bitmaps ^ _fold_bitmap(bitmaps[row], common_width)
                ).sum(axis=1, dtype=np.int64)
                needs_check = (components[targets] != components[row]) & (
                    ~is_query[targets] | (targets > row)
                )
                candidates = np.flatnonzero(
                    needs_check & self.allows(distances, sizes[targets] + sizes[row])
                )
                for target in targets[
                    candidates[np.argsort(distances[candidates])]
                ].tolist():
                    if components[target] != components[row] and self._are_linked(
                        get_shingles(row), get_shingles(target)
                    ):
                        edges.append({"a": components[row], "b": components[target]})
                        components[components == components[row]] = components[target]
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    def _are_linked(self, left: set, right: set) -> bool:
        return self.allows(len(left ^ right), len(left) + len(right))

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = TokenizedTexts(to_utf8_bytes(texts), WHITESPACE)
        word_hashes = words.hashes()
        shingle_hashes = hash_ngrams(word_hashes, self.shingle_words)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    shingle_hashes[start : stop - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                yield hash_ngrams(word_hashes[start:stop], max(stop - start, 1))

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def least_differences(bitmaps: pa.Array, others: pa.Array) -> pa.Int64Array:
    """Return a lower bound on the number of differing shingles for each pair of :meth:`LSHForest.parities` bitmaps."""

    def hamming_distance(left: bytes, right: bytes) -> int:
        width = min(len(left), len(right))
        return int(
            np.bitwise_count(
                _fold_bitmap(left, width) ^ _fold_bitmap(right, width)
            ).sum()
        )

    return pa.array(
        map(hamming_distance, to_utf8_bytes(bitmaps), to_utf8_bytes(others)), pa.int64()
    )


def _fold_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the ``width``-byte bitmap of the same set."""
    words = np.frombuffer(bitmap, np.uint64)
    return (
        words
        if len(bitmap) == width
        else np.bitwise_xor.reduce(words.reshape(-1, width // 8))
    )


def _minhash_signature(hashes: np.ndarray, multipliers: np.ndarray) -> bytes:
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (multipliers[:, None] * hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
            out=min_hashes,
        )
    return min_hashes.astype(np.uint16).tobytes()
