"""SentencePiece text normalization that tracks the source offset of every output byte."""

from collections.abc import Collection

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

SPACE_MARK = "▁".encode()


class CharacterMap:
    """A precompiled character map, stored as the size of a double-array trie, the trie, and null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & (1 << 31 | 0xFF)
        self._children = np.arange(len(units)) ^ (units >> 10) << (
            (units & 1 << 9) >> 6
        )
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._values = units & (1 << 31) - 1
        self._replacements = charsmap[4 + trie_size :]

    def longest_rules(
        self, source: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each offset in ``starts`` to the length and replacement of its longest matching rule.

        Offsets without a match are omitted. The trie traversal is vectorized across all offsets.
        """
        matches = {}
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            in_bounds = starts + length < len(source)
            starts, labels = starts[in_bounds], source[starts[in_bounds] + length]
            nodes = self._children[nodes[in_bounds]] ^ labels
            length = length + 1
            has_transition = (self._labels[nodes] == labels) & (labels != 0)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            replacement_offsets = self._values[self._children[nodes[is_terminal]]]
            for start, offset in zip(
                starts[is_terminal].tolist(), replacement_offsets.tolist(), strict=True
            ):
                matches[start] = (
                    length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return matches


class Normalizer:
    """Applies a model's normalization spec. Its ``protected_symbols`` bypass the character map."""

    def __init__(self, spec: NormalizerSpec, protected_symbols: Collection[bytes] = ()):
        self._spec = spec
        self._map = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        self._protected = sorted(protected_symbols, key=len)

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and its alignment: the ``source`` offset of each byte, plus the end offset."""
        text, alignment, first_deletion = self._mapped(source)
        is_space = np.frombuffer(text + b"\0", np.uint8) == ord(" ")
        if self._spec.remove_extra_whitespaces:
            keep_mask = ~(is_space & np.append(True, is_space[:-1]))
            text = np.frombuffer(text, np.uint8)[keep_mask[:-1]].tobytes()
            alignment = alignment[keep_mask]
            is_space = is_space[keep_mask]
        if source and self._spec.add_dummy_prefix:
            text = b" " + text
            alignment = np.append(alignment[0], alignment)
            is_space = np.append(True, is_space)
            alignment[0] = min(alignment[0], first_deletion)
        text = text.replace(b" ", SPACE_MARK)
        alignment = alignment.repeat(1 + is_space * (len(SPACE_MARK) - 1))
        size = len(text)
        while self._spec.remove_extra_whitespaces and text.endswith(
            SPACE_MARK, 0, size
        ):
            size -= len(SPACE_MARK)
        return text[:size], alignment[: size + 1]

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray, int]:
        """Apply the character map using leftmost-longest matching.

        Return the mapped text, its alignment, and the offset of the first deletion (``len(source)`` if there is none).
        """
        data = np.frombuffer(source + b"\0", np.uint8)
        is_char_start = data & 0xC0 != 0x80
        alignment = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        if self._map is None:
            return source, alignment, len(source)
        rules = self._map.longest_rules(data[:-1], np.flatnonzero(is_char_start[:-1]))
        for symbol in self._protected:
            start = -1
            while (start := source.find(symbol, start + 1)) >= 0:
                rules[start] = len(symbol), symbol
        text_parts = []
        alignment_parts = []
        cursor = 0
        first_deletion = len(source)
        for start, (length, replacement) in sorted(rules.items()):
            if start >= cursor:
                text_parts += [source[cursor:start], replacement]
                alignment_parts += [
                    alignment[cursor:start],
                    np.full(len(replacement), start, np.int32),
                ]
                cursor = start + length
                first_deletion = (
                    first_deletion if replacement else min(first_deletion, start)
                )
        return (
            b"".join([*text_parts, source[cursor:]]),
            np.concatenate([*alignment_parts, alignment[cursor:]]),
            first_deletion,
        )
