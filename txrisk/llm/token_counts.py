"""Update token counts incrementally after edits, without re-encoding entire documents.

Text is split at pre-token boundaries into short segments, which a byte-level BPE encodes independently. A segment tree
tracks the character and token counts of each subtree and is stored as a regular column alongside the text. Each edit
locates the affected segments by character count, re-encodes only those, and updates their ancestors' sums.
"""

from functools import partial
from typing import Self

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform

from txrisk.functions.columns import to_column
from txrisk.llm.tasks import sanitize_text, text_udf, with_struct_fields
from txrisk.llm.vocabulary import ByteVocabulary

SEGMENT_CHARS = 256

EDITS_SCHEMA = "array<struct<position: bigint, deleted: bigint, inserted: string>>"

# A pre-token always ends where a space follows non-whitespace, and where punctuation follows a letter or digit.
_SEGMENT = regex.compile(
    rf".{{{SEGMENT_CHARS}}}.*?(?:(?<=\S)(?=[ \n])|(?<=[\p{{L}}\p{{N}}])(?=\p{{P}}))|.+",
    regex.S,
)

_TOKEN_COUNT_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars: array<int>, tokens: array<int>>"
)
_TOKEN_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_TOKEN_COUNT_FIELDS = [("n_tokens", pa.int64()), ("token_tree", _TOKEN_TREE_TYPE)]


class TokenTree:
    """Segment tree of character and token counts, stored in heap order.

    Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``. Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, vocabulary: ByteVocabulary) -> Self:
        """Build the tree for ``text``."""
        segments = _SEGMENT.findall(text)
        return cls(
            _build_sum_tree([len(segment) for segment in segments]),
            _build_sum_tree(list(map(vocabulary.count, segments))),
        )

    def edit(
        self,
        text: str,
        start: int,
        stop: int,
        inserted: str,
        vocabulary: ByteVocabulary,
    ) -> int:
        """Update the tree for a replacement of ``text[start:stop]`` and return the number of re-encoded characters.

        The re-encoded region includes the segments of both adjacent characters, so its ends remain pre-token boundaries.
        """
        first_leaf, first_offset = self._leaf_at(max(start - 1, 0))
        last_leaf, last_offset = self._leaf_at(max(min(stop, len(text) - 1), 0))
        region = (
            text[first_offset:start]
            + inserted
            + text[stop : last_offset + self.chars[last_leaf]]
        )
        segments = _SEGMENT.findall(region)
        n_leaves = last_leaf - first_leaf + 1
        if len(segments) == n_leaves + 1:
            segments[-2:] = ["".join(segments[-2:])]
        segments += [""] * (n_leaves - len(segments))
        for sums, count_func in ((self.chars, len), (self.tokens, vocabulary.count)):
            _replace_leaves(
                sums, first_leaf, last_leaf, list(map(count_func, segments))
            )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset


def count_tokens(documents_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, and the ``token_tree`` required by :func:`apply_edits`.

    Null text is treated as empty and has no tokens. Rows are processed independently, so duplicates get identical
    results. Existing columns with the same names are replaced.
    """
    return with_struct_fields(
        documents_df,
        text_udf(partial(_count_tokens_batch, vocabulary), _TOKEN_COUNT_SCHEMA)(
            sanitize_text()
        ),
    )


def apply_edits(
    token_counts_df: DataFrame, edits: Column | str, vocabulary: ByteVocabulary
) -> DataFrame:
    """Apply text edits to the output of :func:`count_tokens`.

    Updates ``text``, ``n_tokens`` and ``token_tree``, and adds ``reencoded_chars``.

    ``edits`` is an array matching :data:`EDITS_SCHEMA`. Edits apply sequentially, each replacing ``deleted`` characters
    at ``position`` in the result of the previous edit. Ranges are clamped to the text. A null position means the end
    of the text; null lengths, insertions, edits and arrays are no-ops. Null text is treated as empty. The tree is
    rebuilt if it is missing or does not match the text length.
    """
    edit_udf = text_udf(
        partial(_apply_edits_batch, vocabulary),
        f"{_TOKEN_COUNT_SCHEMA}, text string, reencoded_chars bigint",
    )

    def normalize_edit(edit: Column) -> Column:
        return struct(
            edit["position"], edit["deleted"], sanitize_text(edit["inserted"])
        )

    return with_struct_fields(
        token_counts_df,
        edit_udf(
            sanitize_text(),
            "token_tree",
            transform(to_column(edits), normalize_edit).cast(EDITS_SCHEMA),
        ),
    )


def _count_tokens_batch(vocabulary: ByteVocabulary, texts: pa.Array) -> pa.StructArray:
    trees = (TokenTree.of(text, vocabulary) for text in texts.to_pylist())
    return pa.array(
        [(tree.tokens[1], vars(tree)) for tree in trees], pa.struct(_TOKEN_COUNT_FIELDS)
    )


def _apply_edits_batch(
    vocabulary: ByteVocabulary, texts: pa.Array, trees: pa.Array, edits: pa.Array
) -> pa.StructArray:
    results = []
    for text, tree_data, row_edits in zip(
        texts.to_pylist(), trees.to_pylist(), edits.to_pylist(), strict=True
    ):
        is_valid_tree = tree_data is not None and tree_data["chars"][1] == len(text)
        tree, reencoded_chars = (
            (TokenTree(**tree_data), 0)
            if is_valid_tree
            else (TokenTree.of(text, vocabulary), len(text))
        )
        for position, deleted, inserted in (edit.values() for edit in row_edits or ()):
            start = len(text) if position is None else min(max(position, 0), len(text))
            stop = min(start + max(deleted or 0, 0), len(text))
            if inserted or stop > start:
                reencoded_chars += tree.edit(text, start, stop, inserted, vocabulary)
                text = text[:start] + inserted + text[stop:]
        results.append((tree.tokens[1], vars(tree), text, reencoded_chars))
    return pa.array(
        results,
        pa.struct(
            [
                *_TOKEN_COUNT_FIELDS,
                ("text", pa.string()),
                ("reencoded_chars", pa.int64()),
            ]
        ),
    )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _replace_leaves(sums: list[int], first: int, last: int, values: list[int]) -> None:
    """Replace leaves ``first`` through ``last`` in place, rebuilding from the stored sums if ``values`` do not fit."""
    if len(values) > last - first + 1:
        sums[:] = _build_sum_tree(
            [
                value
                for value in (*sums[len(sums) // 2 : first], *values, *sums[last + 1 :])
                if value
            ]
        )
        return
    sums[first : last + 1] = values
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
