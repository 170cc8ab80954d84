"""SentencePiece encoding and decoding, with byte offsets that map each token back to the original text.

Text is normalized here so that the alignment can be recorded. The sentencepiece library then segments each distinct
word in a batch once, and the piece lengths are mapped through the alignment to source offsets.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from txrisk.functions.columns import to_column
from txrisk.llm.normalizer import SPACE_MARK, Normalizer
from txrisk.llm.tasks import (
    batch_udf,
    sizes_to_offsets,
    to_list_array,
    sanitize_text,
    text_udf,
    to_utf8_bytes,
    with_struct_fields,
)
from txrisk.llm.vocabulary import encode_by_word, read_tokenizer

_SLICE_BYTES = 2 * 2**20
_WORD_BATCH_SIZE = 10_000
_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model. It must enable byte fallback and define BOS and EOS ids."""

    serialized: bytes

    @classmethod
    def load(cls, name: str = "piece_bpe_32k.model") -> Self:
        """Load a model from a file; see :func:`read_tokenizer`."""
        return cls(read_tokenizer(name))

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as a struct of token ``ids``, including BOS and EOS, and UTF-8 byte ``offsets``.

        Token ``i`` spans the bytes from ``offsets[i]`` up to ``offsets[i + 1]``. If a character produces several
        tokens, the last spans the whole character. Null text is treated as empty and encodes to just BOS and EOS.
        """
        encode_udf = text_udf(
            self._encode, "ids array<int>, offsets array<int>", _SLICE_BYTES
        )
        return encode_udf(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to text. Null ids are skipped, a null array yields an empty string, and unknown ids raise."""
        return batch_udf(self._decode, "string")(
            coalesce(array_compact(to_column(ids)), array()).cast("array<int>")
        )

    def digests(self, encoded: Column) -> Column:
        """Return ``n_tokens`` and SHA-256 digests of the ids and decoded text for the output of :meth:`encode`.

        Ids are hashed as little-endian 32-bit integers. The digests let two runs be compared without transferring tokens.
        """
        return batch_udf(
            self._digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        )(encoded)

    def _encode(self, texts: pa.Array) -> pa.StructArray:
        return _get_codec(self.serialized).encode(to_utf8_bytes(texts))

    def _decode(self, batches: Iterator[pa.ListArray]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array(
                map(_get_codec(self.serialized).decode, _to_numpy_arrays(ids)),
                pa.string(),
            )

    def _digests(self, batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
        decode = _get_codec(self.serialized).decode
        for encoded in batches:
            sequences = _to_numpy_arrays(encoded.field("ids"))
            columns = [
                pa.array([len(ids) for ids in sequences], pa.int64()),
                pa.array(
                    [
                        hashlib.sha256(ids.astype("<u4")).hexdigest()
                        for ids in sequences
                    ],
                    pa.string(),
                ),
                pa.array(
                    [
                        hashlib.sha256(decode(ids).encode()).hexdigest()
                        for ids in sequences
                    ],
                    pa.string(),
                ),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``ids`` and ``offsets`` columns from :meth:`PieceModel.encode`, plus ``n_tokens``.

    Rows are encoded independently, so duplicates get identical results. Existing columns with these names are replaced.
    """
    return with_struct_fields(documents, model.encode("text")).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


class _Codec:
    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        if (
            not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or min(trainer.bos_id, trainer.eos_id) < 0
        ):
            raise ValueError(
                "The model must have byte fallback, spaces in front of words, and begin and end ids."
            )
        self._processor = SentencePieceProcessor(model_proto=serialized)
        protected_symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == _Piece.USER_DEFINED
        ]
        self._normalize = Normalizer(
            ModelProto.FromString(serialized).normalizer_spec, protected_symbols
        )
        self._sizes = np.array(
            [
                1 if piece.type == _Piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )
        self._has_phrases = any(
            re.search("[^▁]▁", piece.piece) for piece in model.pieces
        )
        spec = model.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def encode(self, sources: list[bytes]) -> pa.StructArray:
        texts, alignments = zip(*map(self._normalize, sources), strict=True)
        piece_ids, row_offsets = encode_by_word(texts, self._word_starts, self._segment)
        bos = np.int32([self._processor.bos_id()])
        eos = np.int32([self._processor.eos_id()])
        ids, offsets = [], []
        for alignment, (start, stop) in zip(
            alignments, pairwise(row_offsets.tolist()), strict=True
        ):
            source_offsets = alignment[
                sizes_to_offsets(self._sizes[piece_ids[start:stop]])
            ]
            ids += [bos, piece_ids[start:stop], eos]
            offsets += [source_offsets[:1], source_offsets, source_offsets[-1:]]
        token_counts = np.diff(row_offsets) + 2
        columns = [
            to_list_array(np.concatenate(ids), sizes_to_offsets(token_counts)),
            to_list_array(np.concatenate(offsets), sizes_to_offsets(token_counts + 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    def decode(self, ids: np.ndarray) -> str:
        return self._processor.decode(ids) if len(ids) else ""

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the first space marker in each run, or all false if any piece spans a word boundary."""
        marker_size = len(SPACE_MARK)
        is_marker = np.zeros(marker_size + len(data), bool)
        if len(data) >= marker_size and not self._has_phrases:
            first, second, third = SPACE_MARK
            is_marker[marker_size:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
        return is_marker[marker_size:] & ~is_marker[:-marker_size]

    def _segment(self, words: pa.Array) -> pa.ListArray:
        batches = (
            to_utf8_bytes(words[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )
        segmented = (self._segmenter.encode(batch, num_threads=1) for batch in batches)
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in segmented]
        )


@lru_cache(maxsize=2)
def _get_codec(serialized: bytes) -> _Codec:
    return _Codec(serialized)


def _to_numpy_arrays(sequences: pa.ListArray) -> list[np.ndarray]:
    values = sequences.values.to_numpy()
    return [
        values[start:stop] for start, stop in pairwise(sequences.offsets.to_pylist())
    ]
