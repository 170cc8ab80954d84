import hashlib
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
)
from txrisk.llm import jobs
from txrisk.llm.pieces import PieceModel, encode_documents

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "▁",
    "\n",
    "\t",
    "\x00",
    "\x01",
    "the",
    "É",
    "é",
    "ﬁ",
    "㍿",
    "ｶﾞ",
    "　",
    "¨",
    "😀",
    "𓀀",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 30_000),
    *(
        "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 12))
        for seed in range(600)
    ),
]


def make_model_variant(
    rule_name: str | None, remove_extra_whitespaces: bool, add_dummy_prefix: bool
) -> PieceModel:
    """Return a copy of the public model with the given normalizer settings."""
    model = ModelProto.FromString(PieceModel.load().serialized)
    if rule_name:
        compiled_spec = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = compiled_spec.precompiled_charsmap
        model.pieces.add(piece="ﬁ㍿", type=ModelProto.SentencePiece.USER_DEFINED)
    (
        model.normalizer_spec.remove_extra_whitespaces,
        model.normalizer_spec.add_dummy_prefix,
    ) = (remove_extra_whitespaces, add_dummy_prefix)
    return PieceModel(model.SerializeToString())


@pytest.mark.parametrize(
    "normalisation",
    [(None, False, True), ("nmt_nfkc", True, True), ("nfkc_cf", False, False)],
)
def test_ids_offsets_and_decoded_text_match_sentencepiece(spark, normalisation):
    model = make_model_variant(*normalisation)
    processor = SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = encode_documents(
        make_documents_df(spark, TEXTS).coalesce(2), model
    ).withColumn("decoded", model.decode("ids"))
    for row in collect_sorted_by_id(encoded_df):
        expected = processor.encode_as_offset_mapping((row.text or "").encode())
        assert row.ids == [1, *expected["ids"], 2], row.text
        assert (
            list(zip(row.offsets[1:-2], row.offsets[2:-1], strict=True))
            == expected["offsets"]
        ), row.text
        assert (row.decoded, row.n_tokens) == (processor.decode(row.ids), len(row.ids))


def test_sample_document_digests_match_sentencepiece(spark, sample_source):
    processor = SentencePieceProcessor(model_proto=PieceModel.load().serialized)

    def build_expected_row(doc_id, text):
        ids = processor.encode(text, add_bos=True, add_eos=True)
        contents = np.array(ids, "<u4").tobytes(), processor.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    documents = (
        jobs.read_corpus_table(spark, sample_source).select("doc_id", "text").collect()
    )
    assert_same_rows(
        jobs.piece_digests(spark, sample_source),
        [build_expected_row(*row) for row in documents],
    )


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    model = PieceModel.load()
    df = table(
        spark, [(None, "é a", None)] * 2, "doc_id bigint, text string, ids array<int>"
    )
    first, second = encode_documents(df, model).collect()
    assert first == second and first.offsets == [0, 0, 2, 4, 4]
    assert df.select(model.decode("ids")).first()[0] == ""
    assert encode_documents(df.limit(0), model).collect() == []
