from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, generate_text, write_corpus_table
from txrisk.llm.pieces import PieceModel

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, score string, kept string, n_replaced string"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def make_document(doc_id, text, lang="en"):
    return doc_id, text, lang, None, "mine", "mine", "mine"


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [
        make_document(seed, generate_text(seed, 120, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 10)
    ]
    clean_docs += [
        make_document(30, generate_text(30, 30_000), None),
        make_document(None, generate_text(31, 50)),
    ]
    # The email address is synthetic.
    pii_doc = make_document(40, f"{generate_text(40, 90)} jo.roe@example.com")
    docs_to_drop = [
        make_document(50, None),
        make_document(51, ""),
        make_document(52, "Это текст на другом языке", None),
        make_document(53, f"{clean_docs[0][1]} more"),
        make_document(54, f"{generate_text(54, 60)} {generate_text('item', 12)}"),
        clean_docs[1],
    ]
    write_corpus_table(
        tmp_path,
        "benchmark",
        [(1, generate_text("item", 30)), (2, None)],
        BENCHMARK_SCHEMA,
    )
    source = write_corpus_table(
        tmp_path, "documents", [*clean_docs, pii_doc, *docs_to_drop], DOCUMENTS_SCHEMA
    )

    rows = corpus_pipeline.run(spark, source).collect()
    [pseudonymized_row] = [row for row in rows if row[:7] not in clean_docs]
    assert len(rows) == len(clean_docs) + 1 == len({row.doc_id for row in rows})
    assert "jo.roe" not in pseudonymized_row.text and len(
        pseudonymized_row.text
    ) == len(pii_doc[1])
    processor = SentencePieceProcessor(model_proto=PieceModel.load().serialized)
    assert all(processor.decode(row.ids) == row.text for row in rows)


def test_handles_empty_input(spark, tmp_path):
    write_corpus_table(tmp_path, "benchmark", [], BENCHMARK_SCHEMA)
    assert (
        corpus_pipeline.run(
            spark, write_corpus_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
