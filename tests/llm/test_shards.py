import hashlib
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus_table,
    table,
)
from tests.llm.test_token_counts import TEXT_FRAGMENTS
from txrisk.llm.shards import (
    ShardLayout,
    read_sequences,
    assign_slots,
    write_shards,
    write_stored_shards,
)

SMALL_LAYOUT = ShardLayout(sequence_length=64, shard_sequences=50, key="made-up key")


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_assigns_unique_slot_to_each_sequence(count):
    assert sorted(assign_slots(np.arange(count), count, "a")) == list(range(count))


def test_slot_order_is_uncorrelated_with_input_order_and_across_keys():
    orderings = [
        np.arange(5000),
        assign_slots(np.arange(5000), 5000, "a"),
        assign_slots(np.arange(5000), 5000, "b"),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05


def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode_whole):
    texts = [
        "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 9))
        for seed in range(5000)
    ]
    token_ids, offsets = vocabulary.encode([text.encode() for text in texts])
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == list(map(encode_whole, texts))


def test_shards_contain_all_tokens_and_reads_resume_from_slot(
    spark, configure, tmp_path, vocabulary, encode_whole
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 7 * seed) for seed in range(40)),
        generate_text("long", 8000),
    ]
    source = write_corpus_table(
        tmp_path, "documents", enumerate(texts), row_group_size=5
    )
    output = str(tmp_path / "my shards")
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    index_rows = write_stored_shards(
        spark.read.parquet(f"{source}/documents.parquet"),
        output,
        vocabulary,
        SMALL_LAYOUT,
    ).collect()

    tokenized_docs = [[*encode_whole(text or ""), vocabulary.end_id] for text in texts]
    token_doc_ids = np.repeat(range(len(texts)), list(map(len, tokenized_docs)))
    token_ids = sum(tokenized_docs, [])
    sequences = list(read_sequences(output))
    assert (
        sorted(row.slot for row in index_rows)
        == sorted(row.sequence for row in index_rows)
        == list(range(len(sequences)))
    )
    assert sum(row.n_tokens for row in index_rows) == len(token_ids)
    for row in index_rows:
        token_slice = slice(64 * row.sequence, 64 * row.sequence + 64)
        assert sequences[row.slot].tolist() == token_ids[token_slice] + [
            vocabulary.end_id
        ] * (64 - row.n_tokens)
        assert row.doc_ids == sorted(set(token_doc_ids[token_slice]))
        assert (row.byte_offset, row.sha256) == (
            row.slot % 50 * 128,
            hashlib.sha256(sequences[row.slot]).hexdigest(),
        )
    assert np.array_equal(list(read_sequences(output, first_slot=77)), sequences[77:])


def test_shards_are_independent_of_partitioning_with_null_and_duplicate_ids(
    spark, tmp_path, vocabulary
):
    rows = [(seed % 7 or None, generate_text(seed % 9, 30), "x") for seed in range(70)]
    documents_df = table(spark, rows, "doc_id bigint, text string, slot string")
    write_shards(documents_df, f"{tmp_path}/a", vocabulary, SMALL_LAYOUT)
    write_shards(documents_df.repartition(3), f"{tmp_path}/b", vocabulary, SMALL_LAYOUT)
    assert np.array_equal(
        list(read_sequences(f"{tmp_path}/a")), list(read_sequences(f"{tmp_path}/b"))
    )
    with pytest.raises(FileExistsError):
        write_shards(documents_df, f"{tmp_path}/a", vocabulary, SMALL_LAYOUT)


def test_handles_empty_input(spark, tmp_path, vocabulary):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path), vocabulary).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
