from random import Random

from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
)
from txrisk.llm.token_counts import (
    EDITS_SCHEMA,
    SEGMENT_CHARS,
    TokenTree,
    apply_edits,
    count_tokens,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "'",
    "'s",
    "ll",
    "the",
    "é",
    "12",
    "...",
    "日本。",
    "😀",
    "x" * 90,
]


def test_token_tree_totals_stay_correct_after_random_edits(vocabulary, encode_whole):
    rng = Random(1)
    for _ in range(60):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 3, 300])))
        tree = TokenTree.of(text, vocabulary)
        for _ in range(30):
            start = rng.randint(0, len(text))
            stop = min(start + rng.choice([0, 1, 5, 700]), len(text))
            inserted = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 120]))
            )
            tree.edit(text, start, stop, inserted, vocabulary)
            text = text[:start] + inserted + text[stop:]
            assert (tree.chars[1], tree.tokens[1]) == (
                len(text),
                len(encode_whole(text)),
            )


def test_counts_tokens_in_edge_case_texts(spark, vocabulary, encode_whole):
    rows = collect_sorted_by_id(
        count_tokens(make_documents_df(spark, EDGE_CASE_TEXTS * 2), vocabulary)
    )
    assert [row.n_tokens for row in rows] == [
        len(encode_whole(text or "")) for text in EDGE_CASE_TEXTS * 2
    ]


def test_editing_stored_long_text_reencodes_incrementally(
    spark, vocabulary, encode_whole, tmp_path
):
    text = generate_text(1, 100_000)
    count_tokens(make_documents_df(spark, [text]), vocabulary).write.parquet(
        f"{tmp_path}/counted"
    )
    edits = expr(
        "array(named_struct('inserted', ' new', 'position', 300000, 'deleted', 7))"
    )
    [row] = apply_edits(
        spark.read.parquet(f"{tmp_path}/counted"), edits, vocabulary
    ).collect()
    assert row.text == f"{text[:300_000]} new{text[300_007:]}"
    assert (
        row.n_tokens == len(encode_whole(row.text))
        and row.reencoded_chars < 3 * SEGMENT_CHARS
    )


def test_handles_edge_case_edits_column_collisions_and_empty_input(
    spark, vocabulary, encode_whole
):
    cases = [
        (0, None, [(None, None, "new")], "new"),
        (1, "some text", None, "some text"),
        (
            2,
            "some text",
            [None, (-5, 5, None), (99, 99, "!"), (0, -1, "a ")],
            "a text!",
        ),
        (3, "gone", [(0, 4, ""), (0, 0, "back")], "back"),
    ]
    input_df = table(
        spark,
        cases,
        f"doc_id bigint, text string, edits {EDITS_SCHEMA}, n_tokens string",
    )
    edited_rows = collect_sorted_by_id(
        apply_edits(count_tokens(input_df, vocabulary), "edits", vocabulary)
    )
    assert [(row.text, row.n_tokens) for row in edited_rows] == [
        (expected, len(encode_whole(expected))) for *_, expected in cases
    ]
    stale_df = count_tokens(input_df.filter("doc_id = 1"), vocabulary).withColumn(
        "text", lit("a b c")
    )
    assert apply_edits(stale_df, "edits", vocabulary).first().n_tokens == 3
    assert (
        apply_edits(
            count_tokens(input_df.limit(0), vocabulary), "edits", vocabulary
        ).collect()
        == []
    )
