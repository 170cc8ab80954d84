import numpy as np

from tests.comparison import assert_matches_reference, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    write_corpus_table,
    table,
)
from txrisk.llm import jobs
from txrisk.llm.decontamination import (
    NgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION[4:]),
    (3, "Naïve short item"),
    (3, "same id"),
    (4, None),
    (5, "..."),
]
TEXTS = [
    "Zéro ONE, two-three four five six seven eight nine TEN! Rest.",
    "one two three four five six seven eight nine",
    "ten eleven twelve",
    f"{QUESTION} {QUESTION} gap naïve short item",
    "NAÏVE short item; same id",
    f"{generate_text(1, 20_000)} {QUESTION}",
    *EDGE_CASE_TEXTS,
]


def test_finds_expected_contamination_hits(spark):
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, TEXTS[:5]).coalesce(1),
            table(spark, BENCHMARK, BENCHMARK_SCHEMA),
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows
    ] == [
        (12, 10, ["10"], True),
        (9, 0, [], False),
        (3, 0, [], False),
        (28, 27, ["10", "3", "9"], True),
        (5, 2, ["3"], True),
    ]
    assert [tuple(span) for span in rows[0].spans] == [(1, 11, 6, 55)]


def test_edge_cases_match_reference_sql(spark, tmp_path):
    write_corpus_table(tmp_path, "benchmark", BENCHMARK * 2, BENCHMARK_SCHEMA)
    source = write_corpus_table(
        tmp_path, "documents", [*enumerate(TEXTS), (0, TEXTS[0]), (None, QUESTION)]
    )
    assert_matches_reference(
        jobs.benchmark_contamination(spark, source), "benchmark_contamination", source
    )


def test_sample_documents_match_reference_sql(spark, sample_source):
    result_df = jobs.benchmark_contamination(spark, sample_source)
    assert_matches_reference(result_df, "benchmark_contamination", sample_source)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_chunked_benchmark_gives_same_result(spark):
    documents_df = make_documents_df(spark, TEXTS)
    benchmark_df = table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    chunked_df = find_contamination(documents_df, benchmark_df, broadcast_bytes=60)
    assert_same_rows(chunked_df, find_contamination(documents_df, benchmark_df))


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    schema = "doc_id bigint, text string, spans string, document string"
    rows = [
        (0, TEXTS[0], "a", "b"),
        (1, "x no id y no id", "a", "b"),
        (2, "clean", "a", None),
        (3, None, None, "b"),
    ]
    documents_df = table(spark, rows, schema)
    benchmark_df = table(spark, [*BENCHMARK, (None, "no id")], BENCHMARK_SCHEMA)
    assert_same_rows(drop_contaminated(documents_df, benchmark_df), rows[2:])
    cleaned_rows = [(0, "Zéro ! Rest.", "a", "b"), (1, "x  y ", "a", "b")]
    assert_same_rows(
        remove_contaminated_spans(documents_df, benchmark_df), cleaned_rows + rows[2:]
    )
    assert_same_rows(drop_contaminated(documents_df, benchmark_df.limit(0)), rows)
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []


def test_hash_collision_is_not_a_match():
    index = NgramIndex(["1"], [b"a b"], 10)
    assert index.suspects(np.append(index.hashes, np.uint64(7))).tolist() == [0]
    assert index.items_with([b"a", b"b"], index.hashes[0]) == {"1"}
    assert index.items_with([b"a", b"c"], index.hashes[0]) == set()
