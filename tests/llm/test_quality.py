import re

from pyspark.sql.functions import avg, col

from tests.comparison import assert_matches_reference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    write_corpus_table,
    table,
)
from txrisk.llm import jobs
from txrisk.llm.quality import QualityRule, assess_quality

PASSING_WORDS = [
    f"{word}s" if i % 5 else "the"
    for i, word in enumerate(generate_text(1, 60).split())
]


def test_quality_metrics_match_hand_computed_values(spark):
    text = "a b c a b c d\n\n \n# é😀 <x>\n# é😀 <x>\n- THE end..."
    [row] = assess_quality(make_documents_df(spark, [text])).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (16, 29, 6, 1, 12)
    assert (row.n_stop_words, row.n_letterless_words, row.n_upper_words) == (3, 3, 1)
    assert (row.n_lines, row.n_bullet_lines, row.n_ellipsis_lines) == (4, 1, 1)


def test_quality_rule_thresholds(spark):
    cases = [
        (" ".join(PASSING_WORDS[:50]), []),
        (" ".join(PASSING_WORDS[:49]), ["too_short"]),
        (" ".join(PASSING_WORDS + PASSING_WORDS[:20]), []),
        (" ".join(PASSING_WORDS + PASSING_WORDS[:21]), ["repetitive"]),
        (" ".join(PASSING_WORDS) + "#" * 6, []),
        (" ".join(PASSING_WORDS) + "#" * 7, ["symbols"]),
        (" ".join(PASSING_WORDS).upper(), ["shouting"]),
        (" ".join(PASSING_WORDS).replace("the ", "thy "), ["few_stop_words"]),
        (" ".join(PASSING_WORDS) + "x" * 700, ["word_length"]),
        (" ".join([*PASSING_WORDS, *map(str, range(100, 116))]), ["few_letters"]),
        (" ".join(PASSING_WORDS) + "\nHome" * 4, ["repeated_lines"]),
        ("- " + " ".join(PASSING_WORDS), ["bullet_lines"]),
        (" ".join(PASSING_WORDS) + "…", ["cut_off_lines"]),
        (None, ["too_short"]),
    ]
    rows = collect_sorted_by_id(
        assess_quality(make_documents_df(spark, [text for text, _ in cases]))
    )
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]


def test_edge_case_and_long_texts_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b a b a",
        "na " * 30_000,
        generate_text(2, 30_000),
    ]
    source = write_corpus_table(
        tmp_path, "documents", [*enumerate(texts), (None, "a a a a"), (0, None)]
    )
    assert_matches_reference(
        jobs.quality_verdicts(spark, source), "quality_verdicts", source
    )


def test_sample_documents_match_reference_sql_and_labels(spark, sample_source):
    quality_df = jobs.quality_verdicts(spark, sample_source)
    assert not re.search(
        "Python|Exchange|Generate",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_matches_reference(quality_df, "quality_verdicts", sample_source)
    labelled_df = quality_df.filter("NOT base_failed").join(
        jobs.read_corpus_table(spark, sample_source, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_handles_custom_rules_column_collisions_and_empty_input(spark):
    input_df = table(
        spark,
        [(1, "one two", "x", 5)],
        "doc_id bigint, text string, kept string, words int",
    )
    [row] = assess_quality(
        input_df, [QualityRule("long", "n_words", at_most=2)]
    ).collect()
    assert (row.kept, row.words) == (True, 5)
    assert assess_quality(input_df, []).first().kept
    assert assess_quality(input_df.limit(0)).collect() == []
