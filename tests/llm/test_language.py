import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
)
from txrisk.llm import jobs
from txrisk.llm.language import (
    TrainingConfig,
    filter_known_languages,
    fit,
    identify_languages,
)

LABELLED_SCHEMA = "text string, lang string"
ROWS = [
    (generate_text(seed, 80, lang), lang) for seed in range(30) for lang in SYLLABLES
]
FAST_TRAINING_CONFIG = TrainingConfig(steps_per_language=800)


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        table(
            spark,
            [*ROWS, (None, "fr"), ("123", "it"), ("unlabelled", None)],
            LABELLED_SCHEMA,
        ),
        FAST_TRAINING_CONFIG,
    )


def test_held_out_documents_are_classified_correctly_and_accepted(spark, sample_source):
    labels_df = jobs.read_corpus_table(spark, sample_source).select("doc_id", "lang")
    rows = (
        jobs.language_predictions(spark, sample_source)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.95
    )


def test_scores_are_calibrated(model):
    cases = [
        (lang, model.predict(generate_text(f"new {seed}", 1, lang)))
        for seed in range(300)
        for lang in SYLLABLES
    ]
    correct = [lang == pred[0] for lang, pred in cases]
    scores = [pred[1] for _, pred in cases]
    assert abs(np.mean(correct) - np.mean(scores)) < 0.03


def test_model_trained_with_foreign_boilerplate_accepts_clean_documents(spark):
    noisy_model = fit(
        table(
            spark,
            [(f"{generate_text('notice', 12)} {text}", lang) for text, lang in ROWS],
            LABELLED_SCHEMA,
        ),
        FAST_TRAINING_CONFIG,
    )
    for lang in SYLLABLES:
        assert {
            noisy_model.predict(generate_text(f"new {seed}", 60, lang))[::2]
            for seed in range(50)
        } == {(lang, False)}


def test_handles_edge_cases_unknown_languages_and_long_texts(spark, model):
    long_text = f"{generate_text(1, 2000, 'en')} {generate_text(2, 60_000, 'de')}"
    texts = [
        None,
        "",
        "12 + 3 !",
        "Это текст на другом языке",
        generate_text("x", 30, "es").upper(),
        long_text,
        long_text,
    ]
    rows = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert model.languages == ("de", "en", "es")
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0.0, True)
    ] * 3
    assert rows[3].lang_pred in model.languages and rows[3].rejected
    assert [(row.lang_pred, row.rejected) for row in rows[4:]] == [
        ("es", False),
        ("de", False),
        ("de", False),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    training_df = table(spark, ROWS, LABELLED_SCHEMA)
    config = TrainingConfig(sample_rows=30, sample_bytes=6000, steps_per_language=50)
    assert np.array_equal(
        fit(training_df, config).embeddings,
        fit(training_df.repartition(5), config).embeddings,
    )
    assert fit(training_df, TrainingConfig(sample_bytes=10)).languages == ()


def test_handles_column_collisions_single_language_and_empty_input(spark, model):
    df = table(
        spark, [(generate_text(99, 40), None), (None, "en")], LABELLED_SCHEMA
    ).withColumn("rejected", lit("mine"))
    assert_same_rows(
        filter_known_languages(df, model), [(generate_text(99, 40), None, "mine")]
    )
    assert identify_languages(df.limit(0), model).collect() == []
    assert fit(df.limit(0)).predict("some text") == ("und", 0.0, True)
    assert fit(
        table(spark, [("x", "en")], LABELLED_SCHEMA), FAST_TRAINING_CONFIG
    ).predict("x") == ("en", 1.0, False)
