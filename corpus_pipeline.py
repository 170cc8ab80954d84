"""From raw documents to token ids: language filter, near-duplicate removal, decontamination, pseudonyms, encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns. Run it with ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import decontamination, language, near_duplicates, pieces, pseudonyms
from txrisk.llm.jobs import get_pseudonym_key, read_corpus_table
from txrisk.session import build_session
from txrisk.storage.scratch import materialize_with_cleanup, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop rejected ones, including null and empty texts."""
    return language.filter_known_languages(docs, language.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document per near-duplicate group (80% five-word shingle similarity)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item. Documents with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving text lengths and nulls."""
    return docs.withColumn(
        "text",
        pseudonyms.pseudonymize_text(docs["text"], get_pseudonym_key(spark))["text"],
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece ``ids``, their byte ``offsets`` and ``n_tokens``. Null text is treated as empty."""
    return pieces.encode_documents(docs, pieces.PieceModel.load())


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Intermediate results are materialized as Parquet in the shared scratch directory, so losing an executor only
    recomputes part of one stage. Each intermediate table is deleted as soon as the next is complete.
    """

    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        docs = (
            materialize_with_cleanup(partial(run_stages, upstream))
            if upstream
            else read_corpus_table(spark, sf_dir)
        )
        return stage(spark, docs, sf_dir)

    return run_stages(PIPELINE_STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
