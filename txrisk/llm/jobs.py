"""Jobs that apply the corpus operators to full tables. ``source`` is the directory containing ``<table>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from txrisk.llm import (
    decontamination,
    language,
    near_duplicates,
    pseudonyms,
    quality,
    shards,
    warc,
)
from txrisk.llm.minhash import LSHForest
from txrisk.llm.pieces import PieceModel
from txrisk.llm.vocabulary import ByteVocabulary
from txrisk.storage.scratch import resolve_output_path

# Spark redacts the values of config keys that contain "secret".
PSEUDONYM_KEY_CONF = "spark.txrisk.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "txrisk-published-key"

log = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from ``spark.txrisk.pseudonyms.secret``, falling back to a public, demo-only key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse these pseudonyms.", PSEUDONYM_KEY_CONF
    )
    return DEMO_PSEUDONYM_KEY


def pseudonymous_texts(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymize the PII in each document's text and report what was replaced."""
    return pseudonyms.pseudonymize(
        read_corpus_table(spark, source).select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% Jaccard threshold on three-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_corpus_table(spark, source), LSHForest(shingle_words=3, percent=85)
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams in each document and summarize the matched items."""
    documents = read_corpus_table(spark, source)
    benchmark = read_corpus_table(spark, source, "benchmark")
    return decontamination.find_contamination(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic quality metrics, with flags for failing any base rule and passing all rules."""
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(
        read_corpus_table(spark, source).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
    )


def piece_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    model = PieceModel.load()
    digests = model.digests(model.encode("text")).alias("digests")
    return (
        read_corpus_table(spark, source)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def training_shards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary shards of token IDs and return the sequence index."""
    documents = read_corpus_table(spark, source)
    return shards.write_stored_shards(
        documents, resolve_output_path(spark, output), ByteVocabulary.load()
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    documents = read_corpus_table(spark, source).select(
        "doc_id", held_out, "text", "lang"
    )
    return language.identify_languages(
        documents, language.fit(documents.filter(~col("held_out")))
    ).drop("text", "lang")


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read them back and return a per-page inventory."""
    output = resolve_output_path(spark, output)
    warc.write_archives(read_corpus_table(spark, source, "pages"), output)
    return warc.build_inventory(warc.read_archives(spark, output))
