"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "Two words",
    "  padded   with\tspaces \n\n",
    "nul\x00inside and no break",
    "ÉCOLE école 日本語のテキスト。😀 𓀀",
    "a▁b ▁ ▁▁<s></s><|endoftext|>",
    "it's 12345 they'll 'quoted'  \n x",
    "w" * 5000,
]

SYLLABLES = {
    "en": "th he in er an re on ing tion ed wh sh".split(),
    "de": "sch ung ein keit ü ä ver ge ach lich tz pf".split(),
    "es": "ción ñ os as ado ez ll rr ó í ja bo".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic pseudo-words from syllables typical of ``lang``."""
    rng = Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def write_corpus_table(
    directory: Path,
    name: str,
    rows: Iterable[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    **options,
) -> str:
    """Write a Parquet table to ``directory`` and return the directory path."""
    pq.write_table(
        _to_arrow_table(rows, schema), directory / f"{name}.parquet", **options
    )
    return str(directory)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
