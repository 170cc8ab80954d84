"""Typed readers for the input tables.

``source`` is the directory containing ``<table>.parquet``, which may be a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.schemas import TABLE_SCHEMAS

# Duplicate payments are identical in every column. Including user and time allows predicate pushdown on them.
PAYMENT_DEDUP_KEY = ["transaction_id", "user_id", "created_at"]


class SchemaMismatchError(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_validated_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table, raising :class:`SchemaMismatchError` if it does not match its declared schema.

    By contrast, :func:`read_table` reads missing columns as null and ignores extra columns.
    """
    inferred_df = spark.read.option("mergeSchema", True).parquet(
        f"{source}/{name}.parquet"
    )
    expected = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(TABLE_SCHEMAS[name])
    }
    actual = dict(inferred_df.dtypes)
    mismatches = [
        f"{column}: declared {expected.get(column, 'absent')}, found {actual.get(column, 'absent')}"
        for column in {**expected, **actual}
        if expected.get(column) != actual.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{name} differs from its declared schema. " + "; ".join(mismatches)
        )
    return read_table(spark, source, name)


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    # Use a glob pattern because a plain streaming path cannot point to a single file.
    return stream_files(spark, f"{source}/{{{name}.parquet}}", name, files_per_batch)


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each Parquet file under ``path`` once, recursively, using the declared schema of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the latest file, such as those restored from an archive.
    return reader.option("maxFileAge", "36500d").parquet(path)


def deduplicate_payments(raw_payments: DataFrame) -> DataFrame:
    """Remove duplicate payments caused by at-least-once delivery."""
    return raw_payments.dropDuplicates(PAYMENT_DEDUP_KEY)


def read_raw_payments(spark: SparkSession, source: str) -> DataFrame:
    """Read payments including duplicates, for operators that deduplicate as part of an existing shuffle."""
    return read_table(spark, source, "transactions_raw")


def read_payments(spark: SparkSession, source: str) -> DataFrame:
    """Read and deduplicate payments."""
    return deduplicate_payments(read_raw_payments(spark, source))
