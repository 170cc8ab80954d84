"""Publishing of batch job outputs as plain directories of files that any engine can read."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txrisk.storage.files import Folder
from txrisk.storage.parallel import repartition_for_write, run_concurrently
from txrisk.storage.scratch import resolve_output_path

# Readers ignore names that start with an underscore.
SUPERSEDED_DIR = "_superseded"
_SUCCESS_MARKER = "_SUCCESS"


class PartitionSpec(NamedTuple):
    """Output layout: ``by`` is the partition column, and ``split_by`` splits large partitions into multiple files."""

    by: str
    split_by: str


class IncompleteDeletionError(RuntimeError):
    """Raised when rows that should have been deleted remain in an output's files."""


def publish(
    rows: DataFrame,
    output: str | None,
    folders: PartitionSpec | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``rows`` to ``output``, or to a scratch directory if it is unset, and return the stored data.

    Any previous output is moved to ``_superseded`` once the new output is fully written. The ``_SUCCESS`` marker is
    absent during the swap.
    """
    spark = rows.sparkSession
    output_dir = Folder(spark, resolve_output_path(spark, output))
    writer = (
        repartition_for_write(rows, *folders).write.partitionBy(folders.by)
        if folders
        else rows.write
    )
    if output_dir.exists():
        staging_dir = output_dir.reserve("_draft")
        archive_path = f"{SUPERSEDED_DIR}/{uuid4().hex}"
        writer.save(staging_dir.path, file_format)
        old_entries = [
            name
            for name in output_dir.names()
            if name.startswith(f"{folders.by}=" if folders else "part-")
        ]
        output_dir.move([_SUCCESS_MARKER, *old_entries], "", archive_path)
        output_dir.move(
            [*output_dir.names(staging_dir.name), _SUCCESS_MARKER], staging_dir.name, ""
        )
        staging_dir.discard()
    else:
        writer.save(output_dir.path, file_format)
    return spark.read.load(output_dir.path, file_format, rows.schema).select(
        *(f"`{name}`" for name in rows.columns)
    )


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str | None
) -> dict[str, DataFrame]:
    """Run :func:`publish` concurrently for several tables, writing each to ``<output>/<name>``."""
    output = resolve_output_path(spark, output)
    writes = [
        partial(publish, rows, f"{output}/{name}") for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def union_superseded(published: DataFrame, output: str) -> DataFrame:
    """Union ``published`` with all superseded results still retained under ``output``."""
    spark = published.sparkSession
    if not Folder(spark, output).exists(SUPERSEDED_DIR):
        return published
    superseded = spark.read.load(
        f"{output}/{SUPERSEDED_DIR}",
        "parquet",
        published.schema,
        recursiveFileLookup=True,
    )
    return published.union(superseded)
