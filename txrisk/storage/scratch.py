"""Scratch storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from txrisk.storage.files import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# With only a few numeric or digest columns, this many rows produce a hash table well under 100 MB.
MAX_BROADCAST_ROWS = 500_000

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new scratch path if it is unset."""
    return (
        str(output)
        if output
        else Folder(spark, get_scratch_root(spark)).reserve("txrisk-output").path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet and reload them, truncating lineage and giving the planner accurate sizes."""
    return _write_and_reload(rows, _scoped_folders.get())


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if broadcasting is enabled and ``row_count`` is within the limit. Rows must be narrow.

    Larger inputs use a shuffle join, where Spark splits skewed partitions.
    """
    broadcast_enabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        broadcast(rows)
        if broadcast_enabled and row_count <= MAX_BROADCAST_ROWS
        else rows
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(*materialize_with_count(rows))


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it materialized."""
    outer_scope = _scoped_folders.get()
    with scratch_scope():
        return _write_and_reload(compute(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete data written by :func:`materialize` in this context so long-running jobs don't accumulate it."""
    scratch_dirs: list[OwnedFolder] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the context and delete the scratch data on exit."""
    with scratch_scope():
        yield materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context, preserving partitioning. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, scope: list[OwnedFolder] | None) -> DataFrame:
    spark = rows.sparkSession
    scratch_dir = Folder(spark, get_scratch_root(spark)).reserve("txrisk-stage")
    if scope is not None:
        scope.append(scratch_dir)
    rows.write.parquet(scratch_dir.path)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)
