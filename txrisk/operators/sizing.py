"""Repartitioning helpers that scale the task count with input size.

Adaptive query execution (AQE) only coalesces the session's shuffle partitions, based on their compressed size. A task
that sorts its rows for several windows needs many times that much memory, so these shuffles set their own task count.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import overridden

TASK_BYTES_SETTING = "spark.txrisk.task.inputBytes"

# Roughly a few hundred thousand payments in Parquet.
DEFAULT_TASK_BYTES = 8 * 2**20
MAX_TASKS = 16_384

# The planner's estimate for a source of unknown size is far above this threshold.
_UNKNOWN_SIZE_BYTES = 2**50

_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "Union"}


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for ``rows`` from source sizes only, since join estimates multiply their input sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)
    return min(
        max(math.ceil(known_bytes / _get_task_bytes(rows.sparkSession)), 1), MAX_TASKS
    )


def shuffled(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` into at least :func:`estimate_task_count` partitions.

    When shuffling the smaller side of a join, pass the larger as ``like``, or Spark may use the smaller partition count.
    """
    num_partitions = _get_task_count_override(rows if like is None else like)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def in_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``rows``, sized as in :func:`shuffled`. Spark runs the preceding stage twice to sample ``keys``."""
    num_partitions = _get_task_count_override(rows)
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )


def is_narrow_plan(rows: DataFrame) -> bool:
    """Return whether ``rows`` uses only narrow transformations, so re-evaluating it repeats no shuffle."""
    stack = [rows._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        children = node.children()
        if children.size() and node.nodeName() not in _NARROW_PLAN_NODES:
            return False
        stack.extend(children.apply(i) for i in range(children.size()))
    return True


def use_small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that keeps file scan partitions small enough to sort without spilling."""
    return overridden(
        spark, {"spark.sql.files.maxPartitionBytes": 2 * _get_task_bytes(spark)}
    )


def _get_task_count_override(rows: DataFrame) -> int | None:
    """Return a task count, or None if AQE leaves enough. Never below the session's, or a join would shuffle again."""
    spark = rows.sparkSession
    task_count = estimate_task_count(rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(task_count, shuffle_partitions)
        if task_count > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, None) or DEFAULT_TASK_BYTES)
