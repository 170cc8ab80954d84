"""Utilities that improve parallelism for small writes and for writes with many output partitions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, greatest, spark_partition_id

from txrisk.operators.sizing import is_narrow_plan, estimate_task_count

MAX_CONCURRENT_ACTIONS = 8

# In a partitioned write, each task sorts its rows by output partition and opens one file per partition.
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_FILE = 10_000


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently and return their results in order. Any failure is raised after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def repartition_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition ``df`` for a write that is partitioned by the first of ``columns``.

    Small output partitions get one file, large ones are split by the remaining columns, and all cores share the write.
    """
    spark = df.sparkSession
    min_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(max(min_tasks, estimate_task_count(df)), *columns)


def is_partitioned_for_write(df: DataFrame, partition_col: Column) -> bool:
    """Return whether ``df`` can be written partitioned by ``partition_col`` without a shuffle.

    Tasks must be small, and output files must be either few or large. The check scans the columns referenced by
    ``partition_col``. Inputs that are small or expensive to compute return False without being scanned.
    """
    if not is_narrow_plan(df) or estimate_task_count(df) == 1:
        return False
    assignments = df.select(
        spark_partition_id().alias("task"), partition_col.alias("folder")
    )
    rows_per_file = assignments.groupBy("task", "folder").count()
    file_check = rows_per_file.agg(
        count("*")
        <= greatest(2 * count_distinct("folder"), F.sum("count") / _MIN_ROWS_PER_FILE)
    )
    task_check = (
        rows_per_file.groupBy("task")
        .agg(F.sum("count").alias("rows"))
        .agg(F.max("rows") <= _MAX_ROWS_PER_TASK)
    )
    return all(passed for (passed,) in file_check.union(task_check).collect())
