"""Hot key detection and salted joins for skewed data.

A single corporate account, kiosk or null key can make up a third of a table. Classifying a key as hot affects only
how the work is partitioned, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from txrisk.operators.sizing import shuffled, estimate_task_count

MIN_ROWS_SETTING = "spark.txrisk.hotKeys.minRows"
PARTS_SETTING = "spark.txrisk.hotKeys.parts"

DEFAULT_MIN_ROWS = 250_000
MAX_PARTS = 16_384

_SAMPLES_PER_HOT_KEY = 64
_BYTES_PER_ROW = 16
_HASH_RANGE = 2**64


@dataclass(frozen=True)
class KeyProfile:
    """Grouping columns, the hashes of their hot keys, and the number of partitions to spread those keys over."""

    columns: tuple[str, ...]
    hot_hashes: tuple[int, ...]
    parts: int

    def is_hot(self) -> Column:
        """Return a non-null boolean column indicating whether the row has a hot key."""
        return (
            xxhash64(*self.columns).isin(*self.hot_hashes)
            if self.hot_hashes
            else lit(False)
        )


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count used to balance work across tasks: by default, twice the shuffle partition count."""
    num_partitions = spark.conf.get(PARTS_SETTING, None) or 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(int(num_partitions), MAX_PARTS)


def sample_by_hash(
    df: DataFrame, identity: Sequence[str], fraction: float
) -> DataFrame:
    """Sample about ``fraction`` of the rows by hashing ``identity``. Spark pushes the filter below a deduplication on it."""
    return (
        df
        if fraction >= 1
        else df.filter(
            xxhash64(*identity) < int(fraction * _HASH_RANGE) - _HASH_RANGE // 2
        )
    )


def profile_keys(
    df: DataFrame, *groupings: Sequence[str], identity: Sequence[str]
) -> list[KeyProfile]:
    """Detect the hot keys of each grouping in one pass over a sample of the key columns.

    A key is hot if it exceeds one of :func:`get_partition_count` equal partitions of ``df``, or one task's input, and
    has at least ``spark.txrisk.hotKeys.minRows`` rows. A grouping therefore has at most ``MAX_PARTS`` hot keys,
    regardless of data size. ``identity`` must uniquely identify rows within a group. Inputs too small to contain a hot
    key, such as most micro-batches, are not scanned.
    """
    spark = df.sparkSession
    num_partitions = get_partition_count(spark)
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, None) or DEFAULT_MIN_ROWS)
    if _estimate_size_bytes(df) < min_rows * _BYTES_PER_ROW:
        return [KeyProfile(tuple(columns), (), num_partitions) for columns in groupings]
    fraction = min(_SAMPLES_PER_HOT_KEY / min_rows, 1.0)
    sample_df = sample_by_hash(df, identity, fraction)
    max_hot_keys = min(max(num_partitions, estimate_task_count(df)), MAX_PARTS)

    # The trailing constant adds a grouping whose count is the total sample size.
    hashes = array(*(xxhash64(*columns) for columns in groupings), lit(0))
    top_keys = (
        sample_df.select(posexplode(hashes).alias("grouping", "hash"))
        .groupBy("grouping", "hash")
        .agg(count("*").alias("rows"))
        .filter(col("rows") >= min_rows * fraction)
        .orderBy(desc("rows"))
        .take(len(groupings) * max_hot_keys + 1)
    )
    hot_keys = [key for key in top_keys if key.rows * max_hot_keys > top_keys[0].rows]
    return [
        KeyProfile(
            tuple(columns),
            tuple(key.hash for key in hot_keys if key.grouping == index),
            num_partitions,
        )
        for index, columns in enumerate(groupings)
    ]


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key_profile: KeyProfile,
    salt_by: Column | str,
    also_on: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to ``lookup_df`` on the ``key_profile`` columns and ``also_on``, salting the hot keys.

    Facts with a hot key are salted with a hash of ``salt_by``, and only those keys' lookup rows are replicated.
    Adaptive query execution cannot handle this skew when the lookup table is aggregated in the same stage as the join.
    """
    join_keys = [*key_profile.columns, *also_on]
    if not key_profile.hot_hashes:
        return facts.join(lookup_df, join_keys, how)
    num_salts = when(key_profile.is_hot(), key_profile.parts).otherwise(1)
    salted_df = facts.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    # A small lookup table may be broadcast, in which case the facts need no shuffle.
    if estimate_task_count(lookup_df) > 1:
        salted_df = shuffled(salted_df, *join_keys, "_salt")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the planner uses for broadcast decisions. It is very large if a source's size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
