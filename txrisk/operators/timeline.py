"""Skew-aware window measures that never process a hot key in a single task.

Regular keys are shuffled once and use plain window functions. Hot keys are split into consecutive slices at sampled
sort-key boundaries, so even a burst within one millisecond is divided. Each slice is computed independently and then
merged with a small summary of the preceding slices. Both paths produce the same values.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    first,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from txrisk.operators.records import union_all
from txrisk.operators.sizing import in_ranges, shuffled
from txrisk.operators.skew import (
    KeyProfile,
    get_partition_count,
    profile_keys,
    sample_by_hash,
)
from txrisk.storage.scratch import materialize, materialize_with_count

KEY_COLUMN = "_key"
SLICE_COLUMN = "_slice"

# Sampled boundaries produce uneven slices; using several per partition balances the load.
_BOUNDARIES_PER_PARTITION = 4

_JOIN_SIDE_COLUMNS = ("_own", "_beside")


class Measure(Protocol):
    """Columns computed over a window of related rows. See :mod:`txrisk.operators.measures`."""

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Add the measure's columns to ``df`` when each key fits in a single task."""

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Add the columns to ``df``, which has ``KEY_COLUMN`` and ``SLICE_COLUMN``. ``base_df`` is ``df`` before any measure."""


def with_measures(
    df: DataFrame,
    keys: KeyProfile | Sequence[str],
    order_by: Sequence[str],
    *measures: Measure,
    drop_copies: bool = False,
    beside: DataFrame | None = None,
    in_key_order: bool = False,
) -> DataFrame:
    """Add ``measures`` partitioned by ``keys`` and sorted by ``order_by``, which must be unique within a key.

    Null is a valid key. Pass a :class:`KeyProfile` to reuse one profiling pass across operators.
    ``drop_copies`` deduplicates on the key and sort columns, with no extra shuffle for regular keys.

    ``beside`` holds additional columns for the same key and sort values. They are joined in the same shuffle, which also
    deduplicates the rows. With ``in_key_order``, the regular keys in the result are range-partitioned.
    """
    if not isinstance(keys, KeyProfile):
        [keys] = profile_keys(df, keys, identity=order_by)
    identity = [*keys.columns, *order_by]
    repartition = in_ranges if in_key_order else shuffled
    if beside is not None:
        df = _union_join_sides(df, beside, identity)
    regular_df, hot_df = repartition(
        df.filter(~keys.is_hot()), *keys.columns
    ), df.filter(keys.is_hot())
    if beside is not None:
        regular_df, hot_df = (
            _merge_join_sides(subset_df, identity) for subset_df in (regular_df, hot_df)
        )
    elif drop_copies:
        regular_df, hot_df = (
            subset_df.dropDuplicates(identity) for subset_df in (regular_df, hot_df)
        )
    for measure in measures:
        regular_df = measure.whole(regular_df, keys.columns, order_by)
    if not keys.hot_hashes:
        return regular_df
    hot_df = _compute_sliced_measures(
        hot_df, struct(*keys.columns), order_by, keys.parts, measures
    )
    return regular_df.unionByName(
        hot_df.select(
            *(col(field.name).cast(field.dataType) for field in regular_df.schema)
        )
    )


def with_global_measures(
    df: DataFrame, order_by: Sequence[str], *measures: Measure
) -> DataFrame:
    """Add ``measures`` over a global window sorted by ``order_by``, which must be unique."""
    return _compute_sliced_measures(
        df, lit(0), order_by, get_partition_count(df.sparkSession), measures
    )


def _union_join_sides(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Union the two sides, since a join would require a separate shuffle on all of ``join_keys``."""
    return union_all(
        side_df.select(
            *join_keys, struct(*side_df.drop(*join_keys).columns).alias(name)
        )
        for name, side_df in zip(_JOIN_SIDE_COLUMNS, (left_df, right_df), strict=True)
    )


def _merge_join_sides(unioned_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    merged_df = unioned_df.groupBy(*join_keys).agg(
        *(first(name, ignorenulls=True).alias(name) for name in _JOIN_SIDE_COLUMNS)
    )
    return merged_df.select(*join_keys, *(f"{name}.*" for name in _JOIN_SIDE_COLUMNS))


def _compute_sliced_measures(
    df: DataFrame,
    key: Column,
    order_by: Sequence[str],
    num_partitions: int,
    measures: Sequence[Measure],
) -> DataFrame:
    base_df = _with_slice_index(
        df.withColumn(KEY_COLUMN, key),
        order_by,
        num_partitions * _BOUNDARIES_PER_PARTITION,
    )
    result_df = base_df
    for measure in measures:
        result_df = measure.sliced(result_df, base_df, order_by)
    return result_df.drop(KEY_COLUMN, SLICE_COLUMN)


def _with_slice_index(
    df: DataFrame, order_by: Sequence[str], num_boundaries: int
) -> DataFrame:
    """Add each row's slice index: the number of its key's boundaries at or before it, found by binary search.

    About ``num_boundaries`` are sampled and never more than twice that, which bounds the broadcast size.
    """
    sort_key = struct(*order_by)
    slice_index = col(SLICE_COLUMN)
    df, row_count = materialize_with_count(df)
    sample_df = sample_by_hash(
        df.select(KEY_COLUMN, *order_by),
        [KEY_COLUMN, *order_by],
        num_boundaries / max(row_count, 1),
    ).limit(2 * num_boundaries)
    boundaries = sample_df.groupBy(KEY_COLUMN).agg(
        sort_array(collect_list(sort_key)).alias("_cuts")
    )
    indexed_df = df.join(
        broadcast(materialize(boundaries)), KEY_COLUMN, "left"
    ).withColumn(SLICE_COLUMN, lit(0))
    for bit in reversed(range((2 * num_boundaries).bit_length())):
        is_boundary_reached = get("_cuts", slice_index + (2**bit - 1)) <= sort_key
        indexed_df = indexed_df.withColumn(
            SLICE_COLUMN,
            when(is_boundary_reached, slice_index + 2**bit).otherwise(slice_index),
        )
    # Materialize: several plans read this, and a join would make the optimizer inline the search steps exponentially.
    return materialize(indexed_df.drop("_cuts"))
