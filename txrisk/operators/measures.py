"""Measures for :func:`txrisk.operators.timeline.with_measures`: window aggregates, lags, lookups and existence checks.

Frames start at the beginning of their partition. Spark evaluates those in one pass, whereas it recomputes a
sliding frame for every row.

State carried over from one slice to the next is broadcast. There is at most one such row per slice boundary, and the
number of boundaries is capped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    reverse,
    row_number,
    sequence,
    struct,
    when,
)

from txrisk.functions.clock import period_index
from txrisk.operators.records import union_all
from txrisk.operators.sizing import shuffled
from txrisk.operators.skew import KeyProfile, salted_join, profile_keys
from txrisk.operators.timeline import KEY_COLUMN, SLICE_COLUMN

# Each time bucket also needs the preceding lookback range, so a quarter of its rows are processed twice.
_RANGES_PER_BUCKET = 4
_BUCKET_KEY = ["_stretch", KEY_COLUMN]


class MergeableAggregate(NamedTuple):
    """An aggregate that can be computed by merging partial results."""

    over_frame: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum,
    lambda value, _: F.sum(value),
    lambda current, carryover: coalesce(current + carryover, current, carryover),
)
MAX = MergeableAggregate(F.max, lambda value, _: F.max(value), greatest)
LAST_NON_NULL = MergeableAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    coalesce,
)


@dataclass(frozen=True)
class RunningAggregate:
    """The aggregate ``fold`` applied to each of ``values``, up to and including the current row.

    The aggregate resets whenever ``within`` (e.g. a window index) changes. It must be non-decreasing in sort order.
    """

    fold: MergeableAggregate
    values: Mapping[str, Column]
    within: Column | None = None

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = (
            _build_window_spec(keys, self.within)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: self.fold.over_frame(value).over(window)
                for name, value in self.values.items()
            }
        )

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        join_key = _build_join_key(self.within)
        slice_aggregates = base_df.groupBy(join_key.alias("_run"), SLICE_COLUMN).agg(
            *(
                self.fold.over_slice(value, struct(*order_by)).alias(name)
                for name, value in self.values.items()
            )
        )
        window = Window.partitionBy("_run").orderBy(SLICE_COLUMN)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_aggregates = struct(
            *(
                self.fold.over_frame(col(name)).over(preceding_window).alias(name)
                for name in self.values
            )
        )
        carryover_df = slice_aggregates.select(
            "_run",
            SLICE_COLUMN,
            when(row_number().over(window) > 1, preceding_aggregates).alias("_carried"),
        )
        return (
            self.whole(df, [SLICE_COLUMN, KEY_COLUMN], order_by)
            .withColumn("_run", join_key)
            .join(
                broadcast(carryover_df.filter(col("_carried").isNotNull())),
                ["_run", SLICE_COLUMN],
                "left",
            )
            .withColumns(
                {
                    name: self.fold.combine(col(name), col("_carried")[name])
                    for name in self.values
                }
            )
            .drop("_run", "_carried")
        )


@dataclass(frozen=True)
class RunningDistinctCount:
    """Exact distinct counts of ``columns`` up to and including the current row, found by counting first occurrences."""

    columns: Mapping[str, str]

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        first_occurrence_flags = {
            name: row_number().over(
                Window.partitionBy(*keys, column).orderBy(*order_by)
            )
            == 1
            for name, column in self.columns.items()
        }
        return self._counts().whole(
            df.withColumns(first_occurrence_flags), keys, order_by
        )

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        sort_key = struct(SLICE_COLUMN, *order_by)
        flagged_df = df.withColumn("_position", sort_key)
        # Unflagged rows contribute zero, but ensure that slices with no first occurrence still get carried-over counts.
        count_inputs = [base_df]
        for name, column in self.columns.items():
            first_occurrences = base_df.groupBy(KEY_COLUMN, column).agg(
                F.min(sort_key).alias("_position"), lit(True).alias(name)
            )
            flagged_df = flagged_df.join(
                first_occurrences.drop(column), [KEY_COLUMN, "_position"], "left"
            )
            count_inputs.append(
                first_occurrences.select(KEY_COLUMN, "_position.*", name)
            )
        return self._counts().sliced(
            flagged_df.drop("_position"), union_all(count_inputs), order_by
        )

    def _counts(self) -> RunningAggregate:
        return RunningAggregate(
            SUM, {name: when(col(name), 1).otherwise(0) for name in self.columns}
        )


@dataclass(frozen=True)
class Lag:
    """``value`` lagged by 1, 2, ... rows regardless of elapsed time, with one output column for each of ``names``."""

    value: Column
    names: Sequence[str]

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: lag(self.value, offset).over(window)
                for offset, name in enumerate(self.names, 1)
            }
        )

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        max_offset = len(self.names)
        slice_window = Window.partitionBy(SLICE_COLUMN, KEY_COLUMN)
        reverse_row_number = row_number().over(
            slice_window.orderBy(*map(desc, order_by))
        )
        tail_df = base_df.withColumn("_from_end", reverse_row_number).filter(
            col("_from_end") <= max_offset
        )

        # In tail_df, the rows before a slice's first row are the ones that directly precede that slice in the input.
        key_window = Window.partitionBy(KEY_COLUMN).orderBy(*order_by)
        preceding_values = collect_list(struct(self.value.alias("value"))).over(
            key_window.rowsBetween(-max_offset, -1)
        )
        is_slice_start = lag(SLICE_COLUMN).over(key_window) != col(SLICE_COLUMN)
        carryover_df = tail_df.select(
            KEY_COLUMN,
            SLICE_COLUMN,
            when(is_slice_start, reverse(preceding_values)).alias("_carried"),
        )

        def resolve_lag(offset: int, name: str) -> Column:
            carryover_value = get("_carried", offset - col("_place"))["value"]
            return when(col("_place") > offset, col(name)).otherwise(carryover_value)

        return (
            self.whole(df, [SLICE_COLUMN, KEY_COLUMN], order_by)
            .withColumn("_place", row_number().over(slice_window.orderBy(*order_by)))
            .join(
                broadcast(carryover_df.filter(col("_carried").isNotNull())),
                [KEY_COLUMN, SLICE_COLUMN],
                "left",
            )
            .withColumns(
                {
                    name: resolve_lag(offset, name)
                    for offset, name in enumerate(self.names, 1)
                }
            )
            .drop("_place", "_carried")
        )


@dataclass(frozen=True)
class PreviousWindowAggregate:
    """The aggregates in ``totals`` over the key's previous window, or null if that window has no rows.

    ``number`` is the window index and must be non-decreasing in sort order.
    """

    totals: Mapping[str, Column]
    number: Column

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Lag the aggregates into each window's first row, then forward-fill them. All steps share one sort."""
        current_window = Window.partitionBy(*keys, "_number")
        key_window = Window.partitionBy(*keys).orderBy("_number", *order_by)
        is_consecutive = lag("_number").over(key_window) == col("_number") - 1
        running_window = current_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return (
            df.withColumn("_number", self.number)
            .withColumn(
                "_totals",
                struct(
                    *(
                        aggregate.over(current_window).alias(name)
                        for name, aggregate in self.totals.items()
                    )
                ),
            )
            .withColumn(
                "_totals", when(is_consecutive, lag("_totals").over(key_window))
            )
            .withColumn("_totals", first("_totals").over(running_window))
            .select(*df.columns, "_totals.*")
        )

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Replicate the aggregates to each slice that needs them, so the join stays partitioned by slice."""
        window_aggregates = base_df.groupBy(
            KEY_COLUMN, (self.number + 1).alias("_number")
        ).agg(*(aggregate.alias(name) for name, aggregate in self.totals.items()))
        replicated_df = (
            base_df.select(KEY_COLUMN, SLICE_COLUMN, self.number.alias("_number"))
            .distinct()
            .join(window_aggregates, [KEY_COLUMN, "_number"])
        )
        return (
            df.withColumn("_number", self.number)
            .join(replicated_df, [KEY_COLUMN, SLICE_COLUMN, "_number"], "left")
            .drop("_number")
        )


@dataclass(frozen=True)
class LookupAttributes:
    """Columns left-joined from ``table``, which has one row per key, reusing the input's existing partitioning."""

    table: DataFrame
    keys: KeyProfile

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        return df.join(self.table, list(keys), "left")

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Broadcast-join the lookup rows for hot keys. The cap on hot keys bounds the broadcast size."""
        return df.join(
            broadcast(self.table.filter(self.keys.is_hot())),
            list(self.keys.columns),
            "left",
        )


class RangeFrame(NamedTuple):
    """A value to aggregate over the inclusive range from ``back`` to ``until`` ticks before the current row."""

    value: Column
    back: int
    until: int = 0


@dataclass(frozen=True)
class TrailingAggregate:
    """Sums and exact distinct counts over a trailing range of the integer column ``tick``.

    Each of ``sums`` is a difference of two running sums, exact for integers and decimals; an empty range gives 0.
    ``distinct`` maps each output name to an input column and a lookback in ticks.

    Occurrences of a value are grouped into sessions whose gaps do not exceed the lookback. The value is counted from
    a session's first occurrence until its last one leaves the range, so no set of values is ever collected.
    """

    tick: str
    sums: Mapping[str, RangeFrame] = field(default_factory=dict)
    distinct: Mapping[str, tuple[str, int]] = field(default_factory=dict)

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        deltas_df = df.withColumns(self._terms())
        for column in self._distinct_columns():
            deltas_df = deltas_df.withColumns(self._chain_ends(keys, column))
        return deltas_df.select(*df.columns, *self._differences(keys))

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Compute the measures per time bucket, or pre-aggregate by tick if any bucket is too large for one task."""
        bucket_width = _RANGES_PER_BUCKET * self._reach()
        [bucket_profile] = profile_keys(
            base_df.withColumn("_stretch", period_index(self.tick, bucket_width)),
            _BUCKET_KEY,
            identity=order_by,
        )
        if bucket_profile.hot_hashes:
            return df.join(
                self._per_moment(base_df), [KEY_COLUMN, self.tick, SLICE_COLUMN], "left"
            )
        bucketed_df = shuffled(self._in_stretches(df, bucket_width), *_BUCKET_KEY)
        return self._own_stretch(
            self.whole(bucketed_df, _BUCKET_KEY, order_by), bucket_width
        )

    def _per_moment(self, base_df: DataFrame) -> DataFrame:
        """Compute the measures per key, tick and slice. Pre-aggregation bounds window size by the number of ticks."""
        group_columns = [KEY_COLUMN, self.tick, SLICE_COLUMN]
        bucket_width = self._reach()
        partial_sums = [F.sum(term).alias(name) for name, term in self._terms().items()]
        delta_inputs = [
            self._in_stretches(
                base_df.groupBy(*group_columns).agg(
                    count("*").alias("_rows"), *partial_sums
                ),
                bucket_width,
            )
        ]
        for column in self._distinct_columns():
            occurrences = self._in_stretches(
                base_df.select(*group_columns, column).distinct(), bucket_width
            )
            delta_inputs.append(
                occurrences.withColumns(self._chain_ends(_BUCKET_KEY, column)).drop(
                    column
                )
            )
        deltas_df = union_all(delta_inputs)
        if self.distinct:
            delta_columns = deltas_df.drop(*group_columns, "_stretch").columns
            deltas_df = deltas_df.groupBy(*group_columns, "_stretch").agg(
                *(F.sum(name).alias(name) for name in delta_columns)
            )
        return self._own_stretch(
            deltas_df.select(
                *group_columns, "_stretch", *self._differences(_BUCKET_KEY)
            ),
            bucket_width,
        )

    def _reach(self) -> int:
        return max(
            [frame.back for frame in self.sums.values()]
            + [lookback for _, lookback in self.distinct.values()]
            + [1]
        )

    def _in_stretches(self, df: DataFrame, bucket_width: int) -> DataFrame:
        """Assign each row to its time bucket, and replicate it to the next if it is within that bucket's lookback."""
        buckets = sequence(
            period_index(self.tick, bucket_width),
            period_index(col(self.tick) + self._reach(), bucket_width),
        )
        return df.withColumn("_stretch", explode(buckets))

    def _own_stretch(self, df: DataFrame, bucket_width: int) -> DataFrame:
        return df.filter(col("_stretch") == period_index(self.tick, bucket_width)).drop(
            "_stretch"
        )

    def _terms(self) -> dict[str, Column]:
        return {f"_enters_{name}": frame.value for name, frame in self.sums.items()}

    def _distinct_columns(self) -> list[str]:
        return sorted({column for column, _ in self.distinct.values()})

    def _chain_ends(self, keys: Sequence[str], column: str) -> dict[str, Column]:
        value_window = Window.partitionBy(*keys, column).orderBy(self.tick)
        tick = col(self.tick)
        gaps = {
            "enters": tick - lag(tick).over(value_window),
            "leaves": lead(tick).over(value_window) - tick,
        }
        return {
            f"_{boundary}_{name}": when(gap <= lookback, 0).otherwise(1)
            for name, (distinct_column, lookback) in self.distinct.items()
            if distinct_column == column
            for boundary, gap in gaps.items()
        }

    def _differences(self, keys: Sequence[str]) -> list[Column]:
        window = Window.partitionBy(*keys).orderBy(self.tick)

        def running_sum(column: str, offset: int) -> Column:
            return coalesce(
                F.sum(column).over(
                    window.rangeBetween(Window.unboundedPreceding, -offset)
                ),
                lit(0),
            )

        sums = (
            (
                running_sum(f"_enters_{name}", frame.until)
                - running_sum(f"_enters_{name}", frame.back + 1)
            ).alias(name)
            for name, frame in self.sums.items()
        )
        counts = (
            (
                running_sum(f"_enters_{name}", 0)
                - running_sum(f"_leaves_{name}", lookback + 1)
            ).alias(name)
            for name, (_, lookback) in self.distinct.items()
        )
        return [*sums, *counts]


@dataclass(frozen=True)
class ExistsInRange:
    """For each of ``conditions``, whether any row from ``back`` to ``until`` ticks earlier (inclusive) satisfies it.

    If ``per`` is set, only rows with the same value of that expression are considered.
    """

    conditions: Mapping[str, Column]
    tick: str
    back: int
    until: int
    per: Column | None = None

    def whole(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        tick = col(self.tick)
        preceding_window = (
            _build_window_spec(keys, self.per)
            .orderBy(tick)
            .rangeBetween(Window.unboundedPreceding, -self.until)
        )
        latest_matches = {
            name: F.max(when(condition, tick)).over(preceding_window)
            for name, condition in self.conditions.items()
        }
        return df.withColumns(
            {
                name: (last_tick >= tick - self.back).eqNullSafe(True)
                for name, last_tick in latest_matches.items()
            }
        )

    def sliced(
        self, df: DataFrame, base_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Bucket by the range width, so each range needs only one bucket's last match and the next bucket's first."""
        tick = col(self.tick)
        bucket_width = self.back - self.until + 1
        bucket = period_index(tick, bucket_width)

        def aggregate_match_bounds(condition: Column) -> Column:
            current_match, next_match = (
                when(condition & (bucket == col("_period") + offset), tick)
                for offset in (0, 1)
            )
            return struct(
                F.max(current_match).alias("last"), F.min(next_match).alias("following")
            )

        match_bounds = (
            base_df.withColumn("_period", explode(array(bucket - 1, bucket)))
            .groupBy(_build_join_key(self.per).alias("_scope"), "_period")
            .agg(
                *(
                    aggregate_match_bounds(condition).alias(name)
                    for name, condition in self.conditions.items()
                )
            )
        )
        join_keys = {
            "_scope": _build_join_key(self.per),
            "_period": period_index(tick - self.back, bucket_width),
        }
        [key_profile] = profile_keys(
            base_df.withColumns(join_keys), list(join_keys), identity=order_by
        )
        match_flags = {
            name: (col(name)["last"] >= tick - self.back)
            | (col(name)["following"] <= tick - self.until)
            for name in self.conditions
        }
        joined_df = salted_join(
            df.withColumns(join_keys), match_bounds, key_profile, struct(*order_by)
        )
        return joined_df.withColumns(
            {
                name: has_match.eqNullSafe(True)
                for name, has_match in match_flags.items()
            }
        ).drop(*join_keys)


def _build_window_spec(keys: Sequence[str], subgroup: Column | None) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        if subgroup is None
        else Window.partitionBy(*keys, subgroup)
    )


def _build_join_key(subgroup: Column | None) -> Column:
    """Combine the key and ``subgroup`` into a null-safe join key: structs match even when their fields are null."""
    return (
        struct(KEY_COLUMN)
        if subgroup is None
        else struct(KEY_COLUMN, subgroup.alias("within"))
    )
