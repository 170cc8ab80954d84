"""Stream history storage for incrementally recomputing results that depend on other rows.

A grouped-state function would send a hot key's entire batch and history through one Python task, and expiring state
cannot handle a row that arrives years late, so this module does not use the state store. Rows are appended to a
time-partitioned archive. Each micro-batch reads the time buckets around its own rows and reruns the batch operators on
the rows it can affect. A late row therefore corrects later results, and the output is independent of arrival order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from txrisk.functions.clock import DAY, HOUR, SECOND, floor_to_period, period_index
from txrisk.operators.skew import salted_join, profile_keys
from txrisk.storage.scratch import materialize
from txrisk.storage.table import WriteId, Table, filter_by_keys, partition_by_time_range


class RecomputeScope(NamedTuple):
    """The input rows for a rule and the keys of the results to recompute.

    ``context`` holds the input rows, and ``due`` holds the ``identity`` keys to recompute, or None for all of them.
    :class:`KeyedHistory` also sets ``changed`` to the changed rows and ``new`` to those not yet in the archive.
    """

    context: DataFrame
    due: DataFrame | None
    identity: Sequence[str]
    changed: DataFrame | None = None
    new: DataFrame | None = None

    def relevant(self, lookup_df: DataFrame, join_key: str) -> DataFrame:
        """Filter ``lookup_df`` to the context's join keys, so a small batch does not shuffle the whole lookup table."""
        return (
            lookup_df
            if self.due is None
            else lookup_df.join(
                self.context.select(join_key).distinct(), join_key, "left_semi"
            )
        )

    def within(self, window: Column) -> DataFrame:
        """Return context rows that share a ``window`` with a row to recompute, for rules limited to that window."""
        if self.due is None:
            return self.context
        windowed_df = self.context.withColumn("_due_window", window)
        affected_windows_df = self.current(windowed_df).select("_due_window").distinct()
        return windowed_df.join(affected_windows_df, "_due_window", "left_semi").drop(
            "_due_window"
        )

    def current(self, results_df: DataFrame) -> DataFrame:
        """Filter ``results_df`` to the keys being recomputed. Other results may be based on incomplete history."""
        return (
            results_df
            if self.due is None
            else filter_by_keys(results_df, self.due, self.identity, "left_semi")
        )

    def publish(
        self,
        table: Table,
        results_df: DataFrame,
        write_id: WriteId,
        partition_by: str | None = None,
    ) -> None:
        """Replace the recomputed results in ``table``, deleting any that no longer apply."""
        table.merge(
            results_df if self.due is None else self.due,
            self.identity,
            lambda *_: results_df,
            write_id,
            partition_by,
        )


@dataclass(frozen=True)
class TimeBucketedStore:
    """Stores rows in buckets of ``cell`` milliseconds, based on the epoch-millisecond ``time`` column."""

    table: Table
    time: str
    cell: int = HOUR

    def add(self, df: DataFrame, write_id: WriteId) -> None:
        """Append ``df`` to the table. Rows are not deduplicated across batches."""
        partition_by = partition_by_time_range(f"_cell * {self.cell}")
        self.table.append(
            df.withColumn("_cell", period_index(self.time, self.cell)),
            write_id,
            by=partition_by,
        )

    def cells(self, start: Column, end: Column) -> Column:
        """Return the indexes of the buckets covering ``start`` through ``end``, inclusive."""
        return sequence(period_index(start, self.cell), period_index(end, self.cell))

    def read(self, buckets_df: DataFrame) -> DataFrame:
        """Read the buckets listed in the ``_cell`` column of ``buckets_df``, keeping that column.

        The number of buckets collected to the driver is bounded by the time range, not the row count.
        """
        bucket_ids = [
            str(bucket_id)
            for (bucket_id,) in buckets_df.select("_cell").dropna().distinct().collect()
        ]
        return self.table.near(buckets_df).filter(
            f"_cell IN ({', '.join(bucket_ids or ['NULL'])})"
        )

    def during(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Read the buckets that overlap the ``start`` to ``end`` range of any row in ``df``."""
        return self.read(
            df.select(explode(self.cells(start, end)).alias("_cell"))
        ).drop("_cell")


@dataclass(frozen=True)
class KeyedHistory:
    """Row history per ``key``, for results with a lookback of ``reach`` milliseconds on the ``time`` column.

    Provide a ``last`` table when a result also depends on the key's previous row, regardless of age. It stores each
    key's latest row, used for in-order data, and the time buckets that contain the key, used for late data.
    If results depend on ``depth`` previous rows, that many of the key's buckets are read on either side.

    If results also depend on aggregates stored elsewhere, ``horizon`` maps a row's time to the latest time it affects
    through them. A late row then triggers recomputation of its key's rows up to that time. This requires ``last``.
    """

    rows: Table
    key: str
    time: str
    identity: Sequence[str]
    reach: int
    last: Table | None = None
    depth: int = 1
    horizon: Callable[[Column], Column] | None = None

    @property
    def archive(self) -> TimeBucketedStore:
        """The time-bucketed store of all rows processed so far."""
        return TimeBucketedStore(
            self.rows, self.time, HOUR if self.reach <= DAY else DAY
        )

    def revise(
        self, incoming_df: DataFrame, invalidated_df: DataFrame | None = None
    ) -> RecomputeScope:
        """Return the recompute scope for deduplicated incoming rows and stored rows invalidated by other changes."""
        id_cols = list(self.identity)
        if not self.rows.exists():
            return RecomputeScope(
                incoming_df, None, id_cols, changed=incoming_df, new=incoming_df
            )
        changed_df = (
            incoming_df
            if invalidated_df is None
            else incoming_df.unionByName(invalidated_df)
        )
        nearby_df = materialize(
            self.around(changed_df, self.key, self.reach, self.last is not None)
        )
        recompute_keys_df = (
            nearby_df.filter("_follows")
            .select(*id_cols)
            .union(incoming_df.select(*id_cols))
        )
        context_df = incoming_df.unionByName(nearby_df.drop("_follows")).dropDuplicates(
            id_cols
        )
        return RecomputeScope(
            materialize(context_df),
            recompute_keys_df,
            id_cols,
            changed_df,
            filter_by_keys(incoming_df, nearby_df, id_cols, "left_anti"),
        )

    def around(
        self,
        changed_df: DataFrame,
        key: str,
        range_ms: int,
        include_neighbors: bool = False,
    ) -> DataFrame:
        """Return stored rows within ``range_ms`` of a changed row with the same key.

        The ``_follows`` column flags rows at or after a change. With ``include_neighbors``, at least the ``depth``
        nearest rows on either side are also included. Rows in the same second are always kept together. A row is
        returned once per nearby bucket that has changes, so the result may contain duplicates.
        """
        archive = self.archive
        event_second = floor_to_period(self.time, SECOND)
        first_change = col("_first")
        last_change = col("_last")
        change_bucket = col("_own")
        ranges_df = changed_df.groupBy(
            key, period_index(self.time, archive.cell).alias("_own")
        ).agg(F.min(event_second).alias("_first"), F.max(event_second).alias("_last"))
        start = first_change - range_ms
        end = last_change + range_ms
        buckets = archive.cells(start, end)
        if include_neighbors:
            key_state_df = self.last.near(changed_df).select(key, "_newest", "_cells")
            ranges_df = materialize(ranges_df.join(key_state_df, key))
            is_late = floor_to_period(col("_newest")[self.time], SECOND) >= first_change
            needs_archive = is_late | lit(self.depth > 1)
            earlier_buckets = sort_array(
                F.filter(
                    "_cells", lambda bucket: needs_archive & (bucket < change_bucket)
                ),
                asc=False,
            )
            later_buckets = sort_array(
                F.filter("_cells", lambda bucket: bucket > change_bucket)
            )
            buckets = array_union(
                buckets,
                concat(
                    F.slice(earlier_buckets, 1, self.depth),
                    F.slice(later_buckets, 1, self.depth),
                ),
            )
            if self.horizon:
                # Only the earliest change per key and horizon reads up to the horizon, as its range covers the others.
                is_earliest = first_change == F.min(first_change).over(
                    Window.partitionBy(key, self.horizon(first_change))
                )
                ranges_df = ranges_df.withColumn(
                    "_horizon", when(is_earliest, self.horizon(first_change))
                )
                buckets = array_union(
                    buckets,
                    F.filter(
                        later_buckets,
                        lambda bucket: bucket <= period_index("_horizon", archive.cell),
                    ),
                )
                end = greatest(end, "_horizon")
        bound_cols = ranges_df.drop(key, "_newest", "_cells").columns
        buckets_df = materialize(
            ranges_df.select(key, *bound_cols, explode(buckets).alias("_cell"))
        )
        stored_df = archive.read(buckets_df)
        [key_profile] = profile_keys(stored_df, [key], identity=self.identity)
        candidates_df = salted_join(
            stored_df,
            buckets_df,
            key_profile,
            self.identity[-1],
            also_on=["_cell"],
            how="inner",
        ).drop("_cell")
        output_cols = [
            *stored_df.drop("_cell").columns,
            (event_second >= first_change).alias("_follows"),
        ]
        if include_neighbors and self.depth > 1:
            return candidates_df.select(*output_cols)
        if include_neighbors:
            candidates_df = candidates_df.unionByName(
                ranges_df.select("_newest.*", *bound_cols)
            )
            neighbor_times_df = candidates_df.groupBy(key, "_own").agg(
                F.max(when(event_second < first_change, event_second)).alias("_before"),
                F.min(when(event_second > last_change, event_second)).alias("_after"),
            )
            candidates_df = salted_join(
                candidates_df,
                neighbor_times_df,
                key_profile,
                self.identity[-1],
                also_on=["_own"],
                how="inner",
            )
            start = least(start, "_before")
            end = greatest(end, "_after")
        return candidates_df.filter(event_second.between(start, end)).select(
            *output_cols
        )

    def remember(self, incoming_df: DataFrame, write_id: WriteId) -> None:
        """Add ``incoming_df`` to the history. Call this last, after the batch's results have been written."""

        def merge_key_state(
            existing_df: DataFrame | None, updates_df: DataFrame
        ) -> DataFrame:
            sort_key = struct(
                *(col("_newest")[name] for name in (self.time, *self.identity))
            )
            return (
                (
                    updates_df
                    if existing_df is None
                    else updates_df.unionByName(existing_df)
                )
                .groupBy(self.key)
                .agg(
                    max_by("_newest", sort_key).alias("_newest"),
                    array_distinct(flatten(collect_set("_cells"))).alias("_cells"),
                )
            )

        if self.last:
            buckets = array(period_index(self.time, self.archive.cell)).alias("_cells")
            self.last.merge(
                incoming_df.select(self.key, struct("*").alias("_newest"), buckets),
                [self.key],
                merge_key_state,
                write_id,
            )
        self.archive.add(incoming_df, write_id)
