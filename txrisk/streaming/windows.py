"""Streaming window aggregations that include all late data, and a publisher that emits one message per window."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    explode,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from txrisk.functions.clock import DAY, HOUR, SECOND, floor_to_period
from txrisk.operators.records import to_messages
from txrisk.operators.skew import salted_join, profile_keys
from txrisk.storage.scratch import materialize
from txrisk.storage.table import WriteId, Table, filter_by_keys, partition_by_time_range
from txrisk.streaming.history import TimeBucketedStore, RecomputeScope
from txrisk.streaming.job import StreamJob

# How far out of order rows can arrive and still be included in their window's published message.
WATERMARK_DELAY = 5 * SECOND


@dataclass(frozen=True)
class WindowAggregation:
    """An aggregation by ``keys`` over epoch-aligned windows on ``time``, with ``size`` and ``slide`` in milliseconds.

    ``compute`` aggregates input rows, uniquely identified by ``identity``, into at most one row per window. Each output
    row contains the keys and the timestamp column ``edge``: the window start, or the window end if ``edge_is_end``.
    """

    compute: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    time: str
    identity: Sequence[str]
    size: int
    slide: int | None = None
    edge: str = "window_start"
    edge_is_end: bool = False

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a window."""
        return [*self.keys, self.edge]

    @property
    def partitions(self) -> str:
        """The partition expression for tables that store these windows."""
        return partition_by_time_range(f"unix_millis({self.edge})")

    def end(self) -> Column:
        """Return the window end in epoch milliseconds."""
        return unix_millis(self.edge) + (0 if self.edge_is_end else self.size)

    def assign(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per window that contains it."""
        slide = self.slide or self.size
        latest_edge = floor_to_period(self.time, slide) + (
            self.size if self.edge_is_end else 0
        )
        edges = array(
            *(
                timestamp_millis(latest_edge - offset)
                for offset in range(0, self.size, slide)
            )
        )
        return df.withColumn(self.edge, explode(edges))

    def revise(self, batch_df: DataFrame, archive: TimeBucketedStore) -> RecomputeScope:
        """Return the recompute scope: the windows affected by ``batch_df``, with all their new and archived rows."""
        if not archive.table.exists():
            return RecomputeScope(batch_df, None, self.key)
        affected_df = materialize(self.assign(batch_df).select(*self.key).distinct())
        window_key = struct(*self.key)
        archived_df = self.assign(
            archive.during(affected_df, self.end() - self.size, self.end() - 1)
        ).withColumn("_window", window_key)
        [key_profile] = profile_keys(archived_df, ["_window"], identity=self.identity)
        matched_df = salted_join(
            archived_df,
            affected_df.select(window_key.alias("_window")),
            key_profile,
            self.identity[-1],
            how="left_semi",
        )
        context_df = batch_df.union(
            matched_df.select(*batch_df.columns)
        ).dropDuplicates(list(self.identity))
        return RecomputeScope(context_df, affected_df, self.key)


class WindowPublisher:
    """Publishes each window to ``messages`` once, as JSON, when the watermark reaches the window end or on flush.

    The watermark is the maximum ``time_col`` value seen minus ``delay``. A window created by a late row is published
    immediately. Updates to an already published window appear only in the window table.
    """

    def __init__(
        self,
        job: StreamJob,
        messages: Table,
        windows: WindowAggregation,
        time_col: str,
        delay: int = WATERMARK_DELAY,
    ):
        self._messages = messages
        self._windows = windows
        self._clock = time_col
        self._delay = delay
        self._open = job.state("open_windows")
        job.on_flush(lambda: self._send(self._open.read()))

    def __call__(
        self, batch_df: DataFrame, changed: DataFrame, write_id: WriteId
    ) -> None:
        """Advance the watermark, merge ``changed`` into the open windows, and publish those that have closed."""
        max_times = (
            batch_df.agg(F.max(self._clock)).first()[0],
            self._open.notes().get("newest"),
        )
        latest_time = max(
            (time for time in max_times if time is not None), default=None
        )
        if self._open.exists():
            changed = changed.unionByName(
                filter_by_keys(
                    self._open.read(), changed, self._windows.key, "left_anti"
                )
            )
        is_closed = (self._windows.end() + self._delay <= lit(latest_time)).eqNullSafe(
            True
        )
        self._send(changed.filter(is_closed), write_id)
        self._open.replace(
            changed.filter(~is_closed), write_id, {"newest": latest_time}
        )

    def _send(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        key_cols = self._windows.key
        message_key = concat_ws("-", *self._windows.keys, self._windows.end())
        self._messages.insert_unseen(
            to_messages(df, message_key, also=key_cols),
            key_cols,
            write_id,
            self._windows.partitions,
        )


def maintain_window_table(
    job: StreamJob,
    table: Table,
    stream_df: DataFrame,
    windows: WindowAggregation,
    publisher: WindowPublisher | None = None,
) -> None:
    """Update ``table`` incrementally, recomputing only the windows affected by each micro-batch."""
    archive = TimeBucketedStore(
        job.state("archive"), windows.time, HOUR if windows.size <= DAY else DAY
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        deduped_df = materialize(batch_df.dropDuplicates(list(windows.identity)))
        scope = windows.revise(deduped_df, archive)
        changed_df = materialize(scope.current(windows.compute(scope.context)))
        scope.publish(table, changed_df, write_id, windows.partitions)
        if publisher:
            publisher(deduped_df, changed_df, write_id)
        archive.add(deduped_df, write_id)

    job.add("windows", stream_df, process_batch)
