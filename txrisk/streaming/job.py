"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.session import overridden
from txrisk.storage.files import Folder
from txrisk.storage.scratch import cached, resolve_output_path, scratch_scope
from txrisk.storage.table import WriteId, Table

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, WriteId], object]


class _Step(NamedTuple):
    stream: DataFrame
    handle: BatchHandler
    mode: str


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Without a trigger ``interval``, such as ``"10 seconds"``, the job processes the available data and stops. In that
    mode, ``flush`` also emits messages for windows that are still open. Use it when no more input is expected.

    Spark fixes ``state_partitions`` when a query first starts and commits every partition in each micro-batch. The
    default is at most one per core, so set it explicitly if the cluster is expected to scale up.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    flush: bool = False
    state_partitions: int | None = None


class StreamJob:
    """Manages streaming queries, their output tables and the ``progress`` checkpoint directory.

    A job without a checkpoint directory is treated as a one-off run and flushes when its input ends. Its checkpoints
    are stored alongside the output tables, so rerunning it does not create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        options: StreamOptions = StreamOptions(),
    ):
        self.spark = spark
        self.options = options
        self.flushes = options.interval is None and (options.flush or progress is None)
        self.output = resolve_output_path(spark, output)
        self.progress = Folder(spark, progress or f"{self.output}/progress")
        self.queries: list[StreamingQuery] = []
        self._tables: dict[str, Table] = {}
        self._steps: dict[str, _Step] = {}
        self._on_flush: list[Callable[[], object]] = []
        self._is_stateful = False

    def table(self, name: str) -> Table:
        """Return the named output table."""
        return self._open(f"{self.output}/{name}")

    def state(self, name: str) -> Table:
        """Return the named state table, which persists rows between micro-batches."""
        return self._open(f"{self.progress.path}/state/{name}")

    def on_flush(self, callback: Callable[[], object]) -> None:
        """Register ``callback`` to run when the job flushes at the end of its input."""
        self._on_flush.append(callback)

    def add(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Register a query that passes each micro-batch of ``stream_df`` to ``handler``.

        After a failure, the last batch is replayed with the same :class:`WriteId`, which keeps table writes idempotent.
        """
        self._steps[name] = _Step(stream_df, handler, output_mode)
        self._is_stateful |= output_mode != "append"

    def start(self) -> None:
        """Start the queries. Each one captures the session configuration at start time."""
        self.queries = []
        with overridden(
            self.spark, self._state_settings() if self._is_stateful else {}
        ):
            for name, step in self._steps.items():
                self.queries.append(self._start(name, step))

    def stop(self) -> None:
        """Stop the queries. On restart, each resumes after its last completed batch."""
        for query in self.queries:
            query.stop()

    def run(self) -> None:
        """Run until all available input is processed or, with a trigger interval, until stopped."""
        try:
            self.start()
            # Poll every query so that a failure in any of them fails the job promptly.
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        for name, step in self._steps.items():
            # A query with no input files yet has never run a batch, so create its tables from an empty one.
            if not self.progress.names(f"queries/{name}/commits"):
                step.handle(
                    self.spark.createDataFrame([], step.stream.schema).limit(0),
                    WriteId(0, "no input"),
                )
        if self.flushes:
            for callback in self._on_flush:
                callback()

    def _state_settings(self) -> dict[str, object]:
        """Return the state store and partition settings.

        Uses RocksDB, which lets state exceed the heap, unless the session already configures a provider.
        """
        conf = self.spark.conf
        num_cores = self.spark.sparkContext.defaultParallelism
        store_settings = {
            key: value
            for key, value in _STATE_STORE_SETTINGS.items()
            if conf.get(key, None) is None
        }
        return {
            **store_settings,
            _SHUFFLE_PARTITIONS_SETTING: self.options.state_partitions
            or min(int(conf.get(_SHUFFLE_PARTITIONS_SETTING)), num_cores),
        }

    def _start(self, name: str, step: _Step) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # count() evaluates the whole batch exactly once, which stateful operators need in order to commit.
            with scratch_scope(), cached(batch_df):
                if batch_df.count() or batch_id == 0:
                    step.handle(batch_df, WriteId(batch_id, query_id))

        trigger = (
            {"processingTime": self.options.interval}
            if self.options.interval
            else {"availableNow": True}
        )
        writer = (
            step.stream.writeStream.foreachBatch(process_batch)
            .outputMode(step.mode)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.progress.path}/queries/{name}"
        ).start()

    def _open(self, path: str) -> Table:
        if path not in self._tables:
            self._tables[path] = Table(self.spark, path)
        return self._tables[path]
