"""Atomic, idempotent upserts into partitioned Parquet.

Plain Parquet has no ``MERGE``, and overwriting a directory deletes the old data before the new data is written. Each
write therefore puts the affected partitions in a new directory, then commits a small state file that maps every
partition to its data. A job that fails before committing leaves the table unchanged. Concurrent writers are not
supported.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import and_
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lit, when
from pyspark.sql.types import StructType

from txrisk.functions.clock import DAY
from txrisk.operators.sizing import in_ranges
from txrisk.storage.files import Folder, OwnedFolder
from txrisk.storage.parallel import is_partitioned_for_write
from txrisk.storage.scratch import materialize, scratch_scope, staged

BUCKETS_SETTING = "spark.txrisk.table.buckets"
MAX_PARTITIONS = 4096

# Number of writes between compactions. Superseded data is retained for as many writes to protect active readers.
WRITES_PER_COMPACTION = 16

# Tables hold entire JSON documents, which zstd compresses much better than Snappy.
COMPRESSION = "zstd"


class WriteId(NamedTuple):
    """Idempotency key for a write.

    Numbers increase per writer. A table skips writes at or below that writer's last committed number.
    """

    number: int
    writer: str = "batch"


def partition_by_id_range(id_expr: str, range_size: int = 2**20) -> str:
    """Return a SQL expression that partitions by ranges of the numeric ``id_expr``.

    If the value increases over time, each batch affects only a few partitions.
    """
    return f"pmod(coalesce({id_expr}, 0) div {range_size}, {MAX_PARTITIONS})"


def partition_by_time_range(millis_expr: str) -> str:
    """Return a SQL expression that partitions epoch milliseconds into 30-day ranges."""
    return partition_by_id_range(millis_expr, 30 * DAY)


@dataclass(frozen=True)
class _TableState:
    """Metadata for one table version. ``parts`` lists its data as ``[partition, directory, version]`` entries."""

    number: int = 0
    schema: dict | None = None
    by: str | None = None
    parts: list[list] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table with schema evolution. Writes may add columns, which are null in existing rows.

    The first write sets the partitioning through ``by``, a numeric SQL expression that must have the same value for
    all rows with the same key. It defaults to :func:`partition_by_id_range` on the last integer key column, or to
    ``spark.txrisk.table.buckets`` hash buckets if there is none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._known_number = 0
        self._last_used: dict[OwnedFolder, int] = {}

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return self._state().schema is not None

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        state = self._state()
        if state.schema is None:
            raise FileNotFoundError(
                f"No table has been written at {self._folder.path}."
            )
        return self._scan(state, state.parts)

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` map to."""
        state = self._state()
        return self._scan(state, _get_affected_parts(state, df))

    def having(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the existing rows whose key appears in ``df``."""
        return filter_by_keys(self.near(df), df, keys, "left_semi")

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self._state().parts:
            return df
        # Running the semi join first lets Spark broadcast a small batch instead of shuffling every existing key.
        df = materialize(df)
        return filter_by_keys(df, self.having(df, keys), keys, "left_anti")

    def notes(self) -> dict[str, Any]:
        """Return the small metadata values, such as a cursor, that were committed with the data."""
        return self._state().notes

    def has(self, write_id: WriteId | None) -> bool:
        """Return whether ``write_id`` has already been committed."""
        return (
            write_id is not None
            and self._state().loads.get(write_id.writer, -1) >= write_id.number
        )

    def next_load(self, writer: str = "batch") -> WriteId:
        """Return the next write ID for ``writer``, starting at 1."""
        return WriteId(self._state().loads.get(writer, 0) + 1, writer)

    def replace(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Self:
        """Overwrite the entire table with ``df``, unless ``write_id`` has already been committed."""
        if not self.has(write_id):
            self._commit(
                replace(self._state(), schema=None, by=None, parts=[]),
                df,
                None,
                write_id,
                notes=notes,
            )
        return self

    def append(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        notes: Mapping[str, Any] | None = None,
        by: str | None = None,
    ) -> Self:
        """Append ``df``, unless ``write_id`` has already been committed."""
        if not self.has(write_id):
            self._commit(self._state(), df, by, write_id, notes=notes)
        return self

    def insert_unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        write_id: WriteId | None = None,
        by: str | None = None,
    ) -> Self:
        """Insert all rows of ``df`` whose key is not in the table."""
        with scratch_scope():
            return self.append(
                self.unseen(df, keys), write_id, by=by or _hash_partition_expr(df, keys)
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        write_id: WriteId | None = None,
        preserve: Sequence[str] = (),
        by: str | None = None,
    ) -> Self:
        """Upsert ``df``, which must have unique keys. Columns in ``preserve`` retain their existing non-null values."""
        state = self._state()
        if self.has(write_id) or not state.parts:
            return self.append(df, write_id, by=by or _hash_partition_expr(df, keys))
        with staged(df) as df:
            affected_parts = _get_affected_parts(state, df)
            existing = self._scan(state, affected_parts)
            _check_types(existing.schema, df.schema)
            merged = _merge_rows(existing, df, keys, preserve, state.by)
            self._commit(
                _remove_parts(state, affected_parts),
                merged,
                by,
                write_id,
                arranged=True,
            )
        return self

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame | None, DataFrame], DataFrame],
        write_id: WriteId | None = None,
        by: str | None = None,
    ) -> Self:
        """Replace the rows matching the keys in ``changes`` with ``resolve(matched_rows, changes)``.

        ``resolve`` receives None when no existing row can match, and deletes a key by omitting it from its result.
        Only the partitions affected by ``changes`` are read and rewritten.
        """
        if self.has(write_id):
            return self
        state = self._state()
        if not state.parts:
            self._commit(
                state,
                resolve(None, changes),
                by or _hash_partition_expr(changes, keys),
                write_id,
            )
            return self
        with staged(changes) as changes:
            affected_parts = _get_affected_parts(state, changes)
            existing = self._scan(state, affected_parts)
            merged = resolve(
                (
                    filter_by_keys(existing, changes, keys, "left_semi")
                    if affected_parts
                    else None
                ),
                changes,
            )
            _check_types(existing.schema, merged.schema)
            result = filter_by_keys(existing, changes, keys, "left_anti").unionByName(
                merged, allowMissingColumns=True
            )
            self._commit(_remove_parts(state, affected_parts), result, by, write_id)
        return self

    def _state(self) -> _TableState:
        """Load the latest state. Versions are contiguous, so exponential search avoids listing every state file."""
        version, step = self._known_number, 1
        while step:
            if self._folder.exists(_state_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_number = version
        return (
            _TableState(**json.loads(self._folder.read_text(_state_file_path(version))))
            if version
            else _TableState()
        )

    def _scan(self, state: _TableState, parts: Collection[list]) -> DataFrame:
        paths = [
            f"{self._folder.path}/{dir_name}/partition={partition}"
            for partition, dir_name, _ in parts
        ]
        return self.spark.read.load(
            paths,
            "parquet",
            StructType.fromJson(state.schema),
            recursiveFileLookup=True,
        )

    def _commit(
        self,
        base: _TableState,
        df: DataFrame,
        by: str | None,
        write_id: WriteId | None,
        notes: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> None:
        version, by, compaction_span = base.number + 1, base.by or by or "0", 1
        schema = (
            _merge_schemas(StructType.fromJson(base.schema), df.schema)
            if base.schema
            else df.schema
        )
        while version % (compaction_span * WRITES_PER_COMPACTION) == 0:
            compaction_span *= WRITES_PER_COMPACTION
        if to_compact := [
            part for part in base.parts if part[2] > version - compaction_span
        ]:
            base, df = _remove_parts(base, to_compact), self._scan(
                base, to_compact
            ).unionByName(df, allowMissingColumns=True)
            arranged = False
        df = df.withColumn("partition", expr(by))
        if not (arranged or is_partitioned_for_write(df, col("partition"))):
            df = df.hint("rebalance", "partition")
        data_dir = self._folder.reserve("rows")
        df.write.parquet(
            data_dir.path, partitionBy="partition", compression=COMPRESSION
        )
        new_parts = [
            [int(name.partition("=")[2]), data_dir.name, version]
            for name in self._folder.names(data_dir.name)
        ]
        write_ids = base.loads | (
            {write_id.writer: write_id.number} if write_id else {}
        )
        state = _TableState(
            version,
            schema.jsonValue(),
            by,
            base.parts + new_parts,
            write_ids,
            {**base.notes, **(notes or {})},
        )
        self._folder.create_text(_state_file_path(version), json.dumps(asdict(state)))
        self._last_used[data_dir] = version
        self._discard_superseded(state)

    def _discard_superseded(self, state: _TableState) -> None:
        """Delete superseded data directories past their retention, but only those written by this instance."""
        referenced_dirs = {dir_name for _, dir_name, _ in state.parts}
        for data_dir, last_used_version in list(self._last_used.items()):
            if data_dir.name in referenced_dirs:
                self._last_used[data_dir] = state.number
            elif state.number - last_used_version > WRITES_PER_COMPACTION:
                data_dir.discard()
                del self._last_used[data_dir]


def filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join against ``other``."""
    other_keys = other.select(
        *(col(key).alias(f"_other_{key}") for key in keys)
    ).distinct()
    return df.join(
        other_keys,
        reduce(and_, (col(key).eqNullSafe(col(f"_other_{key}")) for key in keys)),
        how,
    )


def _merge_rows(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str],
    by: str,
) -> DataFrame:
    """Upsert ``updates`` into ``existing``. One shuffle both co-locates matching keys and partitions for the write."""
    is_new = col("_is_new")
    key_window = Window.partitionBy("_partition", *keys)
    existing = existing.withColumn("_is_new", lit(False))
    updates = updates.withColumn("_is_new", lit(True))
    combined = existing.unionByName(updates, allowMissingColumns=True).withColumn(
        "_partition", expr(by)
    )
    old_values = {
        name: first(when(~is_new, col(name)), ignorenulls=True).over(key_window)
        for name in preserve
    }
    preserved_values = {
        name: coalesce(when(is_new, value), name) for name, value in old_values.items()
    }
    return (
        in_ranges(combined, "_partition", *keys)
        .withColumns({**preserved_values, "_has_new": F.max(is_new).over(key_window)})
        .filter(is_new | ~col("_has_new"))
        .drop("_partition", "_is_new", "_has_new")
    )


def _hash_partition_expr(df: DataFrame, keys: Sequence[str]) -> str:
    if integer_keys := [
        key for key in keys if dict(df.dtypes)[key] in ("int", "bigint")
    ]:
        return partition_by_id_range(f"`{integer_keys[-1]}`")
    num_buckets = int(df.sparkSession.conf.get(BUCKETS_SETTING, "16"))
    return f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {num_buckets})"


def _get_affected_parts(state: _TableState, df: DataFrame) -> list[list]:
    partitions = {
        partition for (partition,) in df.select(expr(state.by)).distinct().collect()
    }
    return [part for part in state.parts if part[0] in partitions]


def _remove_parts(state: _TableState, parts: Collection[list]) -> _TableState:
    to_remove = set(map(tuple, parts))
    return replace(
        state, parts=[part for part in state.parts if tuple(part) not in to_remove]
    )


def _check_types(existing: StructType, incoming: StructType) -> None:
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if types.get(column.name, incoming_type) != incoming_type:
            raise ValueError(
                f"Column {column.name} is stored as {types[column.name]} and cannot take {incoming_type}."
            )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    _check_types(existing, incoming)
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing.names),
        ]
    )


def _state_file_path(version: int) -> str:
    return f"_state/{version:012d}.json"
