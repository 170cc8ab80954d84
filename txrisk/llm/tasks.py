"""Utilities for running Python functions on text columns in Spark tasks with bounded memory."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from txrisk.functions.columns import to_column
from txrisk.storage.files import Folder
from txrisk.storage.scratch import get_scratch_root

SLICE_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_package_recipients = WeakSet()


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(to_column(column).cast("string")), lit(""))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _package_recipients or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    scratch_folder = Folder(spark, get_scratch_root(spark))
    zip_name = f"txrisk-{uuid4().hex}.zip"
    scratch_folder.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_folder.uri(zip_name))
    _package_recipients.add(spark.sparkContext)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each at most ``max_bytes`` in size excluding its last element."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on input slices, sized by :func:`slice_by_bytes` on the first column."""

    def apply_in_slices(batches: Iterator) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(columns[0], max_bytes):
                yield func(*(column[row_slice] for column in columns))

    return batch_udf(apply_in_slices, return_type)


def batch_udf(
    func: Callable[[Iterator], Iterator[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so the optimizer does not duplicate it in downstream filters."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    ship_package(SparkSession.active())
    return arrow_udf(evaluate, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``df.mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def rows_to_batches(
    rows: Iterator[dict], schema: pa.Schema, sizing_column: str
) -> Iterator[pa.RecordBatch]:
    """Group ``rows`` into record batches of a few megabytes, estimated from the length of ``sizing_column``."""
    buffer, estimated_size = [], 0
    for row in rows:
        buffer.append(row)
        estimated_size += len(row.get(sizing_column) or "") + 256
        if estimated_size >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def batches_to_rows(
    batches: Iterator[pa.RecordBatch], sizing_column: str
) -> Iterator[dict]:
    """Yield rows as dicts, converting ``batches`` in slices sized by :func:`slice_by_bytes` on ``sizing_column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[sizing_column]):
            yield from batch[row_slice].to_pylist()


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Flatten ``struct_column`` into top-level columns, replacing existing columns with the same names."""
    temp_column = f"fields_{uuid4().hex}"
    struct_df = df.withColumn(temp_column, struct_column)
    return struct_df.withColumns(
        {
            name: col(temp_column)[name]
            for name in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert ``sizes`` to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on a shared disk, HDFS or an object store from Python."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so a retried task can safely overwrite it."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Create and return the output folder. Raise if it is not empty, to avoid mixing existing and new files."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.make()
    return folder


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(), os.path.abspath(
            uri.removeprefix("file:").removeprefix("//")
        )
    return FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
