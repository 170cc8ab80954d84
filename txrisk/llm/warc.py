"""Write web pages to WARC files and read them back, reassembling segmented records."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    length,
    max_by,
    min_by,
    sha2,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txrisk.llm import tasks, warc_format
from txrisk.llm.warc_format import MalformedRecordError, number
from txrisk.storage.scratch import materialize, staged

# Standard WARC profile for a revisit record whose payload matches an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

PLACEHOLDER_URL = "about:blank"

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_DIGEST_PREFIX = "sha256:"
_WARC_HEADER_NAMES = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_METADATA_FIELDS = [
    ("file", pa.string()),
    ("page_id", pa.int64()),
    *((name, pa.string()) for name in _WARC_HEADER_NAMES),
]
_RECORD_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("n_segments", pa.int64()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "block": pa.binary(),
        "head": pa.struct(_METADATA_FIELDS),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing WARC files.

    Pages have no timestamp, so all records use ``date``. Blocks larger than ``segment_bytes`` are split into
    continuation records. Payloads of at least ``revisit_bytes`` are deduplicated.
    """

    date: str = "1970-01-01T00:00:00Z"
    chunk_bytes: int = 8192
    segment_bytes: int = 32768
    revisit_bytes: int = 100


def write_archives(
    pages_df: DataFrame, output_path: str, archiving: ArchiveConfig = ArchiveConfig()
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the number of pages written.

    ``output_path`` must be empty. Each task writes one ``.warc.gz`` file, with one gzip member per record. Among pages
    with duplicate payloads, the one with the lowest id is written as a response and the rest as revisits. Null ids sort
    last, and all rows tied for the lowest id are responses. Null ``html`` is treated as empty, a null ``url`` becomes
    ``about:blank``, and invalid URL characters are percent-encoded. Other columns are ignored, and empty input produces
    no files.
    """
    folder = tasks.require_empty_folder(pages_df.sparkSession, output_path)
    payload = tasks.sanitize_text("html").cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("bigint"),
        tasks.sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    payloads_df = payloads_df.withColumn("digest", sha2("payload", 256))
    first_page = F.min(struct(col("page_id").isNull(), "page_id", "url")).alias("first")
    dedup_candidates_df = payloads_df.where(
        length("payload") >= archiving.revisit_bytes
    )
    originals_df = dedup_candidates_df.groupBy("digest").agg(
        first_page, count("*").alias("n")
    )
    # Staging lets Spark broadcast this table if it is small, and otherwise split the join's skewed partitions.
    with staged(
        originals_df.where(col("n") > 1).select("digest", "first.page_id", "first.url")
    ) as staged_df:
        joined_df = payloads_df.join(
            staged_df.toDF("digest", "first_id", "first_url"), "digest", "left"
        )
        revisited_url = when(
            ~col("page_id").eqNullSafe(col("first_id")), col("first_url")
        ).alias("revisited")
        write_partition = partial(_write_partition, folder.uri(), archiving)
        page_counts_df = tasks.map_batches(
            joined_df.select(*payloads_df.columns, revisited_url),
            write_partition,
            "pages bigint",
        )
        return page_counts_df.agg(F.sum("pages")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record and its ``payload`` from the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Segments are deduplicated and reassembled by origin id, regardless of file or order. The payload of an HTTP message
    is its body with the transfer encoding removed. Records with missing segments, a total length mismatch, malformed
    framing or a SHA-256 mismatch have ``problem`` set and no payload. The unreadable remainder of a corrupt file is
    reported as one such row. Only segments are shuffled, at the cost of streaming each file twice.
    """
    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    paths_df = files_df.select("path")
    record_schema = from_arrow_schema(_RECORD_SCHEMA)
    segments_df = tasks.map_batches(
        paths_df, _read_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    deduplicated_df = segments_df.groupBy("origin", "number", "total", "block").agg(
        F.min("head").alias("head")
    )
    sorted_segments = sort_array(collect_list(struct("number", "block")))
    grouped_df = deduplicated_df.groupBy("origin").agg(
        min_by("head", "number").alias("head"),
        sorted_segments["number"].alias("numbers"),
        sorted_segments["block"].alias("blocks"),
        max_by("total", "number").alias("stated"),
        F.sum(length("block")).alias("length"),
    )
    has_gaps = exists(
        transform("numbers", lambda segment_number, index: segment_number != index + 1),
        lambda is_mismatch: is_mismatch,
    )
    error_message = when(
        has_gaps | col("stated").isNull(), "segments are missing or in conflict"
    ).when(
        col("stated") != col("length"), "the segments do not have their total length"
    )
    reassembled_df = tasks.map_batches(
        grouped_df.select("origin", "head", "blocks", error_message.alias("problem")),
        _joined,
        record_schema,
    )
    return tasks.map_batches(paths_df, _read_unsegmented_records, record_schema).union(
        reassembled_df
    )


def build_inventory(records_df: DataFrame) -> DataFrame:
    """Return the response and revisit records with the size and SHA-256 of their full payloads.

    For a revisit, ``refers_to`` is the page id of the response with the same payload. If no response matches, the size,
    digest and ``refers_to`` are null.
    """
    pages_df = materialize(
        records_df.where(col("record_type").isin("response", "revisit")).select(
            "page_id",
            length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            substring_index("stated_digest", ":", -1).alias("stated"),
        )
    )
    is_response = col("record_type") == "response"
    responses_df = pages_df.where(is_response).drop("stated")
    originals_df = responses_df.groupBy("payload_digest", "payload_bytes").agg(
        F.min("page_id").alias("refers_to")
    )
    revisits_df = pages_df.where(~is_response).select(
        "page_id", "record_type", "stated"
    )
    resolved_df = revisits_df.join(
        materialize(originals_df), col("stated") == col("payload_digest"), "left"
    )
    return responses_df.unionByName(
        resolved_df.drop("stated"), allowMissingColumns=True
    )


def _write_partition(
    folder: str, archiving: ArchiveConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = tasks.batches_to_rows(batches, "payload")
    if first_page := next(pages, None):
        uri = f"{folder}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
        with tasks.new_file(uri) as file:
            for page_count, page in enumerate(chain([first_page], pages), 1):
                for record in _serialize_page(page, f"{uri}#{page_count}", archiving):
                    file.write(gzip.compress(record, compresslevel=1, mtime=0))
        yield pa.record_batch({"pages": [page_count]})


def _serialize_page(
    page: dict, record_key: str, archiving: ArchiveConfig
) -> Iterator[bytes]:
    def build_record_id(segment_number: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{record_key}.{segment_number}').urn}>"

    def build_common_headers(record_type: str, segment_number: int) -> dict:
        capture_headers = {
            "WARC-Date": archiving.date,
            "WARC-Target-URI": _encode_uri(page["url"]),
        }
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(segment_number),
            **capture_headers,
        }

    page_headers = {
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": _DIGEST_PREFIX + page["digest"],
        "Page-ID": page["page_id"],
    }
    if page["revisited"] is not None:
        revisit_headers = {
            "WARC-Refers-To-Target-URI": _encode_uri(page["revisited"]),
            "WARC-Refers-To-Date": archiving.date,
        }
        yield warc_format.record(
            build_common_headers("revisit", 1)
            | page_headers
            | revisit_headers
            | {"WARC-Profile": IDENTICAL_PAYLOAD_PROFILE},
            _HTTP_RESPONSE_HEADER,
        )
        return
    block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
        page["payload"], archiving.chunk_bytes
    )
    segment_bytes = archiving.segment_bytes
    segment_headers = {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None}
    yield warc_format.record(
        {**build_common_headers("response", 1), **page_headers, **segment_headers},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Segment-Origin-ID": build_record_id(1),
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield warc_format.record(
            {
                **build_common_headers("continuation", segment_number),
                **continuation_headers,
            },
            block[start : start + segment_bytes],
        )


def _encode_uri(url: str) -> str:
    return quote(url, safe=punctuation) or PLACEHOLDER_URL


def _read_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, dict[str, str], bytes]]:
    """Yield the metadata, headers and block of each record. Corrupt data yields metadata with ``problem`` set."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(tasks.open_file(path), tasks.SLICE_BYTES) as file:
            try:
                stream = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if file.peek(2).startswith(_GZIP_MAGIC)
                    else file
                )
                for headers, block in warc_format.records(stream):
                    metadata = {
                        column: headers.get(header_name)
                        for column, header_name in _WARC_HEADER_NAMES.items()
                    }
                    yield {
                        "file": path,
                        "page_id": number(headers.get("page-id")),
                        **metadata,
                    }, headers, block
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield {
                    "file": path,
                    "problem": f"the file is damaged: {error}",
                }, {}, b""


def _read_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _decode_record(metadata, [block])
        for metadata, headers, block in _read_raw_records(batches)
        if "warc-segment-number" not in headers
    )
    return tasks.rows_to_batches(records, _RECORD_SCHEMA, "payload")


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        {
            "origin": headers.get("warc-segment-origin-id", metadata["record_id"]),
            "number": number(headers["warc-segment-number"]) or 0,
            "total": number(headers.get("warc-segment-total-length")),
            "block": block,
            "head": metadata,
        }
        for metadata, headers, block in _read_raw_records(batches)
        if "warc-segment-number" in headers
    )
    return tasks.rows_to_batches(segments, _SEGMENT_SCHEMA, "block")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        _decode_record(
            {**row["head"], "record_id": row["origin"], "problem": row["problem"]},
            row["blocks"],
        )
        for batch in batches
        for row in batch.to_pylist()
    )
    return tasks.rows_to_batches(records, _RECORD_SCHEMA, "payload")


def _decode_record(metadata: dict, blocks: list[bytes]) -> dict:
    """Decode a record into a row with either a ``payload`` or a ``problem``. Valid revisit records have neither."""
    row = {**metadata, "n_segments": len(blocks)}
    if metadata.get("problem") or metadata["record_type"] == "revisit":
        return row
    payload = b"".join(blocks)
    expected_digest = (metadata["stated_digest"] or "").lower()
    try:
        if (metadata["content_type"] or "").startswith("application/http"):
            payload = warc_format.extract_http_payload(payload)
    except MalformedRecordError as error:
        return {**row, "problem": str(error)}
    actual_digest = _DIGEST_PREFIX + hashlib.sha256(payload).hexdigest()
    if (
        expected_digest.startswith(_DIGEST_PREFIX)
        and len(expected_digest) == len(actual_digest)
        and expected_digest != actual_digest
    ):
        return {**row, "problem": "the payload does not have its digest"}
    return {**row, "payload": payload}
