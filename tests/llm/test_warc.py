"""All pages and archives in this module are synthetic test data; some are intentionally corrupt."""

import gzip

import pytest

from tests.comparison import assert_matches_reference, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus_table, table
from txrisk.llm import jobs
from txrisk.llm.warc import (
    ArchiveConfig,
    build_inventory,
    read_archives,
    write_archives,
)
from txrisk.llm.warc_format import MalformedRecordError, extract_http_payload, record

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\nWiki\r\nA\r\n\r\n\r\npedia!\r\n0\r\nTrailer: y\r\n\r\n"
)


def make_segmented_records(name, message=CHUNKED_RESPONSE, total=None, **fields):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
        **fields,
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": "<other>",
        "warc-segment-origin-id": name,
    }
    return [
        record({**response_headers, "WARC-Segment-Number": 1}, message[:20]),
        record({**continuation_headers, "WARC-Segment-Number": 2}, message[20:50]),
        record(
            {
                **continuation_headers,
                "WARC-Segment-Number": 3,
                "WARC-Segment-Total-Length": total or len(message),
            },
            message[50:],
        ),
    ]


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    valid_segments = make_segmented_records("good")
    bad_digest_header = {"WARC-Payload-Digest": "sha256:" + "0" * 64}
    invalid_segments = [
        *make_segmented_records("gap")[::2],
        *make_segmented_records("open")[:2],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("short", total=5),
    ]
    invalid_segments += [
        *make_segmented_records("framing", CHUNKED_RESPONSE[:-20]),
        *make_segmented_records("altered", **bad_digest_header),
    ]
    resource_record = record(
        {"WARC-Type": "resource", "WARC-Record-ID": "plain"}, b"WARC/1.1\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                valid_segments[2],
                *invalid_segments,
                valid_segments[0],
                resource_record,
                resource_record[:-9],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_segments[1]) + gzip.compress(valid_segments[2])
    )
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("good", b"Wiki\r\n\r\npedia!", None),
            ("plain", b"WARC/1.1\r\n\r\n", None),
            *(
                (record_id, None, "segments are missing or in conflict")
                for record_id in ("gap", "open", "headless")
            ),
            ("short", None, "the segments do not have their total length"),
            ("framing", None, "the chunked framing is broken"),
            ("altered", None, "the payload does not have its digest"),
            (None, None, "the file is damaged: a record is cut off"),
        ],
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"zz\r\n", b"5\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"f" * 40 + b"\r\n"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_pages_round_trip_through_segmented_records(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "0\r\n\r\nWARC/1.1\r\n", generate_text(1, 3000)]
    rows = [
        (i, "http://example.org/é\r\nX: y" if i else None, html, "x")
        for i, html in enumerate(texts)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    assert write_archives(
        pages_df, str(tmp_path), ArchiveConfig(chunk_bytes=7, segment_bytes=100)
    ) == len(rows)
    result_df = read_archives(spark, str(tmp_path)).select("page_id", "url", "payload")
    encoded_url = "http://example.org/%C3%A9%0D%0AX:%20y"
    assert_same_rows(
        result_df,
        [
            (row[0], encoded_url if row[1] else "about:blank", (row[2] or "").encode())
            for row in rows
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_revisit_records_with_null_and_duplicate_ids_match_reference_sql(
    spark, tmp_path, hot_keys
):
    html_bodies = ["é" * 50, "x" * 99, None, generate_text(2, 40_000)]
    rows = [
        (page_id, None, html, None)
        for html in html_bodies
        for page_id in (7, 3, 3, 9, None)
    ]
    source = write_corpus_table(
        tmp_path, "pages", [*rows, *[(None, "", "n" * 100, None)] * 2], PAGES_SCHEMA
    )
    assert (
        assert_matches_reference(
            jobs.archived_pages(spark, source), "archived_pages", source
        )
        == 22
    )


def test_sample_pages_match_reference_sql(spark, sample_source):
    assert_matches_reference(
        jobs.archived_pages(spark, sample_source), "archived_pages", sample_source
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert build_inventory(read_archives(spark, str(tmp_path))).collect() == []
