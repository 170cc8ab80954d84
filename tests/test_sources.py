"""Tests for message decoding, incremental polling and schema validation. The malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.builders import (
    WIRE_FORMAT_HEADER,
    T0,
    make_dataframe,
    millis_to_datetime,
    write_source_tables,
    make_message,
    make_payment,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from txrisk.sources import jobs
from txrisk.sources.tables import SchemaMismatchError, read_validated_table
from txrisk.storage.table import Table

ORDER_PAYLOADS = [
    (WIRE_FORMAT_HEADER + b" { } ", "ok"),
    (
        WIRE_FORMAT_HEADER
        + b'{"orderid": 9223372036854775807, "address": null, "extra": [1]}',
        "ok",
    ),
    (WIRE_FORMAT_HEADER + b'{"orderid": 1, "extra": {"a": 1, "a": 2}}', "ok"),
    (None, "empty"),
    (b"", "empty"),
    (WIRE_FORMAT_HEADER, "bad_frame"),
    (b'{"orderid": 1}', "bad_frame"),
    (WIRE_FORMAT_HEADER + b'{"orderid": 1', "bad_json"),
    (WIRE_FORMAT_HEADER + b'{"orderid": 1}]', "bad_json"),
    (WIRE_FORMAT_HEADER + b'{"orderid": 1},{"orderid": 2}', "bad_json"),
    (WIRE_FORMAT_HEADER + b'{"orderid": 1,}', "bad_json"),
    (WIRE_FORMAT_HEADER + b"{'orderid': 1}", "bad_json"),
    (WIRE_FORMAT_HEADER + b'{"orderunits": NaN}', "bad_json"),
    (WIRE_FORMAT_HEADER + b'{"itemid": "\xff"}', "bad_json"),
    (WIRE_FORMAT_HEADER + b'[{"orderid": 1}]', "bad_json"),
    (WIRE_FORMAT_HEADER + b'{"orderid": 1.0}', "bad_type"),
    (WIRE_FORMAT_HEADER + b'{"orderid": 1e2}', "bad_type"),
    (WIRE_FORMAT_HEADER + b'{"orderid": 9223372036854775808}', "bad_type"),
    (WIRE_FORMAT_HEADER + b'{"orderunits": 1e999}', "bad_type"),
    (WIRE_FORMAT_HEADER + b'{"itemid": 5}', "bad_type"),
    (WIRE_FORMAT_HEADER + b'{"address": {"zipcode": "1"}}', "bad_type"),
    (WIRE_FORMAT_HEADER + b'{"address": "{}"}', "bad_type"),
]


def make_ledger_row(transaction_id, offset_ms, processed_flag="N"):
    created_at = None if offset_ms is None else millis_to_datetime(T0 + offset_ms)
    return {
        "transaction_id": transaction_id,
        "amount": Decimal("1.50"),
        "created_at": created_at,
        "processed_flag": processed_flag,
    }


def test_invalid_orders_are_dead_lettered_with_raw_payload(spark, tmp_path):
    messages = [
        make_message("orders", offset, payload)
        for offset, (payload, _) in enumerate(ORDER_PAYLOADS)
    ]
    result_df = jobs.order_messages_decode(
        spark,
        write_source_tables(tmp_path, landed_messages=messages * 2),
        tmp_path / "out",
    )
    assert_same_rows(
        result_df.select("log_offset", "status"),
        enumerate(status for _, status in ORDER_PAYLOADS),
    )
    dead_letters_df = spark.read.parquet(f"{tmp_path}/out/dead_letters").select(
        "payload", "reason"
    )
    assert_same_rows(
        dead_letters_df, [case for case in ORDER_PAYLOADS if case[1] != "ok"]
    )


def test_cdc_tables_and_routing_are_configurable(spark, awkward_source, tmp_path):
    unwrapped_df = jobs.customer_cdc_unwrap(
        spark,
        awkward_source,
        tmp_path,
        ["customer_db.sessions"],
        (r".*\.(\w+)", "raw_$1"),
    )
    assert_same_rows(unwrapped_df.select("destination").distinct(), [("raw_sessions",)])
    assert [partition_dir.name for partition_dir in tmp_path.glob("destination=*")] == [
        "destination=raw_sessions"
    ]


def test_poll_resumes_from_cursor_with_tied_timestamps(spark, tmp_path):
    batches = [
        [make_ledger_row(5, 0), make_ledger_row(7, 0.5), make_ledger_row(1, None)],
        [make_ledger_row(8, 0.5), make_ledger_row(2, 1)],
        [],
    ]
    report_rows = []
    for rows in batches:
        report_df = jobs.ledger_poll(
            spark,
            write_source_tables(tmp_path, ledger_transactions=rows, merchant_info=[]),
            tmp_path / "out",
        )
        report_rows += collect_sorted_rows(
            report_df.filter("topic = 'postgres-transactions'").drop("topic")
        )
    assert report_rows == [(1, 2, 1), (2, 2, 1), (3, 0, 1)]
    published_df = Table(spark, tmp_path / "out/postgres-transactions").read()
    assert_same_rows(
        published_df.select("message_key", "poll", "cursor_id"),
        [(5, 1, 7), (7, 1, 7), (8, 2, 2), (2, 2, 2)],
    )
    payload = json.loads(published_df.filter("message_key = 7").first().payload)
    assert (payload["amount"], payload["created_at"], payload["location"]) == (
        1.5,
        "2025-03-13T00:00:00.000500Z",
        None,
    )


def test_legacy_rows_are_loaded_once(spark, tmp_path):
    for rows in (
        [make_ledger_row(1, 0), make_ledger_row(2, 0, "n")],
        [make_ledger_row(3, None)],
        [],
    ):
        target_df = jobs.legacy_poll(
            spark,
            write_source_tables(tmp_path, ledger_transactions=rows),
            tmp_path / "out",
        )
    assert_same_rows(target_df.select("transaction_id", "first_poll"), [(1, 1), (3, 2)])


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    drifted_df = make_dataframe(
        spark, "transactions_raw", [make_payment(1)]
    ).withColumnRenamed("status", "state")
    drifted_df.withColumn("amount", drifted_df.amount.cast("double")).write.parquet(
        f"{tmp_path}/transactions_raw.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match=r"amount: declared decimal\(15,2\), found double; status: .*; state: ",
    ):
        read_validated_table(spark, tmp_path, "transactions_raw")
