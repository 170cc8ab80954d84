"""Builders for synthetic input rows with neutral defaults, so a test only specifies the values it cares about."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.functions.clock import DAY
from txrisk.schemas import TABLE_SCHEMAS

# 2025-03-13T00:00Z, a window boundary for every window size, including 30 days.
T0 = 672 * 30 * DAY

WIRE_FORMAT_HEADER = b"\x00\x00\x00\x00\x07"


def millis_to_datetime(millis: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)


def make_payment(
    transaction_id: int, at: int = 0, amount: object = 10, **values
) -> dict:
    """Build a payment row timestamped ``at`` milliseconds after ``T0``."""
    defaults = {
        "user_id": 1,
        "merchant_id": 1,
        "ip_address": "192.0.2.1",
        "created_at": T0 + at,
        "received_at": T0 + at,
    }
    return {
        "transaction_id": transaction_id,
        "amount": Decimal(str(amount)),
        **defaults,
        **values,
    }


def make_profile_change(
    change_seq: int, user_id: int | None = 1, operation: str = "update", **document
) -> dict:
    return {
        "change_seq": change_seq,
        "operation_type": operation,
        "user_id": user_id,
        "full_document": document or None,
    }


def prediction(
    transaction_id: int, probability: float, at: float = 0, **values
) -> dict:
    defaults = {
        "model_name": "trees",
        "model_version": "1",
        "prediction_class": "SUSPICIOUS",
        "feature_importance": {},
    }
    score_fields = {
        "fraud_probability": probability,
        "prediction_timestamp": millis_to_datetime(T0) + timedelta(milliseconds=at),
    }
    return {"transaction_id": transaction_id, **score_fields, **defaults, **values}


def make_order(
    log_offset: int,
    at: int | None = 0,
    units: float | None = 100.0,
    city: str | None = "Ash",
    **values,
) -> dict:
    defaults = {
        "orderid": log_offset,
        "itemid": "pen",
        "address": {"city": city, "state": "AA", "zipcode": 1},
    }
    return {
        "log_offset": log_offset,
        "ordertime": None if at is None else T0 + at,
        "orderunits": units,
        **defaults,
        **values,
    }


def make_message(
    topic: str,
    log_offset: int,
    payload: bytes | dict | list | None,
    partition_id: int = 0,
) -> dict:
    """Build a landed message. Dict and list payloads are JSON-encoded, with a wire format header for ``orders``."""
    if isinstance(payload, dict | list):
        payload = (WIRE_FORMAT_HEADER if topic == "orders" else b"") + json.dumps(
            payload
        ).encode()
    return {
        "topic": topic,
        "partition_id": partition_id,
        "log_offset": log_offset,
        "record_ts": millis_to_datetime(T0),
        "payload": payload,
    }


def sample(
    name: str, seconds: float, value: float | None, **labels: str | None
) -> dict:
    """Build a metric sample timestamped ``seconds`` after ``T0``."""
    return {
        "name": name,
        "labels": labels,
        "ts": millis_to_datetime(T0) + timedelta(seconds=seconds),
        "value": value,
    }


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the table's declared schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(TABLE_SCHEMAS[table_name])
    )


def write_source_tables(source: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each of ``tables`` under the ``source`` directory and return that directory."""
    for table_name, rows in tables.items():
        table_dir = source / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(source)


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )
