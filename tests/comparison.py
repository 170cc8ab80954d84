"""Helpers for comparing results with each other and with their reference SQL."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.specifications import load_specification, find_specification_files

# Columns whose format the reference SQL leaves unspecified. Other tests check their content.
UNSPECIFIED_COLUMNS = {
    "order_velocity_alerts": ["reason"],
    "order_velocity_alerts_stream": ["reason"],
    "webhook_events_ingest": ["record"],
    "notification_outbox": ["body"],
    "block_request_batches": ["batch_id", "batch_size", "body"],
    "cache_snapshot": ["cache_value"],
}


def run_sql(sql: str, source: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``source``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a 1e-9 tolerance."""
    actual_rows = collect_sorted_rows(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = (
        collect_sorted_rows(expected)
        if is_table
        else sorted(map(_normalize_value, expected), key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame, sql: str, source: str | Path, ignored_columns: Iterable[str] = ()
) -> int:
    """Assert that ``result`` without ``ignored_columns`` has the schema and rows of ``sql``. Return the row count."""
    actual = result.drop(*ignored_columns).toArrow()
    expected = run_sql(sql, source)
    assert _schema_signature(actual.schema) == _schema_signature(expected.schema)
    assert_same_rows(actual, expected)
    return actual.num_rows


def get_reference_sql(job: str) -> str | None:
    """Return a job's reference SQL, if any. Streaming jobs without their own fall back to the batch job's SQL."""
    files = find_specification_files()
    return next(
        (
            load_specification(name)
            for name in (job, job.removesuffix("_stream"))
            if name in files
        ),
        None,
    )


def assert_matches_reference(result: DataFrame, job: str, source: str) -> int:
    """Check a job's result against its reference SQL using :func:`assert_matches_sql`."""
    return assert_matches_sql(
        result, get_reference_sql(job), source, UNSPECIFIED_COLUMNS.get(job, ())
    )


def _schema_signature(fields: Iterable[pa.Field]) -> list:
    return [(column.name, _type_name(column.type)) for column in fields]


def _type_name(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return _schema_signature(data_type)
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
