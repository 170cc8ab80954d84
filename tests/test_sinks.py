"""Tests for sink output and idempotent writes."""

import json

import pytest

from tests.builders import (
    write_source_tables,
    make_payment,
    prediction,
    make_profile_change,
)
from tests.comparison import collect_sorted_rows
from txrisk.functions.clock import DAY, HOUR
from txrisk.payments.feeds import Feeds
from txrisk.payments.model_alerts import comprehensive_alerts
from txrisk.sinks import jobs
from txrisk.storage.scratch import materialize
from txrisk.storage.table import Table


@pytest.fixture(scope="module")
def source(spark, awkward, tmp_path_factory):
    """Write three blocked payments, each with a model alert. The first is critical and the last is labeled not fraud."""
    tables = {
        "transactions_raw": [
            make_payment(n, 44 * DAY - n * HOUR, 20_000) for n in (1, 2, 3)
        ],
        "ml_predictions": [
            prediction(1, 0.95),
            prediction(2, 0.75),
            prediction(3, 0.75),
        ],
        "profile_changes": [make_profile_change(1, risk_score=200)],
        "fraud_labels": [{"label_id": 1, "transaction_id": 3, "is_fraud": False}],
    }
    return write_source_tables(
        tmp_path_factory.mktemp("sinks"), **{**awkward, **tables}
    )


@pytest.fixture(scope="module")
def alerts(spark, source):
    feeds = Feeds(spark, source)
    return materialize(
        comprehensive_alerts(feeds.payments, feeds.table("ml_predictions"))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.search_index_upsert,
        jobs.warehouse_load,
        jobs.lake_hourly_export,
        jobs.notification_outbox,
        jobs.block_request_batches,
        jobs.ledger_update_merge,
        jobs.case_table_sync,
        jobs.crm_case_sync,
        jobs.audit_log_sync,
    ],
)
def test_sink_job_is_idempotent(spark, source, tmp_path, job):
    first_run, second_run = (
        collect_sorted_rows(
            job(spark, source, tmp_path).drop("last_load", "last_action")
        )
        for _ in range(2)
    )
    assert first_run and first_run == second_run


def test_cache_entries_expire_one_day_after_write(spark, source):
    entries = collect_sorted_rows(
        jobs.cache_snapshot(spark, source, as_of="2025-04-26T22:00").select(
            "cache_key", "cache_value"
        )
    )
    assert [(key, json.loads(value)["decision"]) for key, value in entries] == [
        ("fraud:fraud-scores:1", "BLOCK")
    ]
