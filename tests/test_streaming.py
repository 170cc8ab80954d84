"""Tests that streaming jobs match batch results across micro-batches, out-of-order data, restarts and crashes."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    T0,
    make_dataframe,
    write_source_tables,
    make_message,
    make_order,
    make_payment,
    prediction,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from txrisk.functions.clock import DAY, HOUR, MINUTE, SECOND, period_index
from txrisk.operators.records import from_messages
from txrisk.sources.tables import stream_table
from txrisk.storage.files import Folder
from txrisk.storage.table import WriteId, Table
from txrisk.streaming import jobs, payments
from txrisk.streaming.job import StreamJob, StreamOptions

PAYMENT_SOURCES = ["transactions_raw"]
PAYMENT_AND_PREDICTION_SOURCES = ["transactions_raw", "ml_predictions"]

# Streaming source tables for each job.
STREAM_SOURCES = {
    "fraud_scores_stream": PAYMENT_SOURCES,
    "comprehensive_alerts_stream": PAYMENT_AND_PREDICTION_SOURCES,
    "impossible_travel_stream": PAYMENT_SOURCES,
    "rule_alerts_stream": PAYMENT_SOURCES,
    "account_takeover_stream": PAYMENT_SOURCES,
    "behavioral_anomalies_stream": PAYMENT_SOURCES,
    "velocity_analysis_stream": PAYMENT_SOURCES,
    "ml_features_stream": PAYMENT_SOURCES,
    "user_velocity_1h_stream": PAYMENT_SOURCES,
    "card_velocity_stream": PAYMENT_SOURCES,
    "merchant_hopping_stream": PAYMENT_SOURCES,
    "user_amount_stats_stream": PAYMENT_SOURCES,
    "amount_escalation_stream": PAYMENT_SOURCES,
    "fraud_rings_stream": PAYMENT_SOURCES,
    "order_detector_stream": ["landed_messages"],
    "rapid_fire_stream": PAYMENT_SOURCES,
    "processing_metrics_stream": PAYMENT_SOURCES,
    "prediction_join_stream": PAYMENT_AND_PREDICTION_SOURCES,
    "order_velocity_alerts_stream": ["order_events"],
    "user_velocity_5m_stream": PAYMENT_SOURCES,
    "order_value_alerts_stream": ["order_events"],
    "state_analytics_stream": ["order_events"],
    "order_dedup_stream": ["order_events"],
    "device_reputation_stream": ["device_fingerprints"],
    "profile_change_feed": ["profile_changes"],
    "customer_cdc_replica": ["customer_cdc"],
    "webhook_events_ingest": ["landed_messages"],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that appends source rows and resumes a job from its checkpoint."""

    def resume_job(job, tables, **kwargs):
        return job(
            spark,
            write_source_tables(tmp_path / "in", **tables),
            tmp_path / "out",
            tmp_path / "progress",
            **kwargs,
        )

    return resume_job


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, tmp_path / name).read()


def make_located_payment(transaction_id, offset_ms, longitude, **overrides):
    return make_payment(
        transaction_id, offset_ms, latitude=0.0, longitude=longitude, **overrides
    )


def test_payment_nine_days_late_is_compared_with_previous_and_next(run):
    initial_payments = [
        make_located_payment(1, 0, 0.0),
        make_located_payment(3, 6 * HOUR, 0.0),
        make_located_payment(4, 9 * DAY, 0.0),
    ]
    assert run(
        jobs.impossible_travel_stream, {"transactions_raw": initial_payments}
    ).isEmpty()
    alerts_df = run(
        jobs.impossible_travel_stream,
        {"transactions_raw": [make_located_payment(2, 3 * HOUR, 90.0)]},
    )
    assert_same_rows(alerts_df.select("transaction_id"), [(2,), (3,)])


def test_on_time_payment_does_not_scan_archived_history(spark, tmp_path):
    history = payments.create_user_history(
        StreamJob(spark, tmp_path), 5 * MINUTE, with_last=True
    )
    history.remember(
        make_dataframe(
            spark, "transactions_raw", [make_payment(n, n * DAY) for n in range(60)]
        ),
        WriteId(0),
    )
    context_df = history.around(
        make_dataframe(spark, "transactions_raw", [make_payment(99, 99 * DAY)]),
        "user_id",
        5 * MINUTE,
        True,
    )
    assert_same_rows(context_df.select("transaction_id", "_follows"), [(59, False)])
    assert not any("/state/payments/" in file for file in context_df.inputFiles())


def test_hourly_revision_includes_only_affected_window(spark, tmp_path):
    history = payments.create_user_history(StreamJob(spark, tmp_path), 30 * DAY)
    history.remember(
        make_dataframe(
            spark, "transactions_raw", [make_payment(n, n * DAY) for n in range(20)]
        ),
        WriteId(0),
    )
    revision = history.revise(
        make_dataframe(spark, "transactions_raw", [make_payment(99, 19 * DAY + MINUTE)])
    )
    assert_same_rows(
        revision.within(period_index("created_at", HOUR)).select("transaction_id"),
        [(19,), (99,)],
    )


def test_late_payment_retracts_alert_and_emits_new_one(run):
    initial_alerts_df = run(
        jobs.impossible_travel_stream,
        {
            "transactions_raw": [
                make_located_payment(1, 0, 0.0),
                make_located_payment(3, 2 * HOUR, 90.0),
            ]
        },
    )
    assert_same_rows(initial_alerts_df.select("transaction_id"), [(3,)])
    updated_alerts_df = run(
        jobs.impossible_travel_stream,
        {"transactions_raw": [make_located_payment(2, HOUR, 90.0)]},
    )
    assert_same_rows(updated_alerts_df.select("transaction_id"), [(2,)])


def test_late_payment_recomputes_next_three_rows_regardless_of_time_gap(run):
    def run_escalation_stream(*transaction_ids):
        rows = [
            make_payment(n, 40 * n * DAY, 99 if n == 4 else n) for n in transaction_ids
        ]
        result_df = run(jobs.amount_escalation_stream, {"transactions_raw": rows})
        return result_df.filter("is_escalating").select(
            "transaction_id", "prev_amount_3"
        )

    assert_same_rows(
        run_escalation_stream(1, 2, 3, 5, 6, 7, 8), [(5, 1), (6, 2), (7, 3), (8, 5)]
    )
    assert_same_rows(run_escalation_stream(4), [(4, 1), (8, 5)])


def test_rows_predating_history_are_scored_without_changing_existing_scores(run):
    burst = [make_payment(n, n) for n in range(6)]
    tables = {
        "transactions_raw": [*burst, make_payment(9, 9 * DAY)],
        "profile_changes": [],
        "device_fingerprints": [],
    }
    run(jobs.fraud_scores_stream, tables)
    scores_df = run(
        jobs.fraud_scores_stream,
        {"transactions_raw": [burst[5], make_payment(7, -900 * DAY, 2000)]},
    )
    expected = [(n, 0.0) for n in (0, 1, 2, 3, 4, 9)] + [(5, 10.0), (7, 10.0)]
    assert_same_rows(scores_df.select("transaction_id", "fraud_score"), expected)


def test_exactly_once_output_with_crash_after_any_commit(run, stored, monkeypatch):
    def make_batch(offsets):
        return {
            "landed_messages": [
                make_message(
                    "orders", n, make_order(n, n, 600.0) if n % 5 else b"cut off"
                )
                for n in offsets
            ]
        }

    run(jobs.order_detector_stream, make_batch([0, 2, 4]))
    original_create_text = Folder.create_text
    commit_counter = count()

    def fail_every_second_commit(folder, name, text):
        if next(commit_counter) % 2:
            raise OSError("power cut")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", fail_every_second_commit)
        for tables in (make_batch([1, 2, 3, 5]), {}, {}):
            with pytest.raises(StreamingQueryException, match="power cut"):
                run(jobs.order_detector_stream, tables)
    assert_same_rows(
        run(jobs.order_detector_stream, {}).select("order_id", "decision"),
        [(3, "BLOCK"), (4, "BLOCK")],
    )
    assert_same_rows(stored("out/dead_letters").select("log_offset"), [(0,), (5,)])
    assert_same_rows(
        stored("out/report").select("total_orders", "approved", "alerts_sent"),
        [(4, 2, 2)],
    )
    assert stored("progress/state/orders").select("log_offset").distinct().count() == 4


def test_window_emits_once_after_grace_period_and_still_counts_late_rows(run, stored):
    def run_rapid_fire_stream(*rows):
        current_df = run(jobs.rapid_fire_stream, {"transactions_raw": rows})
        emitted_df = from_messages(stored("out/messages"), current_df.schema)
        return [
            collect_sorted_rows(df.select("transaction_ids"))
            for df in (current_df, emitted_df)
        ]

    expected_burst = [((10, 11, 12, 13, 14),)]
    initial_payments = [
        make_payment(10 + n, HOUR + 6 * SECOND * n) for n in (0, 1, 2, 4)
    ]
    assert run_rapid_fire_stream(
        *initial_payments,
        make_payment(13, HOUR + 21 * SECOND),
        make_payment(20, HOUR + 34_999, user_id=2),
    ) == [expected_burst, []]
    assert run_rapid_fire_stream(make_payment(21, HOUR + 35 * SECOND, user_id=2)) == [
        expected_burst,
        expected_burst,
    ]
    assert run_rapid_fire_stream(make_payment(15, HOUR + 1)) == [
        [((10, 11, 12, 13, 14, 15),)],
        expected_burst,
    ]


def test_per_minute_metrics_exclude_only_late_payments(run, stored):
    late_payment = make_payment(2, received_at=T0 + 65 * SECOND)
    future_payment = make_payment(3, HOUR, received_at=T0)
    run(
        jobs.processing_metrics_stream,
        {"transactions_raw": [future_payment, make_payment(4)]},
    )
    assert stored("out/messages").isEmpty()
    rows = [
        make_payment(1, received_at=T0 + 65 * SECOND - 1),
        late_payment,
        late_payment,
    ]
    metrics_df = run(jobs.processing_metrics_stream, {"transactions_raw": rows})
    assert_same_rows(metrics_df.select("transactions_processed"), [(2,), (1,)])
    assert_same_rows(stored("out/report"), [(1,)])


def test_streaming_join_updates_unmatched_payment_when_prediction_arrives(
    spark, tmp_path
):
    source = write_source_tables(
        tmp_path,
        transactions_raw=[make_payment(1), make_payment(2)],
        ml_predictions=[prediction(2, 0.5, 11)],
    )
    job = StreamJob(spark, options=StreamOptions(interval="100 milliseconds"))
    payments.join_predictions(
        job,
        job.table("pairs"),
        *(stream_table(spark, source, name) for name in PAYMENT_AND_PREDICTION_SOURCES),
        wait=10,
    )
    job.start()
    try:
        [query] = job.queries
        query.processAllAvailable()
        assert_same_rows(
            job.table("pairs").read().select("transaction_id", "wait_ms"),
            [(1, None), (2, None)],
        )
        prediction_df = make_dataframe(spark, "ml_predictions", [prediction(1, 0.5, 9)])
        prediction_df.write.parquet(f"{source}/ml_predictions.parquet", mode="append")
        query.processAllAvailable()
        assert_same_rows(
            job.table("pairs").read().select("transaction_id", "wait_ms"),
            [(1, 9), (2, None)],
        )
        assert not query.lastProgress.stateOperators
    finally:
        job.stop()


def test_rerun_without_checkpoint_is_idempotent(spark, tmp_path):
    source = write_source_tables(tmp_path, order_events=[make_order(1, units=300.0)])
    for _ in range(2):
        assert (
            jobs.order_value_alerts_stream(spark, source, tmp_path / "out").count() == 1
        )


def test_duplicate_orders_are_reported(run, stored):
    run(
        jobs.order_dedup_stream,
        {
            "order_events": [
                make_order(5, orderid=1),
                make_order(6, orderid=1),
                make_order(7, orderid=None),
            ]
        },
    )
    run(
        jobs.order_dedup_stream,
        {
            "order_events": [
                make_order(2, 9 * DAY, orderid=1),
                make_order(8, orderid=None),
            ]
        },
    )
    assert_same_rows(stored("out/report"), [(3, 2)])


def test_starting_at_latest_offset_skips_existing_messages(run, stored):
    def make_batch(*records):
        return {
            "landed_messages": [
                make_message("webhook-events", offset, payload, partition)
                for partition, offset, payload in records
            ],
        }

    assert run(
        jobs.webhook_events_ingest, make_batch((0, 5, {})), start="latest"
    ).isEmpty()
    events_df = run(
        jobs.webhook_events_ingest,
        make_batch((0, 5, {}), (0, 6, {}), (1, 0, {}), (1, 1, b"{")),
        start="latest",
    )
    assert_same_rows(events_df.select("partition_id", "log_offset"), [(0, 6), (1, 0)])
    assert_same_rows(stored("out/dead_letters").select("payload"), [(b"{",)])


def test_replay_recursively_reads_each_file_once(spark, tmp_path):
    def run_replay():
        replayed_df = jobs.replay_history(
            spark, f"{tmp_path}/archive", tmp_path / "out", tmp_path / "progress"
        )
        return replayed_df.select("transaction_id", "run", "deliveries")

    (tmp_path / "archive").mkdir()
    assert run_replay().isEmpty()
    write_source_tables(
        tmp_path / "archive/a/deep/folder",
        transactions_raw=[make_payment(1, -3000 * DAY)] * 2,
    )
    assert_same_rows(run_replay(), [(1, 2, 2)])
    write_source_tables(tmp_path / "archive/b", transactions_raw=[make_payment(2)])
    assert_same_rows(run_replay(), [(1, 2, 2), (2, 3, 1)])
