"""End-to-end job tests for boundary conditions, with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.builders import (
    T0,
    millis_to_datetime,
    write_source_tables,
    make_payment,
    prediction,
    make_profile_change,
    sample,
)
from tests.comparison import assert_same_rows
from txrisk.functions.clock import DAY, HOUR, MINUTE, SECOND
from txrisk.plans.catalog import JOBS

# Baseline for the 30-day window before T0: mean 20, standard deviation 10, maximum 30.
BASELINE_PAYMENTS = [make_payment(1, -DAY, 10), make_payment(2, -1, 30)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_source_tables(tmp_path, **tables)
    )


def verdicts(*labels: tuple[int, bool]) -> list[dict]:
    return [
        {"label_id": n, "transaction_id": txn_id, "is_fraud": is_fraud}
        for n, (txn_id, is_fraud) in enumerate(labels)
    ]


def test_ml_features_across_weekend_boundary(run):
    payments = [
        *BASELINE_PAYMENTS,
        make_payment(3, DAY - MINUTE, 5, merchant_id=2),
        make_payment(4, DAY + 999, 45),
    ]
    profile = make_profile_change(1, total_transactions=4, total_amount_lifetime=60)
    result_df = run(
        "ml_features", transactions_raw=payments, profile_changes=[profile]
    ).filter("transaction_id > 2")
    columns = "hour_of_day is_weekend txn_count_1m unique_merchants_5m amount_z_score amount_vs_avg_ratio avg_amount_1h"
    assert_same_rows(
        result_df.select(*columns.split()),
        [(23, 0, 1, 1, -1.5, 1 / 3, 5.0), (0, 1, 2, 2, 2.5, 3.0, 25.0)],
    )


def test_probability_at_threshold_gets_higher_risk_score(run):
    predictions = [prediction(1, probability) for probability in (0.8, 0.6, 0.4, 0.39)]
    predictions += [prediction(1, 0.8, inference_latency_ms=7), prediction(9, 0.9)]
    result_df = run(
        "ml_enriched_transactions",
        transactions_raw=[make_payment(1), make_payment(2)],
        ml_predictions=predictions,
    )
    assert_same_rows(
        result_df.select("transaction_id", "fraud_probability", "combined_risk_score"),
        [(1, 0.8, 90), (1, 0.6, 70), (1, 0.4, 50), (1, 0.39, 30), (2, None, 30)],
    )


def test_point_in_time_lookup_includes_same_timestamp_and_excludes_future_updates(run):
    result_df = run(
        "point_in_time_lookup",
        transactions_raw=[
            make_payment(1, device_id="d"),
            make_payment(2, -1, device_id="d"),
        ],
        profile_changes=[
            make_profile_change(5, risk_score=10, country="DE", updated_at=T0 - 5),
            make_profile_change(1, risk_score=20, updated_at=T0),
            make_profile_change(8, risk_score=99, updated_at=T0 + 1),
            make_profile_change(9, risk_score=77),
        ],
        device_fingerprints=[
            {"log_offset": 1, "device_id": "d", "is_tor": True, "last_seen_at": T0}
        ],
    )
    assert_same_rows(
        result_df.select(
            "transaction_id", "risk_score", "country", "profile_as_of", "is_tor"
        ),
        [(1, 20, "DE", T0, True), (2, 10, "DE", T0 - 5, None)],
    )


def test_outlier_severity_requires_11_payments_for_high_and_18_for_critical(run):
    """A single outlier among n otherwise equal amounts has a z-score of (n - 1) / sqrt(n)."""
    payments = [
        make_payment(100 * n + i, HOUR - i, 10 if i else 500, user_id=n)
        for n in (10, 11, 17, 18)
        for i in range(n)
    ]
    assert_same_rows(
        run("amount_anomalies", transactions_raw=payments * 2).select(
            "user_id", "severity", "z_score"
        ),
        [
            (11, "HIGH", 10 / 11**0.5),
            (17, "HIGH", 16 / 17**0.5),
            (18, "CRITICAL", 17 / 18**0.5),
        ],
    )


def test_z_score_and_max_amount_thresholds_are_exclusive(run):
    payments = [
        make_payment(3, 0, 50),
        make_payment(4, 0, 50.01),
        make_payment(5, 0, 60),
        make_payment(6, 0, 60.01, merchant_id=2),
    ]
    result_df = run(
        "behavioral_anomalies", transactions_raw=BASELINE_PAYMENTS + payments
    )
    assert_same_rows(
        result_df.select(
            "transaction_id", "amount_z_score", "is_amount_anomaly", "is_new_merchant"
        ),
        [(4, 3.001, False, False), (5, 4.0, False, False), (6, 4.001, True, True)],
    )


def test_fraud_ring_hourly_window_end_is_exclusive(run):
    offsets_by_user = {3: 0, 1: 1_500, 2: HOUR - 1, 4: HOUR}
    payments = [
        make_payment(
            n, offset_ms, user_id=n, device_id="kiosk", ip_address=f"192.0.2.{n % 2}"
        )
        for n, offset_ms in offsets_by_user.items()
    ]
    result_df = run("fraud_rings", transactions_raw=payments * 2).select(
        "link_value", "user_list", "total_amount", "last_seen"
    )
    assert_same_rows(
        result_df, [("kiosk", (1, 2, 3), 30, millis_to_datetime(T0 + HOUR - SECOND))]
    )


def test_payment_at_watermark_is_not_late(run):
    first_arrival, second_arrival = (
        {"received_at": T0 + seconds * SECOND} for seconds in (65, 66)
    )
    payments = [
        make_payment(1, 65_000, **first_arrival),
        make_payment(2, **first_arrival),
        make_payment(3, 60_000, **second_arrival),
        make_payment(4, 59_999, **second_arrival),
    ]
    result_df = run("late_arrival_audit", transactions_raw=payments)
    assert_same_rows(
        result_df.select("transaction_id", "seconds_behind", "misses_1m", "misses_5m"),
        [(4, 1, True, False)],
    )


def test_model_drift_assigns_boundary_score_to_upper_bin(run):
    predictions = [
        prediction(1, 0.1),
        prediction(2, 0.09, 4 * DAY),
        prediction(3, 0.5, 4 * DAY, model_version="2"),
    ]
    assert_same_rows(
        run("model_drift", ml_predictions=predictions).select(
            "model_version", "week_start", "psi"
        ),
        [
            ("1", date(2025, 3, 10), 0.0),
            ("1", date(2025, 3, 17), 2 / 11 * math.log(2)),
            ("2", date(2025, 3, 17), None),
        ],
    )


def test_auc_counts_ties_as_half_and_ignores_superseded_predictions(run):
    predictions = [
        prediction(4, 0.99, -1),
        *map(prediction, range(1, 6), (0.9, 0.5, 0.5, 0.1, 0.7)),
    ]
    labels = verdicts((1, True), (2, True), (3, False), (4, False))
    result_df = run(
        "model_version_comparison", ml_predictions=predictions, fraud_labels=labels
    )
    assert_same_rows(result_df, [("trees", "1", 5, 4, 2, 0.875, 0.13)])


def test_backtest_flags_score_at_threshold_and_ignores_future_profile_updates(run):
    result_df = run(
        "rule_threshold_backtest",
        transactions_raw=[
            make_payment(n, 0, amount, user_id=n)
            for n, amount in {1: 2000, 2: 2000, 3: 10}.items()
        ],
        profile_changes=[
            make_profile_change(1, user_id=3, risk_score=100, updated_at=T0 + 1)
        ],
        device_fingerprints=[],
        fraud_labels=verdicts((1, True), (2, False), (3, True), (9, True)),
    )
    assert_same_rows(
        result_df.filter("threshold IN (0, 10, 15)"),
        [
            (0, 3, 2, 1, 2010, 2000, 2 / 3, 1.0),
            (10, 2, 1, 1, 2000, 2000, 0.5, 0.5),
            (15, 0, 0, 0, 0, 0, None, 0.0),
        ],
    )


def test_rapid_fire_spans_five_minute_boundary_deduplicates_and_excludes_window_end(
    run,
):
    burst_payments = [
        make_payment(n, offset_ms)
        for n, offset_ms in enumerate(
            [-10 * SECOND, -1, 0, 0, 10 * SECOND - 1, 20 * SECOND - 1]
        )
    ]
    slow_payments = [make_payment(10 + n, n * 7_500, user_id=2) for n in range(5)]
    result_df = run(
        "rapid_fire",
        transactions_raw=[
            *burst_payments,
            *slow_payments,
            burst_payments[1],
            slow_payments[1],
        ],
    )
    expected = [
        (millis_to_datetime(T0 - 20 * SECOND), 5, (0, 1, 2, 3, 4)),
        (millis_to_datetime(T0 - 10 * SECOND), 6, (0, 1, 2, 3, 4, 5)),
    ]
    assert_same_rows(
        result_df.select("window_start", "txn_count", "transaction_ids"), expected
    )
