"""Tests for payment rules against manually calculated results."""

import math

import pytest

from tests.builders import (
    T0,
    make_dataframe,
    make_payment,
    prediction,
    make_profile_change,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from txrisk.functions.clock import DAY, HOUR, MINUTE, SECOND
from txrisk.payments import (
    amounts,
    behavior,
    enrichment,
    model_alerts,
    rule_alerts,
    scoring,
    travel,
    velocity,
)
from txrisk.payments.lookups import DEVICES, PROFILES
from txrisk.payments.rules import ScoreRules
from txrisk.storage.table import Table


@pytest.fixture
def paid(spark):
    return lambda rows: make_dataframe(spark, "transactions_raw", rows)


@pytest.fixture
def lookups(spark):
    def build_lookups(changes=(), fingerprints=()):
        profiles_df = PROFILES.latest(make_dataframe(spark, "profile_changes", changes))
        return profiles_df, DEVICES.latest(
            make_dataframe(spark, "device_fingerprints", fingerprints)
        )

    return build_lookups


def collect_values_by_id(df, column):
    return [
        value
        for _, value in sorted(collect_sorted_rows(df.select("transaction_id", column)))
    ]


def test_amount_tier_thresholds_are_exclusive(paid, lookups):
    values = ["1000", "1000.01", "5000", "5000.01", "10000", "10000.01"]
    scores_df = scoring.score_payments(
        paid([make_payment(n, n * HOUR, value) for n, value in enumerate(values)]),
        *lookups(),
    )
    assert collect_values_by_id(scores_df, "fraud_score") == [0, 10, 10, 20, 20, 30]


def test_velocity_score_uses_running_count_within_window(paid, lookups):
    burst = [make_payment(n, at=200 * n) for n in range(21)] + [
        make_payment(21, at=5 * MINUTE)
    ]
    scores_df = scoring.score_payments(paid(burst), *lookups())
    assert collect_values_by_id(scores_df, "velocity_score") == [0] * 5 + [10] * 5 + [
        15
    ] * 10 + [20, 0]


def test_fraud_score_is_not_capped_at_100(paid, lookups):
    profile = make_profile_change(
        1, kyc_verified=False, account_age_days=0, risk_score=104
    )
    device = {"log_offset": 1, "device_id": "d", "is_tor": True, "is_vpn": True}
    burst_df = paid([make_payment(n, amount=20_000, device_id="d") for n in range(21)])
    last_score_df = scoring.score_payments(
        burst_df, *lookups([profile], [device])
    ).filter("transaction_id = 20")
    assert_same_rows(
        last_score_df.select("fraud_score", "decision"), [(130.0, "BLOCK")]
    )


def test_score_thresholds_are_configurable(paid, lookups):
    rules = ScoreRules(amount_above=((5, 3),), decision_at_least=((3, "BLOCK"),))
    assert collect_values_by_id(
        scoring.score_payments(paid([make_payment(1)]), *lookups(), rules), "decision"
    ) == ["BLOCK"]


def test_weak_risk_factor_is_listed_but_does_not_flag_small_amount(paid, lookups):
    lookup_dfs = lookups(
        [make_profile_change(1, kyc_verified=False)],
        [{"log_offset": 1, "device_id": "d", "is_vpn": True}],
    )
    enriched_df = enrichment.enrich_payments(
        paid([make_payment(1, amount=50, device_id="d"), make_payment(2, amount=50)]),
        *lookup_dfs,
    )
    flagged_df = rule_alerts.high_risk_transactions(enriched_df).select(
        "transaction_id", "severity", "risk_factors"
    )
    assert_same_rows(
        flagged_df,
        [
            (
                1,
                "LOW",
                [None, "UNVERIFIED_USER", None, "SUSPICIOUS_DEVICE", None, None, None],
            )
        ],
    )
    compact_df = rule_alerts.high_risk_transactions(enriched_df, compact=True)
    assert collect_values_by_id(compact_df, "risk_factors") == [
        ("UNVERIFIED_USER", "SUSPICIOUS_DEVICE")
    ]


def test_profile_merge_handles_out_of_order_changes(spark, tmp_path):
    table = Table(spark, tmp_path)
    batches = [
        [
            make_profile_change(5, risk_score=10),
            make_profile_change(1, user_id=2, country="BB"),
        ],
        [
            make_profile_change(2, risk_score=99, country="AA"),
            make_profile_change(6, email=""),
            make_profile_change(7, operation="delete"),
        ],
    ]
    for changes in batches:
        PROFILES.merge(table, make_dataframe(spark, "profile_changes", changes))
    profiles_df = PROFILES.read(table).select(
        "user_id", "email", "risk_score", "country"
    )
    assert_same_rows(profiles_df, [(1, "", 10, "AA"), (2, None, None, "BB")])


def test_trailing_window_bounds_are_inclusive(paid):
    payments_df = paid(
        [
            make_payment(1, 999),
            make_payment(2, 300 * SECOND + 999),
            make_payment(3, 301 * SECOND),
            make_payment(4, 301 * SECOND + 5),
        ]
    )
    assert collect_values_by_id(
        velocity.velocity_analysis(payments_df), "txn_count_5m"
    ) == [1, 2, 3, 3]


def test_travel_detectors_differ_on_subsecond_intervals(paid):
    def make_trip(user_id, first_id, duration, longitude):
        endpoints = [(0, 0.0), (duration, longitude)]
        return [
            make_payment(
                first_id + n, offset_ms, user_id=user_id, latitude=0.0, longitude=lon
            )
            for n, (offset_ms, lon) in enumerate(endpoints)
        ]

    payments_df = paid(
        make_trip(1, 10, HOUR, 90.0)
        + make_trip(2, 20, 400, 90.0)
        + make_trip(3, 30, 1, 0.0)
    )
    quarter_equator_km = math.pi * 6371 / 2
    assert_same_rows(
        travel.travel_alerts(payments_df).select("transaction_id", "distance_km"),
        [(11, quarter_equator_km), (21, quarter_equator_km)],
    )
    assert_same_rows(
        travel.impossible_travel(payments_df).select(
            "transaction_id", "velocity_kmh", "severity"
        ),
        [(11, quarter_equator_km, "CRITICAL")],
    )


def test_escalation_requires_strictly_increasing_amounts(paid):
    payments_df = paid(
        [make_payment(n, amount=value) for n, value in enumerate([1, 2, 3, 4, 4])]
    )
    assert collect_values_by_id(
        amounts.amount_escalation(payments_df), "is_escalating"
    ) == [False, False, False, True, False]


def test_account_takeover_lookback_covers_1_to_30_days(paid):
    history_by_user = {
        1: [],
        2: [(2 * DAY, None)],
        3: [(30 * DAY, "new")],
        4: [(DAY, "new"), (2 * DAY, "old")],
        5: [(30 * DAY + SECOND, "new")],
    }
    rows = [
        make_payment(user_id, amount=101, user_id=user_id, device_id="new")
        for user_id in history_by_user
    ]
    rows += [
        make_payment(10 * user_id + n, -age, user_id=user_id, device_id=device_id)
        for user_id, history in history_by_user.items()
        for n, (age, device_id) in enumerate(history)
    ]
    assert_same_rows(
        behavior.account_takeover(paid(rows)).select("user_id"), [(1,), (4,), (5,)]
    )


def test_model_alert_uses_latest_prediction_above_threshold(spark, paid):
    predictions = [
        prediction(7, 0.95, at=1),
        prediction(7, 0.7, at=2),
        prediction(7, 0.75, at=2),
        prediction(7, 0.1, at=3),
    ]
    alerts_df = model_alerts.comprehensive_alerts(
        paid([make_payment(7, at=999)]),
        make_dataframe(spark, "ml_predictions", predictions),
    )
    actual_df = alerts_df.select(
        "alert_id", "severity", "fraud_score", "ml_probability"
    )
    assert_same_rows(actual_df, [(f"ML-7-{T0 // SECOND}", "HIGH", 70.0, 0.75)])
