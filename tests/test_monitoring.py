"""Tests for alerting and notification routing, using time series with hand-computed expected results."""

import pytest
from pyspark.sql.functions import unix_seconds

from tests.builders import T0, make_dataframe, sample
from tests.comparison import assert_same_rows
from txrisk.functions.clock import SECOND
from txrisk.monitoring import routing
from txrisk.monitoring.alerting import AlertRule, compute_alert_episodes
from txrisk.monitoring.signals import Signal

START_SECONDS = T0 // SECOND


@pytest.fixture
def sampled(spark):
    return lambda rows: make_dataframe(spark, "metric_samples", rows)


def seconds_since_start(*columns):
    return [unix_seconds(column) - START_SECONDS for column in columns]


def test_alert_fires_only_after_hold_duration(sampled):
    values = [9, 9, 0, 9, 9, 9, 0]
    rule = AlertRule("Hot", "critical", Signal("heat"), ">=", 9, hold_minutes=1)
    episodes_df = compute_alert_episodes(
        sampled([sample("heat", 30 * i, value) for i, value in enumerate(values)]),
        [rule],
    )
    assert_same_rows(
        episodes_df.select(
            *seconds_since_start("pending_at", "firing_at", "resolved_at")
        ),
        [(90, 150, 180)],
    )


def test_critical_alert_inhibits_medium_and_notifications_repeat(sampled):
    values = [5] * 4 + [9] * 10 + [5] * 2 + [0]
    rules = [
        AlertRule("Hot", severity, Signal("heat"), ">", threshold, 0)
        for severity, threshold in (("critical", 8), ("medium", 4))
    ]
    episodes_df = compute_alert_episodes(
        sampled([sample("heat", 60 * i, value) for i, value in enumerate(values)]),
        rules,
    )
    notifications_df = routing.build_notifications(
        episodes_df, routing.RoutingPolicy(repeat_seconds=295)
    )
    assert_same_rows(
        notifications_df.select(
            "receiver",
            *seconds_since_start("notified_at", "incident_end"),
            "repeat_number"
        ),
        [
            ("medium-alerts", 10, 240, 0),
            ("critical-alerts", 250, 840, 0),
            ("critical-alerts", 545, 840, 1),
            ("medium-alerts", 850, 960, 0),
        ],
    )


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="median"):
        Signal("heat", "median")
