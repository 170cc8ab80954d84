"""Tests for physical plan properties that affect performance at scale but are not visible in small results."""

import re

import pytest

from txrisk.payments.feeds import Feeds
from txrisk.plans.catalog import JOBS

ONE_SHUFFLE_JOBS = [
    "velocity_analysis",
    "amount_anomalies",
    "amount_escalation",
    "account_takeover",
    "behavioral_anomalies",
    "rapid_fire",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ONE_SHUFFLE_JOBS)
def test_deduplication_and_measures_share_one_shuffle(
    spark, sample_source, plan_of, name
):
    assert (
        parse_plan_operators(plan_of(JOBS[name](spark, sample_source))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("feed", "shuffles"),
    [("scores", 3), ("enriched", 4), ("rule_alerts", 4), ("features", 1)],
)
def test_payments_are_shuffled_once_per_key(
    spark, sample_source, plan_of, configure, feed, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(getattr(Feeds(spark, sample_source), feed))
    assert len(re.findall(r"\) Exchange\nInput .*transaction_id", plan)) == shuffles


def test_rule_alerts_scan_payments_once_with_column_pruning(
    spark, sample_source, plan_of
):
    [scan] = re.findall(
        r"ReadSchema: struct<transaction_id.*",
        plan_of(Feeds(spark, sample_source).rule_alerts),
    )
    assert "user_agent" not in scan and "merchant_id" not in scan


def test_lookup_joins_respect_broadcast_threshold(
    spark, sample_source, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "BroadcastExchange" not in parse_plan_operators(
        plan_of(Feeds(spark, sample_source).enriched)
    )


def test_threshold_predicates_are_pushed_down(spark, sample_source, plan_of):
    assert "GreaterThan(orderunits,200.0)" in plan_of(
        JOBS["order_alert_stats"](spark, sample_source)
    )
