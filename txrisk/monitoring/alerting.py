"""Define operational alert rules and compute their firing episodes."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lead, lit, timestamp_seconds

from txrisk.monitoring.grid import TICK_SECONDS
from txrisk.monitoring.signals import Signal, evaluate_signals, select_by_signal_index

PROCESSING_LATENCY = "transaction_processing_duration_seconds_bucket"
INFERENCE_LATENCY = "ml_inference_duration_seconds_bucket"

# Rule evaluation interval in seconds, by severity.
EVALUATION_SECONDS = {"critical": 30, "high": 60, "medium": 120}

_COMPARISON_OPERATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
}


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires for a series when its signal meets the threshold condition continuously for ``hold_minutes``."""

    name: str
    severity: str
    signal: Signal
    comparison: str
    threshold: float
    hold_minutes: int


# The platform's operational alerts.
DEFAULT_RULES = (
    AlertRule(
        "KafkaBrokerDown",
        "critical",
        Signal("up", labels={"job": "kafka-brokers"}),
        "=",
        0,
        1,
    ),
    AlertRule(
        "HighFraudAlertRate",
        "critical",
        Signal("fraud_alerts_total", "rate_5m"),
        ">",
        100,
        5,
    ),
    AlertRule(
        "CriticalFraudAlertsSpike",
        "critical",
        Signal("fraud_alerts_total", "increase_5m", {"severity": "CRITICAL"}),
        ">",
        50,
        2,
    ),
    AlertRule(
        "HighStreamProcessingLag",
        "critical",
        Signal("kafka_consumer_lag"),
        ">",
        10_000,
        5,
    ),
    AlertRule(
        "KafkaConnectorFailed",
        "critical",
        Signal("kafka_connect_connector_status", labels={"state": "FAILED"}),
        ">",
        0,
        1,
    ),
    AlertRule(
        "HighTransactionLatency", "high", Signal(PROCESSING_LATENCY, "p99"), ">", 0.5, 5
    ),
    AlertRule(
        "HighMLInferenceLatency", "high", Signal(INFERENCE_LATENCY, "p95"), ">", 0.2, 5
    ),
    AlertRule(
        "SchemaRegistryDown",
        "high",
        Signal("up", labels={"job": "schema-registry"}),
        "=",
        0,
        2,
    ),
    AlertRule(
        "HighErrorRate", "high", Signal("scoring_errors_total", "rate_5m"), ">", 10, 5
    ),
    AlertRule("DiskSpaceLow", "high", Signal("disk_free", "ratio"), "<", 0.1, 5),
    AlertRule(
        "ElevatedFalsePositiveRate",
        "medium",
        Signal("false_positive_share", "ratio"),
        ">",
        0.3,
        10,
    ),
    AlertRule(
        "HighMemoryUsage", "medium", Signal("memory_used", "ratio"), ">", 0.85, 10
    ),
    AlertRule("HighCPUUsage", "medium", Signal("cpu_used", "ratio"), ">", 80, 10),
)


def compute_alert_episodes(
    samples: DataFrame,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
    evaluation_seconds: Mapping[str, int] = EVALUATION_SECONDS,
) -> DataFrame:
    """Return one row per rule, series (``labels``) and run of consecutive breaches long enough to fire.

    Each breach emits +1 at its evaluation time and -1 at the next. These deltas sum to zero within a run,
    so only the start and end of each run reach the window function that pairs them.
    """
    intervals = [evaluation_seconds.get(rule.severity, TICK_SECONDS) for rule in rules]
    if any(seconds % TICK_SECONDS for seconds in intervals):
        raise ValueError(
            f"Rules can only be evaluated at multiples of {TICK_SECONDS} seconds."
        )
    interval = select_by_signal_index(intervals)
    epoch_seconds = col("tick") * TICK_SECONDS
    is_breached = select_by_signal_index(
        [
            _COMPARISON_OPERATORS[rule.comparison](col("value"), rule.threshold)
            for rule in rules
        ]
    )
    deltas = create_map(epoch_seconds, lit(1), epoch_seconds + interval, lit(-1))
    boundaries = (
        evaluate_signals(samples, [rule.signal for rule in rules])
        .filter(epoch_seconds % interval == 0)
        # Round to nine decimals so floating-point summation order cannot change the comparison result.
        .withColumn("value", F.round("value", 9))
        .filter(is_breached)
        .select("signal", "labels", explode(deltas).alias("at", "step"))
        .groupBy("signal", "labels", "at")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    runs = boundaries.withColumn(
        "until", lead("at").over(Window.partitionBy("signal", "labels").orderBy("at"))
    )
    firing_at = col("at") + select_by_signal_index(
        [rule.hold_minutes * 60 for rule in rules]
    )
    return runs.filter(
        (col("step") > 0) & (firing_at <= col("until") - interval)
    ).select(
        select_by_signal_index([rule.name for rule in rules]).alias("alert_name"),
        "labels",
        select_by_signal_index([rule.severity for rule in rules]).alias("severity"),
        timestamp_seconds("at").alias("pending_at"),
        timestamp_seconds(firing_at).alias("firing_at"),
        timestamp_seconds("until").alias("resolved_at"),
    )
