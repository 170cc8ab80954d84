"""Time series for the overview dashboard panels."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txrisk.functions.tiers import first_match
from txrisk.monitoring.alerting import PROCESSING_LATENCY
from txrisk.monitoring.series import only_labels
from txrisk.monitoring.signals import Signal, evaluate_signals, select_by_signal_index


class PanelQuery(NamedTuple):
    """A panel's query for the series of ``signal``, optionally summed by the ``sum_by`` labels."""

    panel: str
    signal: Signal
    sum_by: Sequence[str] = ()


OVERVIEW_QUERIES = (
    PanelQuery("processing_rate", Signal("transactions_processed_total", "rate_5m")),
    PanelQuery(
        "alert_rate", Signal("fraud_alerts_total", "rate_5m", {"severity": "CRITICAL"})
    ),
    PanelQuery(
        "alert_rate", Signal("fraud_alerts_total", "rate_5m", {"severity": "HIGH"})
    ),
    PanelQuery(
        "alert_rate", Signal("fraud_alerts_total", "rate_5m", {"severity": "MEDIUM"})
    ),
    PanelQuery("latency_p99", Signal(PROCESSING_LATENCY, "p99")),
    PanelQuery("decisions", Signal("fraud_decisions_total"), sum_by=["decision"]),
    PanelQuery("consumer_lag", Signal("kafka_consumer_lag")),
    PanelQuery("model_accuracy", Signal("ml_model_accuracy")),
    PanelQuery("model_precision", Signal("ml_model_precision")),
    PanelQuery("model_recall", Signal("ml_model_recall")),
)


def compute_panel_series(
    samples: DataFrame, queries: Sequence[PanelQuery] = OVERVIEW_QUERIES
) -> DataFrame:
    """Evaluate ``queries`` and return one ``value`` per ``panel``, ``labels`` and ``tick``."""
    group_label_cases = [
        (col("signal") == index, only_labels(query.sum_by))
        for index, query in enumerate(queries)
        if query.sum_by
    ]
    panel = select_by_signal_index([query.panel for query in queries])
    return (
        evaluate_signals(samples, [query.signal for query in queries])
        .groupBy(
            panel.alias("panel"),
            first_match(group_label_cases, col("labels")).alias("labels"),
            "tick",
        )
        .agg(F.sum("value").alias("value"))
    )
