"""Signals: derived time series used by alert rules and dashboard panels."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, struct, try_divide, when

from txrisk.functions.tiers import first_match
from txrisk.monitoring.grid import counter_rates, tick_values
from txrisk.monitoring.histograms import compute_histogram_quantiles
from txrisk.monitoring.series import label, only_labels
from txrisk.operators.records import explode_cases, union_all
from txrisk.storage.parallel import run_concurrently
from txrisk.storage.scratch import materialize

# Source metrics for the health ratios.
_DISK_METRICS = ("node_filesystem_avail_bytes", "node_filesystem_size_bytes")
_MEMORY_METRICS = ("node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes")
_CPU_METRIC = "node_cpu_seconds_total"
_ALERT_OUTCOME_METRICS = ("fraud_false_positives_total", "fraud_alerts_total")
_HEALTH_GAUGES = (*_DISK_METRICS, *_MEMORY_METRICS)
_HEALTH_COUNTERS = (_CPU_METRIC, *_ALERT_OUTCOME_METRICS)

# Maps each supported statistic to the stage that computes it.
_STAGE_BY_STATISTIC = {
    "value": "gauge",
    **dict.fromkeys(["increase_5m", "rate_5m", "increase_1h", "rate_1h"], "counter"),
    **dict.fromkeys(["p95", "p99"], "histogram"),
    "ratio": "health",
}


@dataclass(frozen=True)
class Signal:
    """A ``statistic`` of the ``metric`` series matching ``labels``. For ``ratio``, ``metric`` names a health ratio."""

    metric: str
    statistic: str = "value"
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.statistic not in _STAGE_BY_STATISTIC:
            raise ValueError(
                f"Unknown statistic {self.statistic}; choose from {', '.join(_STAGE_BY_STATISTIC)}."
            )


def evaluate_signals(samples: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Evaluate ``signals``, returning ``labels``, ``tick``, ``value`` and the ``signal`` index.

    Only the required metrics are read, and each is resampled to the time grid once, even if several signals use it.
    """
    signals_by_stage: dict[str, dict[int, Signal]] = defaultdict(dict)
    for index, signal in enumerate(signals):
        signals_by_stage[_STAGE_BY_STATISTIC[signal.statistic]][index] = signal

    def resample_metrics(
        resample: Callable[[DataFrame], DataFrame],
        stages: list[str],
        health_metrics: Collection[str],
    ) -> DataFrame:
        metric_names = {
            signal.metric
            for stage in stages
            for signal in signals_by_stage.get(stage, {}).values()
        }
        resampled = resample(
            _filter_by_metric_names(
                samples,
                sorted(
                    metric_names.union(
                        health_metrics if "health" in signals_by_stage else ()
                    )
                ),
            )
        )
        return (
            materialize(resampled)
            if len(signals_by_stage.keys() & {*stages, "health"}) > 1
            else resampled
        )

    gauges, rates = run_concurrently(
        samples.sparkSession,
        [
            partial(resample_metrics, tick_values, ["gauge"], _HEALTH_GAUGES),
            partial(
                resample_metrics,
                counter_rates,
                ["counter", "histogram"],
                _HEALTH_COUNTERS,
            ),
        ],
    )
    stage_builders = {
        "gauge": lambda: gauges,
        "counter": lambda: rates,
        "histogram": lambda: compute_histogram_quantiles(rates),
        "health": lambda: _compute_ratios(gauges, rates).withColumnRenamed(
            "value", "ratio"
        ),
    }
    return union_all(
        explode_cases(
            stage_builders[stage](),
            ["labels", "tick"],
            *starmap(_build_signal_struct, stage_signals.items()),
        )
        for stage, stage_signals in signals_by_stage.items()
    )


def select_by_signal_index(values: Sequence[object]) -> Column:
    """Return the element of ``values`` at each row's ``signal`` index."""
    return array(*map(lit, values))[col("signal")]


def compute_health_ratios(samples: DataFrame) -> DataFrame:
    """Compute series for free disk, memory usage, CPU usage and false positive share, identified by ``name``."""
    return _compute_ratios(
        tick_values(_filter_by_metric_names(samples, _HEALTH_GAUGES)),
        counter_rates(_filter_by_metric_names(samples, _HEALTH_COUNTERS)),
    )


def _build_signal_struct(index: int, signal: Signal) -> Column:
    matches_signal = col("name") == signal.metric
    for key, value in signal.labels.items():
        matches_signal &= label(key) == value
    return when(
        matches_signal,
        struct(lit(index).alias("signal"), col(signal.statistic).alias("value")),
    )


def _compute_ratios(gauges: DataFrame, rates: DataFrame) -> DataFrame:
    return (
        _compute_capacity_ratios(gauges)
        .unionByName(_compute_rate_ratios(rates))
        .filter(col("value").isNotNull())
    )


def _compute_capacity_ratios(gauges: DataFrame) -> DataFrame:
    is_disk = col("name").isin(*_DISK_METRICS)
    available, capacity = (
        _when_metric_in(metric_names, col("value"))
        for metric_names in zip(_DISK_METRICS, _MEMORY_METRICS, strict=True)
    )
    pivoted = (
        _filter_by_metric_names(gauges, _HEALTH_GAUGES)
        .groupBy(is_disk.alias("is_disk"), "labels", "tick")
        .agg(F.max(available).alias("available"), F.max(capacity).alias("capacity"))
    )
    numerator = first_match(
        [(col("is_disk"), col("available"))], col("capacity") - col("available")
    )
    ratio_name = first_match([(col("is_disk"), "disk_free")], "memory_used")
    return pivoted.select(
        ratio_name.alias("name"),
        "labels",
        "tick",
        try_divide(numerator, "capacity").alias("value"),
    )


def _compute_rate_ratios(rates: DataFrame) -> DataFrame:
    is_cpu = col("name") == _CPU_METRIC
    group_labels = first_match(
        [(is_cpu, only_labels(["cluster", "instance"]))],
        only_labels(["cluster", "service"]),
    )
    false_alert_rate, total_alert_rate = (
        F.sum(_when_metric_in([name], col("rate_1h")))
        for name in _ALERT_OUTCOME_METRICS
    )
    grouped = (
        _filter_by_metric_names(rates, _HEALTH_COUNTERS)
        .filter(~is_cpu | (label("mode") == "idle"))
        .groupBy(is_cpu.alias("is_cpu"), group_labels.alias("labels"), "tick")
        .agg(
            (100 - 100 * avg("rate_5m")).alias("cpu_used"),
            try_divide(false_alert_rate, total_alert_rate).alias("share"),
        )
    )
    ratio_name = first_match([(col("is_cpu"), "cpu_used")], "false_positive_share")
    value = first_match([(col("is_cpu"), col("cpu_used"))], col("share"))
    return grouped.select(
        ratio_name.alias("name"), "labels", "tick", value.alias("value")
    )


def _filter_by_metric_names(
    series: DataFrame, metric_names: Collection[str]
) -> DataFrame:
    return series.filter(col("name").isin(list(metric_names)))


def _when_metric_in(metric_names: Collection[str], value: Column) -> Column:
    return when(col("name").isin(*metric_names), value)
