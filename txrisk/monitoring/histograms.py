"""Build latency histograms from records and estimate quantiles from histogram buckets."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
    unix_millis,
    when,
)

from txrisk.functions.clock import HOUR, SECOND, period_start
from txrisk.functions.numbers import finite_or_null
from txrisk.models.evaluation import latency_observations
from txrisk.monitoring.grid import SERIES
from txrisk.monitoring.series import label, without_label

# Upper bucket bounds in seconds. Every histogram ends with an INF_BOUND bucket.
PROCESSING_BOUNDS = ("0.01", "0.05", "0.1", "0.5", "1.0", "5.0")
INFERENCE_BOUNDS = ("0.001", "0.01", "0.05", "0.1", "0.5")
INF_BOUND = "+Inf"

_NUMBER_PATTERN = r"\A\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def build_latency_histograms(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build hourly cumulative histograms of payment ingestion latency and model inference latency."""
    received_at = col("received_at")
    processing = build_hourly_histogram(
        payments,
        "processing",
        received_at,
        received_at - col("created_at"),
        PROCESSING_BOUNDS,
    )
    inference = build_hourly_histogram(
        latency_observations(predictions),
        "inference",
        unix_millis("prediction_timestamp"),
        col("inference_latency_ms"),
        INFERENCE_BOUNDS,
    )
    return processing.unionByName(inference)


def build_hourly_histogram(
    df: DataFrame,
    metric: str,
    timestamp_ms: Column,
    latency_ms: Column,
    bounds: Sequence[str],
) -> DataFrame:
    """Count the rows per hour with a latency at or below each bound. ``bounds`` are in seconds."""
    counts = {
        bound: count_if(latency_ms <= int(Decimal(bound) * SECOND)) for bound in bounds
    }
    counts[INF_BOUND] = F.count("*")
    buckets = create_map(
        *(expr for bound, count in counts.items() for expr in (lit(bound), count))
    )
    hourly_buckets = df.groupBy(
        period_start(timestamp_ms, HOUR).alias("window_start")
    ).agg(buckets.alias("buckets"))
    return hourly_buckets.select(
        lit(metric).alias("metric"),
        "window_start",
        explode("buckets").alias("le", "bucket_count"),
    )


def compute_histogram_quantiles(
    rates: DataFrame, percentiles: Sequence[int] = (95, 99)
) -> DataFrame:
    """Estimate ``percentiles`` over the last five minutes by linear interpolation within the containing bucket.

    Buckets scraped at different times can be inconsistent, so a running maximum keeps the counts monotonic.
    """
    le = label("le")
    bound = col("bound")
    count = col("count")
    parsed_bound = when(le == INF_BOUND, float("inf")).when(
        le.rlike(_NUMBER_PATTERN), finite_or_null(le.cast("double"))
    )
    buckets = rates.filter(col("name").endswith("_bucket")).select(
        "name", without_label("le"), "tick", parsed_bound.alias("bound"), "increase_5m"
    )
    cumulative_window = Window.partitionBy(*SERIES, "tick").orderBy("bound")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monotonic_buckets = buckets.filter(bound > 0).withColumns(
        {
            "count": F.max("increase_5m").over(cumulative_window),
            "observations": F.max("increase_5m").over(full_window),
        }
    )
    max_finite_bound = F.max(finite_or_null(bound))

    def interpolate_quantile(percentile: int) -> Column:
        # Compare in percent because 0.95 is not exactly representable as a double.
        reaches_rank = count * 100 >= col("observations") * percentile
        upper_bound, upper_count = (
            F.min(when(reaches_rank, value)) for value in (bound, count)
        )
        lower_bound, lower_count = (
            coalesce(F.max(when(~reaches_rank, value)), lit(0.0))
            for value in (bound, count)
        )
        fraction = try_divide(
            col("observations") * percentile / 100 - lower_count,
            upper_count - lower_count,
        )
        return when(upper_bound > max_finite_bound, max_finite_bound).otherwise(
            lower_bound + (upper_bound - lower_bound) * fraction
        )

    return (
        monotonic_buckets.filter(col("observations") > 0)
        .groupBy(*SERIES, "tick", "observations")
        .agg(
            (F.max(bound) > max_finite_bound).alias("complete"),
            *(interpolate_quantile(p).alias(f"p{p}") for p in percentiles),
        )
        .filter("complete")
        .drop("complete")
    )
