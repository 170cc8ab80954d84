"""Per-user payment amount statistics, outlier detection and escalation detection."""

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from txrisk.functions.clock import DAY, period_index, tumbling_window
from txrisk.functions.numbers import Moments
from txrisk.functions.tiers import tier_above
from txrisk.operators.measures import SUM, Lag, RunningAggregate
from txrisk.operators.skew import KeyProfile, salted_join
from txrisk.operators.timeline import with_measures
from txrisk.payments.columns import PAYMENT_ID, PAYMENT_ORDER, event_time
from txrisk.payments.rules import RuleAlertRules

AMOUNT_ANOMALY = "AMOUNT_ANOMALY"
BASELINE_WINDOW = 30 * DAY
ESCALATION_MIN_INCREASES = 3

WINDOW_NUMBER = "window_number"
TOTALS_KEY = ["user_id", WINDOW_NUMBER]

_INPUT_COLUMNS = [*PAYMENT_ORDER, "user_id", "amount"]


def abs_z_score(z_score: Column | str) -> Column:
    """Return the absolute z-score, rounded to six decimals so floating-point error cannot push it over a threshold."""
    return F.abs(F.round(z_score, 6))


def user_amount_stats(
    payments: DataFrame, rules: RuleAlertRules = RuleAlertRules()
) -> DataFrame:
    """Compute the mean and sample standard deviation per user and 30-day window that meets the minimum sample size."""
    moments = Moments.named("sample")
    return (
        payments.groupBy("user_id", *tumbling_window("created_at", BASELINE_WINDOW))
        .agg(*Moments.aggregates(col("amount"), "sample"))
        .filter(moments.size >= rules.anomaly_min_sample)
        .select(
            "user_id",
            "window_start",
            "window_end",
            moments.mean().alias("avg_amount"),
            moments.sample_deviation().alias("stddev_amount"),
            "sample_size",
        )
    )


def baseline_window_number() -> Column:
    """Return the index of a payment's 30-day window."""
    return period_index("created_at", BASELINE_WINDOW)


def amount_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for a window's amounts: the moments prefixed with ``total``, and ``total_max``."""
    sums = {
        name: F.sum(term)
        for name, term in Moments.terms(col("amount"), "total").items()
    }
    return {**sums, "total_max": F.max("amount")}


def running_moments_measure() -> RunningAggregate:
    """Return a measure that adds the running moments of the user's amounts within each 30-day window."""
    return RunningAggregate(
        SUM, Moments.terms(col("amount"), "sample"), within=baseline_window_number()
    )


def merge_prior_moments(
    running_moments: DataFrame, prior_moments: DataFrame, user_keys: KeyProfile
) -> DataFrame:
    """Add the moments of earlier payments missing from the input to the :func:`running_moments_measure` columns.

    ``prior_moments`` is keyed by ``TOTALS_KEY`` and its moment columns are prefixed with ``carried``. They apply only
    to payments created at or after ``carried_from``.
    """
    joined = salted_join(
        running_moments.withColumn(WINDOW_NUMBER, baseline_window_number()),
        prior_moments,
        user_keys,
        PAYMENT_ID,
        [WINDOW_NUMBER],
    )
    include_prior = col("created_at") >= col("carried_from")
    merged_moments = {
        f"sample_{name}": col(f"sample_{name}")
        + when(include_prior, col(f"carried_{name}")).otherwise(0)
        for name in Moments._fields
    }
    return joined.withColumns(merged_moments).select(*running_moments.columns)


def with_z_score(running_moments: DataFrame, rules: RuleAlertRules) -> DataFrame:
    """Add ``avg_amount``, ``stddev_amount`` and ``z_score`` (null if the sample is too small or has zero variance)."""
    moments = Moments.named("sample")
    stddev = when(moments.size >= rules.anomaly_min_sample, moments.sample_deviation())
    stats = running_moments.withColumns(
        {"avg_amount": moments.mean(), "stddev_amount": stddev}
    )
    return stats.withColumn(
        "z_score", try_divide(col("amount") - col("avg_amount"), "stddev_amount")
    )


def anomaly_severity(rules: RuleAlertRules) -> Column:
    """Map ``z_score`` to a severity, or null if it exceeds no threshold."""
    return tier_above(abs_z_score("z_score"), rules.anomaly_severity_above)


def amount_anomalies(
    payments: DataFrame, rules: RuleAlertRules = RuleAlertRules()
) -> DataFrame:
    """Detect amount outliers relative to each user's running mean. Later payments never change an earlier result."""
    running_moments = with_measures(
        payments.select(*_INPUT_COLUMNS),
        ["user_id"],
        PAYMENT_ORDER,
        running_moments_measure(),
        drop_copies=True,
    )
    return (
        with_z_score(running_moments, rules)
        .select(
            PAYMENT_ID,
            "user_id",
            "amount",
            "avg_amount",
            "stddev_amount",
            "z_score",
            lit(AMOUNT_ANOMALY).alias("alert_type"),
            anomaly_severity(rules).alias("severity"),
            "created_at",
        )
        .filter(col("severity").isNotNull())
    )


def amount_escalation(
    payments: DataFrame, min_increases: int = ESCALATION_MIN_INCREASES
) -> DataFrame:
    """Return payments with lagged amounts, flagging those that end ``min_increases`` consecutive strict increases."""
    lag_columns = [f"prev_amount_{offset}" for offset in range(1, min_increases + 1)]
    is_escalating = reduce(
        and_,
        (
            col(later) > col(earlier)
            for later, earlier in pairwise(["amount", *lag_columns])
        ),
    )
    lag_measure = Lag(col("amount"), lag_columns)
    return with_measures(
        payments.select(*_INPUT_COLUMNS),
        ["user_id"],
        PAYMENT_ORDER,
        lag_measure,
        drop_copies=True,
    ).select(
        PAYMENT_ID,
        "user_id",
        "amount",
        *lag_columns,
        event_time(),
        is_escalating.eqNullSafe(True).alias("is_escalating"),
    )
