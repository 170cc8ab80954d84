"""User behaviour baselines, anomaly detection and account takeover detection."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from txrisk.functions.clock import (
    DAY,
    SECOND,
    day_of_week,
    hour_of_day,
    period_index,
    tumbling_window,
)
from txrisk.functions.numbers import Moments, finite_or_null
from txrisk.operators.measures import PreviousWindowAggregate, ExistsInRange
from txrisk.operators.skew import KeyProfile, salted_join
from txrisk.operators.timeline import with_measures
from txrisk.payments.amounts import (
    BASELINE_WINDOW,
    WINDOW_NUMBER,
    amount_aggregates,
    baseline_window_number,
    abs_z_score,
)
from txrisk.payments.columns import (
    PAYMENT_ID,
    PAYMENT_ORDER,
    deduplicate_and_split_by_skew,
    event_time,
    with_epoch_second,
)
from txrisk.payments.rules import BehaviorRules

# The lookback for known merchants, devices and IP addresses, and the minimum age before a device or IP counts as known.
_DEVICE_LOOKBACK_SECONDS = 30 * DAY // SECOND
_DEVICE_MIN_AGE_SECONDS = DAY // SECOND


def behavior_baseline(payments: DataFrame) -> DataFrame:
    """Aggregate amounts, active hours and weekdays, merchants, methods and locations per user and 30-day window.

    Payments are deduplicated first, and the aggregation for non-skewed users reuses that shuffle. A hot key's distinct
    values might not fit in a single in-memory set, so skewed users get a distributed distinct count.
    """
    non_skewed, skewed = deduplicate_and_split_by_skew(payments)
    non_skewed_baselines = _aggregate_behavior(
        non_skewed, lambda column: size(collect_set(column)).cast("bigint")
    )
    return non_skewed_baselines.unionByName(
        _aggregate_behavior(skewed, F.count_distinct)
    )


def _aggregate_behavior(
    payments: DataFrame, count_distinct: Callable[[Column | str], Column]
) -> DataFrame:
    latitude, longitude = (
        F.round(finite_or_null(name), 1) for name in ("latitude", "longitude")
    )
    binned_payments = payments.withColumns(
        {"_latitude": latitude, "_longitude": longitude}
    )
    has_location = col("_latitude").isNotNull() & col("_longitude").isNotNull()
    location = when(has_location, struct("_latitude", "_longitude"))
    distinct_counts = {
        "active_hours": _count_distinct_bitset(hour_of_day("created_at")),
        "active_days_of_week": _count_distinct_bitset(day_of_week("created_at")),
        "unique_merchants": count_distinct("merchant_id"),
        "unique_payment_methods": count_distinct("payment_method"),
        "unique_locations": count_distinct(location),
    }
    moments = Moments.named("amount")
    return (
        binned_payments.groupBy(
            "user_id", *tumbling_window("created_at", BASELINE_WINDOW)
        )
        .agg(
            *Moments.aggregates(col("amount"), "amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(count.alias(name) for name, count in distinct_counts.items()),
        )
        .select(
            "user_id",
            "window_start",
            "window_end",
            moments.mean().alias("avg_amount"),
            moments.population_deviation().alias("stddev_amount"),
            "min_amount",
            "max_amount",
            moments.size.alias("total_transactions"),
            *distinct_counts,
        )
    )


def previous_totals_measure() -> PreviousWindowAggregate:
    """Return a measure that adds the user's amount aggregates from the previous 30-day window."""
    return PreviousWindowAggregate(amount_aggregates(), baseline_window_number())


def with_stored_totals(
    payments: DataFrame, totals: DataFrame, user_keys: KeyProfile
) -> DataFrame:
    """Add the :func:`previous_totals_measure` columns by joining precomputed ``totals`` per user and window."""
    keyed_payments = payments.withColumn(WINDOW_NUMBER, baseline_window_number() - 1)
    return salted_join(
        keyed_payments, totals, user_keys, PAYMENT_ID, also_on=[WINDOW_NUMBER]
    ).drop(WINDOW_NUMBER)


def with_baseline(payments: DataFrame) -> DataFrame:
    """Derive baseline statistics and a z-score from the :func:`previous_totals_measure` columns.

    Adds ``baseline_mean``, ``baseline_deviation`` and ``baseline_max``, which are null if the previous window is
    empty, and ``amount_z_score``, which is 0 unless the standard deviation is positive.
    """
    moments = Moments.named("total")
    stats = payments.withColumns(
        {
            "baseline_mean": moments.mean(),
            "baseline_deviation": moments.population_deviation(),
            "baseline_max": col("total_max"),
        }
    )
    z_score = try_divide(col("amount") - col("baseline_mean"), "baseline_deviation")
    return stats.withColumn("amount_z_score", coalesce(z_score, lit(0.0)))


def behavioral_anomalies(
    payments: DataFrame, rules: BehaviorRules = BehaviorRules()
) -> DataFrame:
    """Detect amount outliers against the user's previous baseline, and flag whether the merchant is new to the user."""
    df = with_epoch_second(
        payments.select(*PAYMENT_ORDER, "user_id", "amount", "merchant_id")
    )
    merchant_seen = ExistsInRange(
        {"visited": lit(True)},
        "second",
        _DEVICE_LOOKBACK_SECONDS,
        until=1,
        per=col("merchant_id"),
    )
    is_amount_anomaly = (
        col("amount") > col("baseline_max") * rules.times_previous_maximum
    )
    return (
        with_baseline(
            with_measures(
                df,
                ["user_id"],
                PAYMENT_ORDER,
                merchant_seen,
                previous_totals_measure(),
                drop_copies=True,
            )
        )
        .filter(is_amount_anomaly | (abs_z_score("amount_z_score") > rules.z_score))
        .select(
            PAYMENT_ID,
            "user_id",
            "amount",
            "merchant_id",
            event_time(),
            col("baseline_mean").alias("avg_amount"),
            col("baseline_deviation").alias("stddev_amount"),
            "amount_z_score",
            is_amount_anomaly.alias("is_amount_anomaly"),
            (~col("visited")).alias("is_new_merchant"),
            lit("BEHAVIORAL_ANOMALY").alias("alert_type"),
        )
    )


def account_takeover(
    payments: DataFrame, rules: BehaviorRules = BehaviorRules()
) -> DataFrame:
    """Detect high-value payments from a device that the user did not use between 30 days and one day earlier.

    If the user has no payments in that range, every device counts as new. Otherwise, a null ``device_id`` on the
    payment or in that range suppresses the alert, because it could be the same device.
    """
    exists_in_lookback = partial(
        ExistsInRange,
        tick="second",
        back=_DEVICE_LOOKBACK_SECONDS,
        until=_DEVICE_MIN_AGE_SECONDS + 1,
    )
    any_payment = lit(True)
    has_device_id = col("device_id").isNotNull()
    history = with_measures(
        with_epoch_second(
            payments.select(
                *PAYMENT_ORDER, "user_id", "amount", "device_id", "ip_address"
            )
        ),
        ["user_id"],
        PAYMENT_ORDER,
        exists_in_lookback(
            {"has_history": any_payment, "had_unidentified": ~has_device_id}
        ),
        exists_in_lookback({"known_device": any_payment}, per=col("device_id")),
        exists_in_lookback({"known_address": any_payment}, per=col("ip_address")),
        drop_copies=True,
    )
    is_new_device = ~col("has_history") | (
        has_device_id & ~col("had_unidentified") & ~col("known_device")
    )
    return history.filter(
        is_new_device & (col("amount") > rules.takeover_amount)
    ).select(
        PAYMENT_ID,
        "user_id",
        "device_id",
        "ip_address",
        event_time(),
        lit(True).alias("is_new_device"),
        (~col("known_address")).alias("is_new_ip"),
        lit("ACCOUNT_TAKEOVER").alias("alert_type"),
    )


def _count_distinct_bitset(column: Column) -> Column:
    """Count distinct integers from 0 to 30 with a bitset aggregate, which avoids shuffling an extra copy of each row."""
    return bit_count(bit_or(call_function("shiftleft", lit(1), column))).cast("bigint")
