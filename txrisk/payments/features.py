"""Feature engineering for fraud model training."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from txrisk.functions.clock import day_of_week, hour_of_day
from txrisk.operators.timeline import with_measures
from txrisk.payments import travel
from txrisk.payments.behavior import (
    previous_totals_measure,
    with_baseline,
    with_stored_totals,
)
from txrisk.payments.columns import (
    PAYMENT_ID,
    PAYMENT_ORDER,
    event_time,
    profile_payment_keys,
    with_epoch_second,
)
from txrisk.payments.lookups import user_profile_measure
from txrisk.payments.velocity import trailing_columns, trailing_velocity_measure

# Friday and Saturday, counting Sunday as 1.
WEEKEND_DAYS = (6, 7)

_VELOCITY_COLUMNS = (
    "txn_count_1m txn_count_5m txn_count_1h total_amount_1m total_amount_5m total_amount_1h "
    "unique_merchants_5m unique_ips_1h"
).split()


def ml_features(
    payments: DataFrame,
    profiles: DataFrame,
    weekend_days: Collection[int] = WEEKEND_DAYS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate payments and build their calendar, profile, velocity, travel and baseline features.

    If precomputed ``totals`` per user and 30-day window are provided, baselines are derived from them, and
    ``payments`` only needs to include one hour of history plus the previous payment.
    """
    df = with_epoch_second(
        payments.select(
            *travel.TRAVEL_INPUT_COLUMNS, "amount", "merchant_id", "ip_address"
        )
    )
    [user_keys] = profile_payment_keys(df, ["user_id"])
    measures = [
        trailing_velocity_measure(_VELOCITY_COLUMNS),
        travel.previous_position_measure(),
    ]
    profile_measure = user_profile_measure(profiles, user_keys)
    if totals is None:
        df = with_measures(
            df,
            user_keys,
            PAYMENT_ORDER,
            *measures,
            previous_totals_measure(),
            profile_measure,
            drop_copies=True,
        )
    else:
        df = with_measures(
            df, user_keys, PAYMENT_ORDER, *measures, profile_measure, drop_copies=True
        )
        df = with_stored_totals(df, totals, user_keys)
    df = with_baseline(travel.with_movement(df))

    weekday = day_of_week("created_at")
    lifetime_txn_count = col("user_total_txns")
    lifetime_mean = col("user_lifetime_amount").cast("double") / lifetime_txn_count
    amount_ratio = when(
        lifetime_txn_count > 0, try_divide("amount", lifetime_mean)
    ).otherwise(0.0)
    return df.select(
        PAYMENT_ID,
        "user_id",
        "amount",
        event_time(),
        hour_of_day("created_at").alias("hour_of_day"),
        weekday.alias("day_of_week"),
        weekday.isin(*weekend_days).cast("int").alias("is_weekend"),
        "account_age_days",
        "kyc_verified",
        "user_risk_score",
        lifetime_txn_count.alias("user_lifetime_txns"),
        *trailing_columns(_VELOCITY_COLUMNS),
        "distance_km",
        "velocity_kmh",
        col("baseline_mean").alias("user_avg_amount"),
        col("baseline_deviation").alias("user_stddev_amount"),
        "amount_z_score",
        amount_ratio.alias("amount_vs_avg_ratio"),
        (col("total_amount_1h").cast("double") / col("txn_count_1h")).alias(
            "avg_amount_1h"
        ),
    )
