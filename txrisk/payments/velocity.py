"""User and card payment velocity over tumbling, sliding and per-payment trailing windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    sequence,
    sort_array,
    timestamp_millis,
    when,
)

from txrisk.functions.clock import (
    HOUR,
    SECOND,
    floor_to_period,
    period_index,
    tumbling_window,
    truncate_to_second,
)
from txrisk.functions.numbers import sum_amounts
from txrisk.operators.measures import RangeFrame, TrailingAggregate
from txrisk.operators.timeline import with_measures
from txrisk.payments.columns import (
    PAYMENT_ID,
    PAYMENT_ORDER,
    event_time,
    with_epoch_second,
)
from txrisk.payments.enrichment import CARD_WINDOW, USER_WINDOW
from txrisk.schemas import MONEY_TOTAL_TYPE

RAPID_FIRE_WINDOW = 30 * SECOND
RAPID_FIRE_SLIDE = 10 * SECOND

# Maps a trailing measure's name suffix to its window length in seconds.
TRAILING_WINDOW_SECONDS = {"1m": 60, "5m": 300, "1h": 3_600, "24h": 86_400}
_DISTINCT_COUNT_COLUMNS = {
    "unique_merchants": "merchant_id",
    "unique_ips": "ip_address",
}
_ALL_TRAILING_COLUMNS = (
    "txn_count_1m total_amount_1m txn_count_5m total_amount_5m unique_merchants_5m "
    "txn_count_1h total_amount_1h unique_merchants_1h unique_ips_1h txn_count_24h total_amount_24h"
).split()


def trailing_velocity_measure(names: Sequence[str]) -> TrailingAggregate:
    """Return a measure that adds the columns in ``names``, such as ``txn_count_5m``. Requires a ``second`` column.

    Window bounds are inclusive, so payments in the same second are included in each other's windows.
    """
    sum_inputs = {"txn_count": lit(1), "total_amount": col("amount")}
    sums, distinct_counts = {}, {}
    for name in names:
        metric, suffix = name.rsplit("_", 1)
        if metric in sum_inputs:
            sums[name] = RangeFrame(sum_inputs[metric], TRAILING_WINDOW_SECONDS[suffix])
        else:
            distinct_counts[name] = (
                _DISTINCT_COUNT_COLUMNS[metric],
                TRAILING_WINDOW_SECONDS[suffix],
            )
    return TrailingAggregate("second", sums, distinct_counts)


def trailing_columns(names: Sequence[str]) -> list[Column]:
    """Return the columns added by :func:`trailing_velocity_measure`, cast to their output types."""
    return [
        (
            col(name).cast(MONEY_TOTAL_TYPE)
            if name.startswith("total_amount")
            else col(name)
        )
        for name in names
    ]


def velocity_analysis(payments: DataFrame) -> DataFrame:
    """Return every payment with the user's trailing payment counts, totals and distinct merchant and IP counts."""
    df = with_epoch_second(
        payments.select(
            *PAYMENT_ORDER, "user_id", "amount", "merchant_id", "ip_address"
        )
    )
    features = with_measures(
        df,
        ["user_id"],
        PAYMENT_ORDER,
        trailing_velocity_measure(_ALL_TRAILING_COLUMNS),
        drop_copies=True,
    )
    return features.select(
        PAYMENT_ID,
        "user_id",
        "amount",
        event_time(),
        *trailing_columns(_ALL_TRAILING_COLUMNS),
    )


def user_velocity_5m(payments: DataFrame) -> DataFrame:
    """Aggregate the payment count, total amount and merchant list per user and five-minute tumbling window."""
    return payments.groupBy("user_id", *tumbling_window("created_at", USER_WINDOW)).agg(
        count("*").alias("txn_count_5m"),
        sum_amounts().alias("total_amount_5m"),
        sort_array(collect_list("merchant_id")).alias("merchants_5m"),
    )


def rapid_fire(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Find 30-second sliding windows in which a user made at least ``min_payments`` payments, after deduplication.

    A single shuffle partitions by user and five-minute bucket of the window start, spreading hot users across tasks.
    Only payments in a burst of at least ``min_payments`` within 30 seconds are exploded into windows.
    """
    created_at = col("created_at")
    start = col("_start")
    latest_start = floor_to_period(created_at, RAPID_FIRE_SLIDE)
    earliest_start = latest_start - (RAPID_FIRE_WINDOW - RAPID_FIRE_SLIDE)
    buckets = sequence(
        period_index(earliest_start, USER_WINDOW),
        period_index(latest_start, USER_WINDOW),
    )
    bucketed = (
        payments.select(
            *PAYMENT_ORDER, "user_id", "amount", explode(buckets).alias("_stretch")
        )
        .repartition("user_id", "_stretch")
        .dropDuplicates(["user_id", "_stretch", *PAYMENT_ORDER])
    )
    window_spec = Window.partitionBy("user_id", "_stretch").orderBy(*PAYMENT_ORDER)
    burst_end = when(col("_ahead") - created_at < RAPID_FIRE_WINDOW, col("_ahead"))
    burst_payments = (
        bucketed.withColumn(
            "_ahead", lead(created_at, min_payments - 1).over(window_spec)
        )
        .withColumn(
            "_run_end",
            F.max(burst_end).over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(created_at <= col("_run_end"))
    )
    bounds = {
        "window_start": timestamp_millis(start),
        "window_end": timestamp_millis(start + RAPID_FIRE_WINDOW),
    }
    return (
        burst_payments.withColumn(
            "_start",
            explode(sequence(earliest_start, latest_start, lit(RAPID_FIRE_SLIDE))),
        )
        .filter(period_index(start, USER_WINDOW) == col("_stretch"))
        .withColumns(bounds)
        .groupBy("user_id", "_stretch", *bounds)
        .agg(
            count("*").alias("txn_count"),
            sum_amounts().alias("total_amount"),
            sort_array(collect_list(PAYMENT_ID)).alias("transaction_ids"),
            truncate_to_second(F.min(created_at)).alias("pattern_start"),
            truncate_to_second(F.max(created_at)).alias("pattern_end"),
            lit("RAPID_FIRE").alias("pattern_type"),
        )
        .filter(col("txn_count") >= min_payments)
        .drop("_stretch")
    )


def user_velocity_1h(payments: DataFrame) -> DataFrame:
    """Aggregate the payment count, total amount and exact distinct merchant and IP counts per user and hour."""
    return payments.groupBy("user_id", *tumbling_window("created_at", HOUR)).agg(
        count("*").alias("txn_count_1h"),
        sum_amounts().alias("total_amount_1h"),
        count_distinct("merchant_id").alias("unique_merchants_1h"),
        count_distinct("ip_address").alias("unique_ips_1h"),
    )


def card_velocity(payments: DataFrame) -> DataFrame:
    """Aggregate distinct users, payment count and total amount per card suffix and ten-minute tumbling window."""
    return (
        payments.filter(col("card_last_four").isNotNull())
        .groupBy("card_last_four", *tumbling_window("created_at", CARD_WINDOW))
        .agg(
            count_distinct("user_id").alias("unique_users"),
            count("*").alias("txn_count"),
            sum_amounts().alias("total_amount"),
        )
    )


def merchant_hopping(payments: DataFrame, min_merchants: int = 5) -> DataFrame:
    """Find five-minute tumbling windows in which a user paid at least ``min_merchants`` distinct merchants."""
    per_merchant = payments.groupBy(
        "user_id", *tumbling_window("created_at", USER_WINDOW), "merchant_id"
    ).agg(
        count("*").alias("payments"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    return (
        per_merchant.groupBy("user_id", "window_start", "window_end")
        .agg(
            count("*").alias("unique_merchants"),
            F.sum("payments").alias("txn_count"),
            sort_array(collect_list("merchant_id")).alias("merchant_list"),
            truncate_to_second(F.min("first")).alias("first_seen"),
            truncate_to_second(F.max("last")).alias("last_seen"),
        )
        .filter(col("unique_merchants") >= min_merchants)
    )
