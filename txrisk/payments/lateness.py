"""Analysis of late-arriving payments for tuning streaming watermark delays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from txrisk.functions.clock import floor_to_period
from txrisk.operators.measures import MAX, RunningAggregate
from txrisk.operators.timeline import with_global_measures
from txrisk.payments.columns import PAYMENT_ID, with_epoch_second
from txrisk.payments.velocity import TRAILING_WINDOW_SECONDS


def find_late_arrivals(payments: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Return payments that arrived behind a ``delay_seconds`` watermark, flagging which windows had already closed."""
    # Break arrival-time ties by event time, so payments that arrive together cannot make each other late.
    arrivals = with_global_measures(
        with_epoch_second(payments).select(
            PAYMENT_ID, "user_id", "received_at", "second"
        ),
        ["received_at", "second", PAYMENT_ID],
        RunningAggregate(MAX, {"newest": col("second")}),
    )
    watermark = col("newest") - delay_seconds
    window_closed = {
        duration: floor_to_period("second", TRAILING_WINDOW_SECONDS[duration])
        + TRAILING_WINDOW_SECONDS[duration]
        <= watermark
        for duration in ("1m", "5m", "1h")
    }
    return arrivals.filter(col("second") < watermark).select(
        PAYMENT_ID,
        "user_id",
        "received_at",
        timestamp_seconds("second").alias("event_time"),
        timestamp_seconds(watermark).alias("watermark"),
        (watermark - col("second")).alias("seconds_behind"),
        *(
            is_closed.alias(f"misses_{duration}")
            for duration, is_closed in window_closed.items()
        ),
    )
