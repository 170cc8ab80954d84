"""Column names and expressions shared by the payment modules."""

from pyspark.sql import Column, DataFrame

from txrisk.functions.clock import SECOND, period_index, truncate_to_second
from txrisk.operators.sizing import shuffled
from txrisk.operators.skew import KeyProfile, profile_keys
from txrisk.sources.tables import deduplicate_payments

PAYMENT_ID = "transaction_id"

# A user's payments can have the same millisecond timestamp, so the ID is the tiebreaker.
PAYMENT_ORDER = ("created_at", PAYMENT_ID)


def event_time() -> Column:
    """Return the payment timestamp truncated to seconds, the precision used by trailing-window measures."""
    return truncate_to_second("created_at").alias("event_time")


def with_epoch_second(payments: DataFrame) -> DataFrame:
    """Add a ``second`` column holding :func:`event_time` in epoch seconds."""
    return payments.withColumn("second", period_index("created_at", SECOND))


def profile_payment_keys(
    payments: DataFrame, *grouping_keys: list[str]
) -> list[KeyProfile]:
    """Identify the hot keys in ``payments`` for each set of grouping columns."""
    return profile_keys(payments, *grouping_keys, identity=[PAYMENT_ID])


def deduplicate_and_split_by_skew(
    raw_payments: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate payments and return them as ``(non_skewed, skewed)``.

    Non-skewed users' payments are partitioned by user. Skewed users' payments are partitioned by payment ID to
    distribute them across tasks.
    """
    [user_keys] = profile_payment_keys(raw_payments, ["user_id"])
    non_skewed = raw_payments.filter(~user_keys.is_hot())
    skewed = raw_payments.filter(user_keys.is_hot())
    return deduplicate_payments(shuffled(non_skewed, "user_id")), deduplicate_payments(
        shuffled(skewed, PAYMENT_ID)
    )
