"""Payment enrichment with user profiles, device reputation and running velocity.

Velocity is aggregated over a tumbling window only up to the current payment. Using the window's final total would
leak future payments into earlier decisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from txrisk.functions.clock import HOUR, MINUTE, period_index
from txrisk.operators.measures import SUM, RunningAggregate, RunningDistinctCount
from txrisk.operators.skew import KeyProfile
from txrisk.operators.timeline import with_measures
from txrisk.payments.columns import PAYMENT_ID, PAYMENT_ORDER, profile_payment_keys
from txrisk.payments.lookups import with_device, with_profile
from txrisk.schemas import MONEY_TOTAL_TYPE

USER_WINDOW = 5 * MINUTE
CARD_WINDOW = 10 * MINUTE
CARD_WINDOW_KEY = ["_card_window", "card_last_four"]

_PASSTHROUGH_COLUMNS = (
    "transaction_id user_id merchant_id amount currency payment_method card_last_four transaction_type ip_address "
    "device_id latitude longitude created_at"
).split()
_ENRICHMENT_COLUMNS = (
    "account_age_days kyc_verified user_risk_score user_country user_total_txns user_lifetime_amount "
    "is_vpn is_proxy is_tor device_risk_level txn_count_5m total_amount_5m txn_count_1h total_amount_1h "
    "unique_merchants_1h unique_ips_1h card_unique_users card_txn_count"
).split()


def enrich_payments(
    payments: DataFrame, profiles: DataFrame, reputation: DataFrame
) -> DataFrame:
    """Build the deduplicated, 31-column enriched table consumed by the rules and the warehouse.

    The device, card and profile steps use only key columns. Full payment rows are shuffled once and range-partitioned
    by hour, so the result can be written to time-partitioned directories without another shuffle.
    """
    hour = period_index("created_at", HOUR).alias("_hour")
    df = payments.select(*_PASSTHROUGH_COLUMNS, hour)
    grouping_keys = ["_hour", "user_id"], CARD_WINDOW_KEY, ["user_id"], ["device_id"]
    user_hour_keys, card_keys, user_keys, device_keys = profile_payment_keys(
        with_card_window(df), *grouping_keys
    )
    enrichments = with_device(
        df.select(*PAYMENT_ORDER, "user_id", "card_last_four", "device_id"),
        reputation,
        device_keys,
    )
    enrichments = with_card_velocity(
        with_card_window(enrichments.drop("device_id")), card_keys, drop_copies=True
    )
    enrichments = with_profile(enrichments.drop(*CARD_WINDOW_KEY), profiles, user_keys)
    one, amount = lit(1), col("amount")
    df = with_measures(
        df,
        user_hour_keys,
        PAYMENT_ORDER,
        RunningDistinctCount(
            {"unique_merchants_1h": "merchant_id", "unique_ips_1h": "ip_address"}
        ),
        RunningAggregate(SUM, {"txn_count_1h": one, "total_amount_1h": amount}),
        RunningAggregate(
            SUM,
            {"txn_count_5m": one, "total_amount_5m": amount},
            within=period_index("created_at", USER_WINDOW),
        ),
        beside=enrichments.select("*", hour),
        in_key_order=True,
    )
    totals = {
        name: col(name).cast(MONEY_TOTAL_TYPE)
        for name in ("total_amount_5m", "total_amount_1h")
    }
    return df.withColumns(totals).select(*_PASSTHROUGH_COLUMNS, *_ENRICHMENT_COLUMNS)


def with_card_window(payments: DataFrame) -> DataFrame:
    """Add the window column of ``CARD_WINDOW_KEY``. Payments without a card are unrelated, so each gets its own key."""
    no_card = col("card_last_four").isNull()
    window = when(no_card, col(PAYMENT_ID)).otherwise(
        period_index("created_at", CARD_WINDOW)
    )
    return payments.withColumn("_card_window", window)


def with_card_velocity(
    payments: DataFrame, card_keys: KeyProfile, drop_copies: bool = False
) -> DataFrame:
    """Add running counts of distinct users and payments per card and window. Both are null if there is no card."""
    running_counts = with_measures(
        payments,
        card_keys,
        PAYMENT_ORDER,
        RunningDistinctCount({"card_unique_users": "user_id"}),
        RunningAggregate(SUM, {"card_txn_count": lit(1)}),
        drop_copies=drop_copies,
    )
    has_card = col("card_last_four").isNotNull()
    count_columns = ("card_unique_users", "card_txn_count")
    return running_counts.withColumns(
        {name: when(has_card, col(name)) for name in count_columns}
    )
