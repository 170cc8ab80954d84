"""Additive fraud scoring and the resulting decision to approve, challenge, review or block."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from txrisk.functions.clock import period_index
from txrisk.functions.numbers import integer_divide
from txrisk.functions.tiers import tier_above, at_least, tier_below, first_match
from txrisk.operators.measures import SUM, RunningAggregate
from txrisk.operators.skew import KeyProfile
from txrisk.operators.timeline import with_measures
from txrisk.payments.columns import PAYMENT_ORDER, profile_payment_keys
from txrisk.payments.enrichment import USER_WINDOW
from txrisk.payments.lookups import (
    with_point_in_time_lookups,
    with_device,
    with_profile,
)
from txrisk.payments.rules import ScoreRules

SCORE_INPUT_COLUMNS = [
    "transaction_id",
    "user_id",
    "amount",
    "merchant_id",
    "device_id",
    "created_at",
]

_USER_WINDOW_KEY = ["user_id", "_window"]


def score_payments(
    payments: DataFrame,
    profiles: DataFrame,
    reputation: DataFrame,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Deduplicate and score payments using the latest user profiles and device reputation."""
    df = _with_user_window(payments)
    window_key_profile, user_key_profile, device_key_profile = profile_payment_keys(
        df, _USER_WINDOW_KEY, ["user_id"], ["device_id"]
    )
    return score(
        with_device(
            with_profile(
                _with_running_count(df, window_key_profile), profiles, user_key_profile
            ),
            reputation,
            device_key_profile,
        ),
        rules,
    )


def score_point_in_time(
    payments: DataFrame,
    profile_changes: DataFrame,
    fingerprints: DataFrame,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Deduplicate and score payments using profile and device attributes as of each payment's event time."""
    df = _with_user_window(payments)
    [window_key_profile] = profile_payment_keys(df, _USER_WINDOW_KEY)
    enriched = with_point_in_time_lookups(
        _with_running_count(df, window_key_profile), profile_changes, fingerprints
    )
    return score(enriched.withColumnRenamed("risk_score", "user_risk_score"), rules)


def score(enriched: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Score enriched payments row by row. Null inputs contribute no points, and the total is not capped at 100."""
    device_cases = [
        (col("is_tor"), rules.tor_points),
        (col("is_vpn") | col("is_proxy"), rules.vpn_or_proxy_points),
    ]
    user_risk = integer_divide(
        coalesce("user_risk_score", lit(0)), rules.user_risk_divisor
    )
    components = {
        "amount_score": tier_above("amount", rules.amount_above, 0),
        "kyc_score": first_match([(~col("kyc_verified"), rules.unverified_points)], 0),
        "account_age_score": tier_below("account_age_days", rules.account_age_below, 0),
        "device_score": first_match(device_cases, 0),
        "velocity_score": tier_above("txn_count_5m", rules.velocity_above, 0),
        "user_risk_score_normalized": user_risk.cast("double"),
    }
    return (
        enriched.withColumns(components)
        .withColumn("fraud_score", sum(map(col, components)))
        .select(
            "transaction_id",
            "user_id",
            "amount",
            "merchant_id",
            *components,
            "fraud_score",
            at_least("fraud_score", rules.decision_at_least, "APPROVE").alias(
                "decision"
            ),
            "created_at",
        )
    )


def _with_user_window(payments: DataFrame) -> DataFrame:
    return payments.select(
        *SCORE_INPUT_COLUMNS, period_index("created_at", USER_WINDOW).alias("_window")
    )


def _with_running_count(df: DataFrame, window_key_profile: KeyProfile) -> DataFrame:
    running_count = RunningAggregate(SUM, {"txn_count_5m": lit(1)})
    return with_measures(
        df, window_key_profile, PAYMENT_ORDER, running_count, drop_copies=True
    ).drop("_window")
