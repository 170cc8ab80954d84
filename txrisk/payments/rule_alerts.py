"""Rule-based alert feed: risk patterns, amount anomalies, impossible travel and threat intelligence matches."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from txrisk.functions.clock import period_index
from txrisk.functions.tiers import tier_above
from txrisk.operators.measures import SUM, RunningAggregate
from txrisk.operators.records import explode_cases
from txrisk.operators.sieve import prefilter_by_keys
from txrisk.operators.timeline import with_measures
from txrisk.payments import amounts, travel
from txrisk.payments.columns import PAYMENT_ID, PAYMENT_ORDER, profile_payment_keys
from txrisk.payments.enrichment import (
    CARD_WINDOW_KEY,
    USER_WINDOW,
    with_card_velocity,
    with_card_window,
)
from txrisk.payments.lookups import user_profile_measure, with_device, with_indicator
from txrisk.payments.rules import RuleAlertRules

HIGH_RISK_PATTERN = "HIGH_RISK_PATTERN"
THREAT_INTEL_MATCH = "THREAT_INTEL_MATCH"

# Alert types, in the order they are emitted for each payment.
RULE_ALERT_TYPES = (
    HIGH_RISK_PATTERN,
    amounts.AMOUNT_ANOMALY,
    travel.IMPOSSIBLE_TRAVEL,
    THREAT_INTEL_MATCH,
)


def high_risk_transactions(
    enriched: DataFrame, rules: RuleAlertRules = RuleAlertRules(), compact: bool = False
) -> DataFrame:
    """Return enriched payments that match a risk pattern. Unmatched factors are null array elements unless ``compact``."""
    risk_factors = array(
        *(when(condition, name) for name, condition in _risk_factors(rules).items())
    )
    return enriched.select(
        PAYMENT_ID,
        "user_id",
        "amount",
        lit(HIGH_RISK_PATTERN).alias("alert_type"),
        _pattern_severity(rules).alias("severity"),
        (array_compact(risk_factors) if compact else risk_factors).alias(
            "risk_factors"
        ),
        "created_at",
    ).filter(col("severity").isNotNull())


def threat_intel_matches(payments: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return payments whose IP address matches a threat indicator, using its threat level as-is for the severity."""
    [ip_key_profile] = profile_payment_keys(payments, ["ip_address"])
    return with_indicator(payments, indicators, ip_key_profile, how="inner").select(
        PAYMENT_ID,
        "user_id",
        "ip_address",
        "device_id",
        "indicator_type",
        "threat_level",
        "confidence_score",
        lit(THREAT_INTEL_MATCH).alias("alert_type"),
        col("threat_level").alias("severity"),
        "created_at",
    )


def rule_alerts(
    payments: DataFrame,
    profiles: DataFrame,
    reputation: DataFrame,
    indicators: DataFrame,
    rules: RuleAlertRules = RuleAlertRules(),
    carried: DataFrame | None = None,
    enriched: DataFrame | None = None,
) -> DataFrame:
    """Generate alerts from all four detectors in a single pass over the payments. Each detector fires independently.

    Streaming callers pass only recent ``payments``, with the amount statistics of earlier payments in ``carried``.
    If ``enriched`` payments are provided, risk patterns are evaluated directly on those rows.
    """
    df = payments.select(
        *travel.TRAVEL_INPUT_COLUMNS,
        "amount",
        "card_last_four",
        "device_id",
        "ip_address"
    )
    grouping_keys = ["user_id"], CARD_WINDOW_KEY, ["device_id"], ["ip_address"]
    user_key_profile, card_key_profile, device_key_profile, ip_key_profile = (
        profile_payment_keys(with_card_window(df), *grouping_keys)
    )
    running_count = RunningAggregate(
        SUM, {"txn_count_5m": lit(1)}, within=period_index("created_at", USER_WINDOW)
    )
    measures = [
        running_count,
        amounts.running_moments_measure(),
        travel.previous_position_measure(),
    ]
    if enriched is None:
        measures.append(user_profile_measure(profiles, user_key_profile))
    df = with_measures(df, user_key_profile, PAYMENT_ORDER, *measures, drop_copies=True)
    if carried is not None:
        df = amounts.merge_prior_moments(df, carried, user_key_profile)

    # Evaluate each detector early so that its intermediate columns can be pruned before later shuffles.
    anomaly_severity = amounts.anomaly_severity(rules)
    z_score = when(anomaly_severity.isNotNull(), col("z_score"))
    df = travel.with_leg(amounts.with_z_score(df, rules))
    df = df.withColumns(
        {
            "_anomaly": anomaly_severity,
            "_z_score": z_score,
            "_travel": travel.leg_severity(rules),
        }
    )
    has_severity = col("_anomaly").isNotNull() | col("_travel").isNotNull()
    threat_ips = indicators.select(col("indicator_key").alias("ip_address"))
    alerts = [
        _build_optional_alert_struct(
            amounts.AMOUNT_ANOMALY, col("_anomaly"), z_score=col("_z_score")
        ),
        _build_optional_alert_struct(travel.IMPOSSIBLE_TRAVEL, col("_travel")),
        when(
            col("indicator_key").isNotNull(),
            _build_alert_struct(
                THREAT_INTEL_MATCH,
                col("threat_level"),
                indicator_type=col("indicator_type"),
            ),
        ),
    ]
    if enriched is not None:
        pattern_alerts_df = explode_cases(
            enriched,
            [PAYMENT_ID, "user_id"],
            _build_optional_alert_struct(HIGH_RISK_PATTERN, _pattern_severity(rules)),
        )
        df = with_indicator(
            prefilter_by_keys(df, has_severity, ip_address=threat_ips),
            indicators,
            ip_key_profile,
        )
        return pattern_alerts_df.unionByName(
            explode_cases(df, [PAYMENT_ID, "user_id"], *alerts)
        )

    conditions = _alert_conditions(rules)
    matches_pattern = col("_matches")
    is_suspicious_device = conditions.pop("SUSPICIOUS_DEVICE")
    is_shared_card = conditions.pop("CARD_SHARING")
    df = with_card_velocity(
        with_card_window(df.withColumn("_matches", reduce(or_, conditions.values()))),
        card_key_profile,
    )
    df = df.withColumn("_matches", matches_pattern | is_shared_card)
    df = prefilter_by_keys(
        df,
        matches_pattern | has_severity,
        device_id=reputation.filter(is_suspicious_device),
        ip_address=threat_ips,
    )
    df = with_device(df, reputation, device_key_profile).withColumn(
        "_matches", matches_pattern | is_suspicious_device
    )
    df = with_indicator(df, indicators, ip_key_profile)
    pattern_alert = _build_optional_alert_struct(
        HIGH_RISK_PATTERN, when(matches_pattern, _amount_severity(rules))
    )
    return explode_cases(df, [PAYMENT_ID, "user_id"], pattern_alert, *alerts)


def _risk_factors(rules: RuleAlertRules) -> dict[str, Column]:
    return {
        "LARGE_AMOUNT": col("amount") > rules.large_amount,
        "UNVERIFIED_USER": ~col("kyc_verified"),
        "NEW_ACCOUNT": col("account_age_days") < rules.new_account_days,
        "SUSPICIOUS_DEVICE": col("is_vpn") | col("is_proxy") | col("is_tor"),
        "HIGH_VELOCITY": col("txn_count_5m") > rules.payments_in_5m,
        "HIGH_USER_RISK": col("user_risk_score") > rules.user_risk,
        "CARD_SHARING": col("card_unique_users") > rules.users_per_card,
    }


def _alert_conditions(rules: RuleAlertRules) -> dict[str, Column]:
    """Return each risk factor's alert condition. Unverified users and new accounts are common, so need a minimum amount."""
    amount_thresholds = {
        "UNVERIFIED_USER": rules.unverified_amount,
        "NEW_ACCOUNT": rules.new_account_amount,
    }
    factors = _risk_factors(rules)
    return factors | {
        name: factors[name] & (col("amount") > threshold)
        for name, threshold in amount_thresholds.items()
    }


def _pattern_severity(rules: RuleAlertRules) -> Column:
    """Return the amount-based severity, or null if no risk pattern matches."""
    return when(reduce(or_, _alert_conditions(rules).values()), _amount_severity(rules))


def _amount_severity(rules: RuleAlertRules) -> Column:
    return tier_above("amount", rules.amount_severity_above, "LOW")


def _build_optional_alert_struct(
    alert_type: str, severity: Column, **details: Column
) -> Column:
    return when(
        severity.isNotNull(), _build_alert_struct(alert_type, severity, **details)
    )


def _build_alert_struct(
    alert_type: str,
    severity: Column,
    z_score: Column | None = None,
    indicator_type: Column | None = None,
) -> Column:
    return struct(
        lit(alert_type).alias("alert_type"),
        severity.alias("severity"),
        lit(None).cast("array<string>").alias("risk_factors"),
        lit(z_score).cast("double").alias("z_score"),
        lit(indicator_type).cast("string").alias("indicator_type"),
        col("created_at").alias("timestamp"),
    )
