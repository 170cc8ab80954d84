"""Comprehensive alert feed: model service predictions combined with trailing velocity and travel features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    struct,
    timestamp_seconds,
    unix_millis,
    when,
)

from txrisk.functions.clock import MINUTE
from txrisk.functions.tiers import tier_above, at_least
from txrisk.operators.records import explode_cases
from txrisk.operators.sieve import prefilter_by_keys
from txrisk.operators.skew import salted_join, profile_keys
from txrisk.operators.timeline import with_measures
from txrisk.payments import travel
from txrisk.payments.columns import (
    PAYMENT_ID,
    PAYMENT_ORDER,
    event_time,
    with_epoch_second,
)
from txrisk.payments.rules import ModelAlertRules
from txrisk.payments.travel import IMPOSSIBLE_TRAVEL
from txrisk.payments.velocity import trailing_columns, trailing_velocity_measure

MAX_PREDICTION_DELAY = 5 * MINUTE

# Rows that match on these columns are duplicate deliveries of the same prediction.
PREDICTION_DEDUP_KEY = [
    "transaction_id",
    "model_name",
    "model_version",
    "fraud_probability",
    "prediction_class",
    "prediction_timestamp",
]


def ml_enriched_transactions(
    payments: DataFrame,
    predictions: DataFrame,
    rules: ModelAlertRules = ModelAlertRules(),
) -> DataFrame:
    """Return one row per payment and distinct prediction, with a combined risk score. Unmatched payments keep one row."""
    measure_names = ["txn_count_5m", "total_amount_5m", "unique_merchants_1h"]
    features = _with_activity(
        payments.select(*travel.TRAVEL_INPUT_COLUMNS, "merchant_id", "amount"),
        measure_names,
    )
    unique_predictions = predictions.select(*PREDICTION_DEDUP_KEY).distinct()
    [key_profile] = profile_keys(
        unique_predictions, [PAYMENT_ID], identity=PREDICTION_DEDUP_KEY
    )
    joined = salted_join(
        unique_predictions,
        features,
        key_profile,
        struct(*PREDICTION_DEDUP_KEY),
        how="right",
    )
    # Hot-key payments are replicated for each salt, so drop the replicas that matched no prediction.
    return joined.filter(col("model_name").isNotNull() | ~key_profile.is_hot()).select(
        PAYMENT_ID,
        "user_id",
        "merchant_id",
        "amount",
        event_time(),
        *trailing_columns(measure_names),
        "distance_km",
        "velocity_kmh",
        "fraud_probability",
        "prediction_class",
        "model_name",
        "model_version",
        _combined_score(rules).alias("combined_risk_score"),
    )


def prediction_delay_millis() -> Column:
    """Return the delay between a payment and its prediction, in milliseconds."""
    return unix_millis("prediction_timestamp") - col("created_at")


def filter_timely_predictions(
    predictions: DataFrame,
    payments: DataFrame,
    max_delay_ms: int = MAX_PREDICTION_DELAY,
) -> DataFrame:
    """Keep predictions made between 0 and ``max_delay_ms`` milliseconds after their payment, inclusive."""
    joined = predictions.join(payments.select(*PAYMENT_ORDER), PAYMENT_ID)
    return joined.filter(prediction_delay_millis().between(0, max_delay_ms)).select(
        *predictions.columns
    )


def select_alert_candidates(
    predictions: DataFrame, rules: ModelAlertRules = ModelAlertRules()
) -> DataFrame:
    """Return predictions that meet the alert threshold, with only the columns needed for alerting."""
    candidates = predictions.filter(col("fraud_probability") >= rules.alert_probability)
    return candidates.select(PAYMENT_ID, "prediction_timestamp", "fraud_probability")


def comprehensive_alerts(
    payments: DataFrame,
    predictions: DataFrame,
    rules: ModelAlertRules = ModelAlertRules(),
) -> DataFrame:
    """Generate up to three alerts per payment, based on its latest high-risk prediction, velocity and travel speed.

    Alert IDs and timestamps derive from the payment rather than processing time, so replays are deterministic.
    Payments are deduplicated.
    """
    latest_probability = F.max(
        struct("prediction_timestamp", "fraud_probability")
    ).fraud_probability
    candidates = (
        select_alert_candidates(predictions, rules)
        .groupBy(PAYMENT_ID)
        .agg(latest_probability.alias("fraud_probability"))
    )
    df = _with_activity(
        payments.select(*travel.TRAVEL_INPUT_COLUMNS),
        ["txn_count_5m"],
        drop_copies=True,
    )
    is_high_velocity = col("txn_count_5m") > rules.payments_in_5m
    travel_severity = travel.movement_severity(rules)
    df = prefilter_by_keys(
        df, is_high_velocity | travel_severity.isNotNull(), transaction_id=candidates
    )
    df = df.join(candidates, PAYMENT_ID, "left")

    probability = col("fraud_probability")
    model_severity = at_least(
        probability, [(rules.critical_probability, "CRITICAL")], "HIGH"
    )
    return explode_cases(
        df,
        [],
        when(
            probability.isNotNull(),
            _build_alert_struct(
                "ML",
                "ML_HIGH_RISK",
                model_severity,
                _combined_score(rules),
                "HIGH_ML_SCORE",
                probability,
            ),
        ),
        when(
            is_high_velocity,
            _build_alert_struct(
                "VEL",
                "VELOCITY_VIOLATION",
                "HIGH",
                rules.velocity_alert_score,
                "HIGH_VELOCITY",
            ),
        ),
        when(
            travel_severity.isNotNull(),
            _build_alert_struct(
                "GEO",
                IMPOSSIBLE_TRAVEL,
                travel_severity,
                rules.travel_alert_score,
                IMPOSSIBLE_TRAVEL,
            ),
        ),
    )


def _with_activity(
    payments: DataFrame, measure_names: Sequence[str], drop_copies: bool = False
) -> DataFrame:
    measures = (
        trailing_velocity_measure(measure_names),
        travel.previous_position_measure(),
    )
    features = with_measures(
        with_epoch_second(payments),
        ["user_id"],
        PAYMENT_ORDER,
        *measures,
        drop_copies=drop_copies,
    )
    return travel.with_movement(features)


def _combined_score(rules: ModelAlertRules) -> Column:
    return (
        at_least(
            "fraud_probability", rules.probability_points_at_least, rules.base_points
        )
        + tier_above("txn_count_5m", [(rules.payments_in_5m, rules.fast_points)], 0)
        + tier_above("velocity_kmh", [(rules.travel_kmh, rules.travel_points)], 0)
    )


def _build_alert_struct(
    prefix: str,
    alert_type: str,
    severity: Column | str,
    score: Column | int,
    risk_factor: str,
    probability: Column | float = 0.0,
) -> Column:
    return struct(
        concat_ws("-", lit(prefix), PAYMENT_ID, "second").alias("alert_id"),
        PAYMENT_ID,
        "user_id",
        lit(alert_type).alias("alert_type"),
        lit(severity).alias("severity"),
        lit(score).cast("double").alias("fraud_score"),
        lit(probability).alias("ml_probability"),
        array(lit(risk_factor)).alias("risk_factors"),
        timestamp_seconds("second").alias("alert_timestamp"),
    )
