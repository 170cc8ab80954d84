"""Travel distance and speed implied by a user's consecutive payments.

Two time precisions are used. Rule-based alerts use milliseconds and skip legs whose speed cannot be computed. Model
features use whole seconds and are computed for every payment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from txrisk.functions.clock import HOUR, SECOND, period_index, truncate_to_second
from txrisk.functions.geo import great_circle_km
from txrisk.functions.numbers import finite_or_null
from txrisk.functions.tiers import tier_above
from txrisk.operators.measures import Lag
from txrisk.operators.timeline import with_measures
from txrisk.payments.columns import PAYMENT_ID, PAYMENT_ORDER, event_time
from txrisk.payments.rules import ModelAlertRules, RuleAlertRules

IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
TRAVEL_INPUT_COLUMNS = [
    "transaction_id",
    "user_id",
    "latitude",
    "longitude",
    "created_at",
]


def previous_position_measure() -> Lag:
    """Return a lag measure that adds ``previous``, a struct with the position and time of the user's previous payment."""
    return Lag(struct(*_position_columns(), "created_at"), ["previous"])


def with_leg(df: DataFrame) -> DataFrame:
    """Add ``distance_km``, ``time_hours`` and ``speed_kmh`` at millisecond precision. The speed is null if unknown."""
    hours = (col("created_at") - col("previous.created_at")) / HOUR
    legs = df.withColumns({"distance_km": _distance_km(), "time_hours": hours})
    return legs.withColumn("speed_kmh", try_divide("distance_km", "time_hours"))


def with_movement(df: DataFrame) -> DataFrame:
    """Add ``distance_km``, ``time_diff_hours`` and ``velocity_kmh`` at second precision.

    The distance is 0 if the previous latitude is null, and the velocity is 0 if the time difference is 0. Otherwise a
    missing coordinate makes them null.
    """
    seconds = coalesce(
        period_index("created_at", SECOND)
        - period_index("previous.created_at", SECOND),
        lit(0),
    )
    hours, km = col("time_diff_hours"), col("_km")
    return (
        df.withColumns(
            {"_km": _distance_km(), "time_diff_hours": seconds / (HOUR // SECOND)}
        )
        .withColumns(
            {
                "distance_km": when(col("previous.latitude").isNull(), 0.0).otherwise(
                    km
                ),
                "velocity_kmh": when(hours == 0, 0.0).otherwise(km / hours),
            }
        )
        .drop("_km")
    )


def travel_speed(payments: DataFrame) -> DataFrame:
    """Compute the speed between consecutive payments, skipping legs with missing coordinates or zero elapsed time."""
    return (
        with_leg(_with_previous_position(payments))
        .filter(col("speed_kmh").isNotNull())
        .select(
            *TRAVEL_INPUT_COLUMNS,
            *_previous_position_columns(),
            col("previous.created_at").alias("prev_timestamp"),
            "distance_km",
            "time_hours",
            "speed_kmh",
        )
    )


def leg_severity(rules: RuleAlertRules) -> Column:
    """Return the severity of a leg from :func:`with_leg`, or null if its speed exceeds no threshold."""
    return tier_above("speed_kmh", rules.travel_severity_above)


def travel_alerts(
    payments: DataFrame, rules: RuleAlertRules = RuleAlertRules()
) -> DataFrame:
    """Generate impossible travel alerts from speeds computed at millisecond precision."""
    legs = travel_speed(payments).select(
        PAYMENT_ID,
        "user_id",
        "created_at",
        "prev_timestamp",
        "distance_km",
        "time_hours",
        "speed_kmh",
    )
    return _build_alerts(legs, leg_severity(rules))


def geospatial_analysis(payments: DataFrame) -> DataFrame:
    """Return every payment with the distance, elapsed time and speed since the user's previous payment."""
    return with_movement(_with_previous_position(payments)).select(
        PAYMENT_ID,
        "user_id",
        *_position_columns(),
        event_time(),
        *_previous_position_columns(),
        truncate_to_second("previous.created_at").alias("prev_event_time"),
        "distance_km",
        "time_diff_hours",
        "velocity_kmh",
    )


def movement_severity(rules: ModelAlertRules) -> Column:
    """Return the severity of a movement from :func:`with_movement`, or null if its speed exceeds no threshold."""
    return tier_above(
        "velocity_kmh",
        [(rules.critical_travel_kmh, "CRITICAL"), (rules.travel_kmh, "HIGH")],
    )


def impossible_travel(
    payments: DataFrame, rules: ModelAlertRules = ModelAlertRules()
) -> DataFrame:
    """Generate impossible travel alerts from speeds computed at second precision."""
    movements = geospatial_analysis(payments).select(
        PAYMENT_ID,
        "user_id",
        "event_time",
        "distance_km",
        "time_diff_hours",
        "velocity_kmh",
    )
    return _build_alerts(movements, movement_severity(rules))


def _with_previous_position(payments: DataFrame) -> DataFrame:
    return with_measures(
        payments.select(*TRAVEL_INPUT_COLUMNS),
        ["user_id"],
        PAYMENT_ORDER,
        previous_position_measure(),
    )


def _position_columns() -> list[Column]:
    return [finite_or_null(name).alias(name) for name in ("latitude", "longitude")]


def _previous_position_columns() -> list[Column]:
    return [
        col(f"previous.{name}").alias(f"prev_{name}")
        for name in ("latitude", "longitude")
    ]


def _distance_km() -> Column:
    return great_circle_km(*_previous_position_columns(), *_position_columns())


def _build_alerts(df: DataFrame, severity: Column) -> DataFrame:
    candidates = df.withColumns(
        {"alert_type": lit(IMPOSSIBLE_TRAVEL), "severity": severity}
    )
    return candidates.filter(col("severity").isNotNull())
