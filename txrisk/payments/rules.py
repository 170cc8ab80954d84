"""Thresholds and point values for the payment rules. Tiers are ``(threshold, result)`` pairs; the first match wins."""

from dataclasses import dataclass

from txrisk.functions.tiers import Tiers


@dataclass(frozen=True)
class ScoreRules:
    """Configuration for the six components of the additive fraud score and its decision thresholds."""

    amount_above: Tiers = ((10_000, 30), (5_000, 20), (1_000, 10))
    unverified_points: int = 15
    account_age_below: Tiers = ((1, 20), (7, 15), (30, 10))
    tor_points: int = 25
    vpn_or_proxy_points: int = 15
    velocity_above: Tiers = ((20, 20), (10, 15), (5, 10))
    user_risk_divisor: int = 5
    decision_at_least: Tiers = ((70, "BLOCK"), (50, "REVIEW"), (30, "CHALLENGE"))


@dataclass(frozen=True)
class RuleAlertRules:
    """Thresholds for rule-based alerts: risk patterns, amount anomalies and millisecond-precision travel speed."""

    large_amount: float = 5_000
    unverified_amount: float = 1_000
    new_account_days: int = 7
    new_account_amount: float = 500
    payments_in_5m: int = 10
    user_risk: int = 70
    users_per_card: int = 3
    amount_severity_above: Tiers = (
        (10_000, "CRITICAL"),
        (5_000, "HIGH"),
        (1_000, "MEDIUM"),
    )
    anomaly_min_sample: int = 10
    anomaly_severity_above: Tiers = ((4, "CRITICAL"), (3, "HIGH"))
    travel_severity_above: Tiers = ((1_000, "HIGH"),)


@dataclass(frozen=True)
class ModelAlertRules:
    """Configuration for the combined risk score and the comprehensive feed's model, velocity and travel alerts."""

    probability_points_at_least: Tiers = ((0.8, 90), (0.6, 70), (0.4, 50))
    base_points: int = 30
    fast_points: int = 10
    travel_points: int = 10
    alert_probability: float = 0.7
    critical_probability: float = 0.9
    payments_in_5m: int = 10
    velocity_alert_score: int = 70
    travel_kmh: float = 800
    critical_travel_kmh: float = 1_000
    travel_alert_score: int = 80


@dataclass(frozen=True)
class BehaviorRules:
    """Thresholds for detecting deviations from a user's historical behavior."""

    z_score: float = 3
    times_previous_maximum: int = 2
    takeover_amount: float = 100
