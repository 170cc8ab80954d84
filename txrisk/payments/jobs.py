"""Batch jobs over payments.

Each job reads its tables from the ``source`` directory. Jobs that take an ``output`` write their result there as a
:class:`txrisk.storage.table.Table`, which is fully overwritten on rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.payments import (
    amounts,
    behavior,
    lateness,
    lookups,
    model_alerts,
    reports,
    rings,
    travel,
    velocity,
)
from txrisk.payments import rule_alerts as rule_feed
from txrisk.payments.feeds import Feeds
from txrisk.payments.rules import ModelAlertRules, RuleAlertRules, ScoreRules
from txrisk.sources.tables import read_raw_payments, read_payments, read_table
from txrisk.storage.outputs import publish
from txrisk.storage.scratch import resolve_output_path
from txrisk.storage.table import Table


def fraud_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Score each payment and decide whether to approve, challenge, review or block it."""
    return publish(Feeds(spark, source, score_rules=rules).scores, output)


def transactions_enriched(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Enrich each payment with its user profile, device reputation and running user and card velocity."""
    return publish(Feeds(spark, source).enriched, output)


def rule_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: RuleAlertRules = RuleAlertRules(),
) -> DataFrame:
    """Run the four rule-based detectors and write their alerts as a single feed."""
    return publish(Feeds(spark, source, alert_rules=rules).rule_alerts, output)


def comprehensive_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: ModelAlertRules = ModelAlertRules(),
) -> DataFrame:
    """Generate model, velocity and travel alerts, keyed by alert ID."""
    return publish(Feeds(spark, source, model_rules=rules).comprehensive_alerts, output)


def ml_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the model feature table."""
    return publish(Feeds(spark, source).features, output)


def user_profiles_latest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert profile changes into the table of latest known values per user."""
    return _refresh_lookup(lookups.PROFILES, spark, source, output)


def device_reputation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert device fingerprints into the table of latest VPN, proxy and Tor flags and risk level per device."""
    return _refresh_lookup(lookups.DEVICES, spark, source, output)


def fraud_indicators(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert threat reports into the table of latest type, level and confidence per indicator value."""
    return _refresh_lookup(lookups.INDICATORS, spark, source, output)


def point_in_time_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up profile and device attributes as of each payment's timestamp."""
    feeds = Feeds(spark, source)
    payments = feeds.payments.select(
        "transaction_id", "user_id", "device_id", "created_at"
    )
    return lookups.with_point_in_time_lookups(
        payments, feeds.table("profile_changes"), feeds.table("device_fingerprints")
    )


def high_risk_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return payments that match any of seven risk patterns, with the contributing factors."""
    return rule_feed.high_risk_transactions(Feeds(spark, source).enriched)


def threat_intel_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return payments whose IP address is a known threat indicator."""
    feeds = Feeds(spark, source)
    return rule_feed.threat_intel_matches(feeds.payments, feeds.indicators)


def ml_enriched_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Enrich payments with model predictions, velocity, travel speed and a combined risk score."""
    feeds = Feeds(spark, source)
    return model_alerts.ml_enriched_transactions(
        feeds.payments, feeds.table("ml_predictions")
    )


def velocity_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Compute each payment's counts, totals and distinct merchants and IPs in trailing windows of a minute to a day."""
    return velocity.velocity_analysis(read_raw_payments(spark, source))


def user_velocity_5m(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payment count, total amount and merchants per user and five-minute window."""
    return velocity.user_velocity_5m(read_payments(spark, source))


def user_velocity_1h(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payment count, total amount and distinct merchants and IP addresses per user and hour."""
    return velocity.user_velocity_1h(read_payments(spark, source))


def card_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Count users and payments per card suffix and ten-minute window."""
    return velocity.card_velocity(read_payments(spark, source))


def rapid_fire(spark: SparkSession, source: str) -> DataFrame:
    """Find sliding 30-second windows with five or more payments by one user."""
    return velocity.rapid_fire(read_raw_payments(spark, source))


def merchant_hopping(spark: SparkSession, source: str) -> DataFrame:
    """Find five-minute windows in which a user paid five or more merchants."""
    return velocity.merchant_hopping(read_payments(spark, source))


def travel_speed(spark: SparkSession, source: str) -> DataFrame:
    """Return the origin, destination, distance and speed between a user's consecutive payments, where measurable."""
    return travel.travel_speed(read_payments(spark, source))


def travel_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Detect payments that imply travel above 1000 km/h since the previous payment, at millisecond precision."""
    return travel.travel_alerts(read_payments(spark, source))


def geospatial_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Compute each payment's distance, elapsed time and speed since the user's previous payment."""
    return travel.geospatial_analysis(read_payments(spark, source))


def impossible_travel(spark: SparkSession, source: str) -> DataFrame:
    """Detect payments that imply travel above 800 km/h since the previous payment, at second precision."""
    return travel.impossible_travel(read_payments(spark, source))


def user_amount_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and standard deviation of amounts per user and 30-day window."""
    return amounts.user_amount_stats(read_payments(spark, source))


def amount_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Detect payments more than three standard deviations from the user's running 30-day mean."""
    return amounts.amount_anomalies(read_raw_payments(spark, source))


def amount_escalation(spark: SparkSession, source: str) -> DataFrame:
    """Flag payments that end a sequence of four strictly increasing amounts."""
    return amounts.amount_escalation(read_raw_payments(spark, source))


def behavior_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Compute a behaviour baseline per user and 30-day window."""
    return behavior.behavior_baseline(read_raw_payments(spark, source))


def behavioral_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Detect payments that deviate from the user's previous 30-day baseline."""
    return behavior.behavioral_anomalies(read_raw_payments(spark, source))


def account_takeover(spark: SparkSession, source: str) -> DataFrame:
    """Detect payments above 100 from a device that is new to the user."""
    return behavior.account_takeover(read_raw_payments(spark, source))


def fraud_rings(spark: SparkSession, source: str) -> DataFrame:
    """Find devices and IP addresses shared by three or more users within an hour."""
    return rings.detect_hourly_rings(read_payments(spark, source))


def fraud_ring_components(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group users into fraud rings by finding connected components over shared devices."""
    return publish(rings.find_ring_components(read_payments(spark, source)), output)


def fraud_link_distance(spark: SparkSession, source: str) -> DataFrame:
    """Count the shared-device hops from each user to a user who paid from a high-threat IP address."""
    # Only distinct users and links matter here, so skip the shuffle needed to deduplicate payments.
    feeds = Feeds(spark, source)
    raw_payments = feeds.table("transactions_raw")
    return rings.compute_link_distance(
        raw_payments, rule_feed.threat_intel_matches(raw_payments, feeds.indicators)
    )


def decision_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate decisions and scores per minute."""
    return reports.decision_metrics(Feeds(spark, source).scores)


def alert_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate model, velocity and travel alerts per minute, by severity."""
    return reports.alert_metrics(Feeds(spark, source).comprehensive_alerts)


def processing_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute payment volume per minute, including late arrivals."""
    return reports.processing_metrics(read_payments(spark, source))


def approx_daily_reach(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate distinct counts of users, devices and IP addresses per merchant category and day."""
    feeds = Feeds(spark, source)
    return reports.approx_daily_reach(
        feeds.table("transactions_raw"), feeds.table("merchant_info")
    )


def late_arrival_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find payments that arrive behind a five-second watermark and the window sizes that would drop them."""
    return lateness.find_late_arrivals(read_payments(spark, source))


def _refresh_lookup(
    lookup: lookups.LookupTable, spark: SparkSession, source: str, output: str | None
) -> DataFrame:
    table = Table(spark, resolve_output_path(spark, output))
    return lookup.read(
        lookup.merge(table, read_table(spark, source, lookup.source_table))
    )
