"""Batch jobs over the ``order_events`` table in the ``source`` directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.ranking import preview
from txrisk.orders import alerts, baskets, reports, scoring
from txrisk.sources.tables import read_table
from txrisk.storage.outputs import publish


def order_history_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score each order using its value and the previous five minutes of orders from its address."""
    return publish(
        scoring.history_scores(_read_orders(spark, source)).drop(
            "itemid", "orderunits", "address"
        ),
        output,
    )


def order_alert_records(spark: SparkSession, source: str) -> DataFrame:
    """Build a nested alert record for each order that history-based scoring blocks or sends to review."""
    return alerts.history_alerts(scoring.history_scores(_read_orders(spark, source)))


def order_decision_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the orders that were blocked, sent to review and approved."""
    return reports.summarize_decisions(
        scoring.history_scores(_read_orders(spark, source))
    )


def order_unit_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each order independently using small-unit thresholds and a city watchlist pattern."""
    return scoring.unit_scores(_read_orders(spark, source))


def order_review_queue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the orders above the small-unit threshold, which must be reviewed or blocked."""
    return publish(scoring.review_queue(_read_orders(spark, source)), output)


def order_review_preview(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Return the oldest ``size`` orders in the review queue, by log offset."""
    return preview(
        scoring.review_queue(_read_orders(spark, source)), ["log_offset"], size
    )


def order_value_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Build a flat alert record for each order with a value above 200."""
    return alerts.value_alerts(_read_orders(spark, source))


def order_alert_stats(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate high-value alerts by decision."""
    return reports.compute_alert_stats(order_value_alerts(spark, source))


def order_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Compute the order count and total and maximum value per address and five-minute window."""
    return alerts.address_velocity(_read_orders(spark, source))


def order_velocity_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Build a flat alert record for each five-minute window with more than five orders from one address."""
    return alerts.velocity_alerts(_read_orders(spark, source))


def city_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Rank cities by order count and flag those with suspiciously high volume."""
    return reports.rank_cities(_read_orders(spark, source))


def state_analytics(spark: SparkSession, source: str) -> DataFrame:
    """Rank states by order count, with mean, maximum and total order value."""
    return reports.rank_states(
        reports.compute_state_totals(_read_orders(spark, source))
    )


def suspicious_item_combinations(spark: SparkSession, source: str) -> DataFrame:
    """Find item pairs ordered together from one address and count how often their baskets are flagged."""
    return baskets.suspicious_item_combinations(
        scoring.history_scores(_read_orders(spark, source))
    )


def _read_orders(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "order_events")
