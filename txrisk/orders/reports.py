"""Aggregate reports on orders and their alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from txrisk.functions.tiers import Tiers, tier_above
from txrisk.operators.ranking import with_rank

# City status by order count. Cities at or below the lowest threshold are excluded.
CITY_STATUS_THRESHOLDS: Tiers = (
    (10, "VELOCITY FRAUD"),
    (5, "SUSPICIOUS"),
    (3, "NORMAL"),
)


def summarize_decisions(scored_orders: DataFrame) -> DataFrame:
    """Return a single row with the count and percentage of orders for each decision."""
    decisions = {"blocked": "BLOCK", "review": "REVIEW", "approved": "APPROVE"}
    totals = scored_orders.agg(
        count("*").alias("total_orders"),
        *(
            count_if(col("decision") == decision).alias(name)
            for name, decision in decisions.items()
        ),
    )
    percentages = {
        f"{name}_pct": F.round(
            try_divide(col(name).cast("decimal(20,0)") * 100, "total_orders"), 1
        ).cast("double")
        for name in decisions
    }
    return totals.withColumns(
        {**percentages, "alerts_sent": col("blocked") + col("review")}
    )


def compute_alert_stats(alerts: DataFrame) -> DataFrame:
    """Compute the count and the mean and maximum amount of flat alert records per decision."""
    return alerts.groupBy("decision").agg(
        count("*").alias("alert_count"),
        avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    )


def rank_cities(
    orders: DataFrame, status_thresholds: Tiers = CITY_STATUS_THRESHOLDS
) -> DataFrame:
    """Assign a status to each city above the lowest threshold and rank those cities by order count."""
    cities = (
        orders.groupBy("address.city", "address.state")
        .agg(count("*").alias("order_count"), F.sum("orderunits").alias("total_spent"))
        .withColumn("status", tier_above("order_count", status_thresholds))
    )
    return with_rank(
        cities.filter(col("status").isNotNull()), "order_count", ["city", "state"]
    )


def compute_state_totals(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean, maximum and total value per state, for batch or streaming input."""
    return orders.groupBy("address.state").agg(
        count("*").alias("total_orders"),
        avg("orderunits").alias("avg_order_value"),
        F.max("orderunits").alias("max_order_value"),
        F.sum("orderunits").alias("total_revenue"),
    )


def rank_states(totals: DataFrame) -> DataFrame:
    """Rank the output of :func:`compute_state_totals` by order count."""
    return with_rank(totals, "total_orders", ["state"])
