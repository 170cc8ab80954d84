"""Daily business KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, unix_millis, when

from txrisk.functions.clock import utc_date
from txrisk.functions.numbers import sum_amounts
from txrisk.operators.records import explode_cases


def compute_business_kpis(
    scores: DataFrame, alerts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Aggregate alerts, decisions, true and false positives, and blocked amounts (total and fraudulent) per UTC day."""
    is_fraud = col("is_fraud")
    is_blocked = col("decision") == "BLOCK"
    alert_counters = explode_cases(
        alerts.join(verdicts, "transaction_id", "left"),
        [utc_date(unix_millis("alert_timestamp")).alias("kpi_date")],
        _build_counter_struct(
            "fraud_alerts_total", concat_ws("/", "severity", "alert_type")
        ),
        when(is_fraud, _build_counter_struct("fraud_true_positives_total")),
        when(~is_fraud, _build_counter_struct("fraud_false_positives_total")),
    )
    score_counters = explode_cases(
        scores.join(verdicts.filter(is_fraud), "transaction_id", "left"),
        [utc_date("created_at").alias("kpi_date")],
        _build_counter_struct("fraud_decisions_total", col("decision")),
        when(
            is_blocked,
            _build_counter_struct("fraud_amount_blocked", value=col("amount")),
        ),
        when(
            is_blocked & is_fraud,
            _build_counter_struct("fraud_amount_saved", value=col("amount")),
        ),
    )
    grouped_counters = alert_counters.unionByName(score_counters).groupBy(
        "kpi_date", "metric", "dimension"
    )
    return grouped_counters.agg(sum_amounts("value").alias("value"))


def _build_counter_struct(
    metric: str, dimension: Column | str = "all", value: Column | int = 1
) -> Column:
    return struct(
        lit(metric).alias("metric"),
        lit(dimension).alias("dimension"),
        lit(value).cast("decimal(15,2)").alias("value"),
    )
