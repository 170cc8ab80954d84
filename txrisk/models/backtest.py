"""Backtest fraud rules against investigator verdicts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from txrisk.models.outcomes import precision, recall
from txrisk.operators.records import union_all
from txrisk.schemas import MONEY_TOTAL_TYPE


def backtest_thresholds(
    scores: DataFrame, verdicts: DataFrame, step: int = 5, max_threshold: int = 130
) -> DataFrame:
    """Compute detection metrics and blocked amounts for each threshold from 0 to ``max_threshold``.

    Scores are pre-aggregated into buckets of width ``step``, so only a few rows are replicated per threshold.
    """
    is_fraud = col("is_fraud")
    is_legitimate = ~col("is_fraud")
    count_aggs = {
        "flagged": count("*"),
        "true_positives": count_if(is_fraud),
        "false_positives": count_if(is_legitimate),
    }
    amount_aggs = {
        "amount_saved": F.sum(when(is_fraud, col("amount"))),
        "amount_refused": F.sum(when(is_legitimate, col("amount"))),
    }
    score_bucket = least(
        greatest(floor(col("fraud_score") / step) * step, lit(-step)),
        lit(max_threshold),
    )
    bucket_totals = (
        scores.join(verdicts, "transaction_id", "left")
        .groupBy(score_bucket.alias("level"))
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in (count_aggs | amount_aggs).items()
            )
        )
    )
    # Add a placeholder bucket below all thresholds so each one is reported even when there are no scores.
    bucket_totals = union_all(
        [bucket_totals, scores.sparkSession.range(1).select(lit(-step).alias("level"))]
    )

    def sum_at_or_above_threshold(name: str) -> Column:
        return coalesce(
            F.sum(when(col("level") >= col("threshold"), col(name))), lit(0)
        )

    return (
        bucket_totals.withColumn(
            "threshold", explode(sequence(lit(0), lit(max_threshold), lit(step)))
        )
        .groupBy("threshold")
        .agg(
            *(sum_at_or_above_threshold(name).alias(name) for name in count_aggs),
            *(
                sum_at_or_above_threshold(name).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in amount_aggs
            ),
            F.sum("true_positives").alias("frauds"),
        )
        .select("threshold", *count_aggs, *amount_aggs, precision(), recall("frauds"))
    )


def evaluate_detectors(
    alerts_by_feed: Mapping[str, DataFrame], payments: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute alert volume, precision, recall and the count of uniquely detected fraud per feed and alert type."""
    detections = union_all(
        alerts.select(
            "transaction_id",
            struct(lit(feed).alias("feed"), "alert_type").alias("detector"),
        )
        for feed, alerts in alerts_by_feed.items()
    )
    # Deduplicate so each detector counts at most once per payment.
    flagged_payments = detections.groupBy("transaction_id").agg(
        collect_set("detector").alias("detectors")
    )
    is_fraud = col("is_fraud")
    fraud_count = (
        verdicts.filter(is_fraud)
        .join(payments, "transaction_id", "left_semi")
        .agg(count("*"))
        .scalar()
    )
    return (
        flagged_payments.join(verdicts, "transaction_id", "left")
        .select(inline("detectors"), is_fraud, (size("detectors") == 1).alias("alone"))
        .groupBy("feed", "alert_type")
        .agg(
            count("*").alias("alerts"),
            count_if(is_fraud).alias("true_positives"),
            count_if(~is_fraud).alias("false_positives"),
            count_if(is_fraud & col("alone")).alias("sole_catches"),
        )
        .select("*", precision(), recall(fraud_count))
    )
