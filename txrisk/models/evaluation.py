"""Quality, drift, feature importance and latency metrics for each served model version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    ln,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    unix_millis,
    weekday,
    when,
)

from txrisk.functions.clock import timestamp_literal, utc_date
from txrisk.functions.numbers import finite_or_null
from txrisk.functions.tiers import at_least
from txrisk.models.outcomes import classification_report
from txrisk.operators.measures import SUM, RunningAggregate
from txrisk.operators.timeline import with_measures
from txrisk.payments.rules import ModelAlertRules
from txrisk.storage.scratch import materialize

MODEL_KEY = ["model_name", "model_version"]
ALERT_PROBABILITY = ModelAlertRules.alert_probability

_DRIFT_BINS = 10


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per payment and model version, breaking ties by highest probability."""
    latest = F.max(struct("prediction_timestamp", "fraud_probability")).alias("latest")
    return (
        predictions.groupBy("transaction_id", *MODEL_KEY)
        .agg(latest)
        .select("transaction_id", *MODEL_KEY, "latest.*")
    )


def compute_model_quality(
    predictions: DataFrame, verdicts: DataFrame, threshold: float = ALERT_PROBABILITY
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model version at ``threshold``."""
    labelled = get_latest_predictions(predictions).join(verdicts, "transaction_id")
    return classification_report(
        labelled, MODEL_KEY, col("fraud_probability") >= threshold, col("is_fraud")
    )


def compare_model_versions(predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute prediction volume, exact ROC AUC and Brier score for each model version.

    AUC uses a cumulative count of legitimate payments ordered by probability, which avoids a pairwise join.
    """
    probability = col("fraud_probability")
    fraud_count = col("frauds")
    legitimate_count = col("honest")
    counts_by_probability = (
        get_latest_predictions(predictions)
        .join(verdicts, "transaction_id", "left")
        .groupBy(
            *MODEL_KEY,
            when(col("is_fraud").isNotNull(), probability).alias("fraud_probability"),
        )
        .agg(
            count("*").alias("scored"),
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("honest"),
        )
    )
    cumulative_counts = with_measures(
        materialize(counts_by_probability),
        MODEL_KEY,
        ["fraud_probability"],
        RunningAggregate(SUM, {"honest_so_far": legitimate_count}),
    )
    concordant_pairs = F.sum(
        fraud_count * (col("honest_so_far") - legitimate_count / 2)
    )
    squared_error = F.sum(
        fraud_count * (1 - probability) ** 2 + legitimate_count * probability**2
    )
    return cumulative_counts.groupBy(*MODEL_KEY).agg(
        F.sum("scored").alias("scored"),
        F.sum(fraud_count + legitimate_count).alias("labelled"),
        F.sum(fraud_count).alias("frauds"),
        try_divide(
            concordant_pairs,
            F.sum(fraud_count).cast("double") * F.sum(legitimate_count),
        ).alias("auc"),
        try_divide(squared_error, F.sum(fraud_count + legitimate_count)).alias("brier"),
    )


def compute_weekly_drift(
    predictions: DataFrame, baseline_from: str, baseline_until: str
) -> DataFrame:
    """Compute each model version's population stability index (PSI) per UTC week against its own baseline scores."""
    predicted_at = col("prediction_timestamp")
    prediction_date = utc_date(unix_millis(predicted_at))
    in_baseline = (predicted_at >= timestamp_literal(baseline_from)) & (
        predicted_at < timestamp_literal(baseline_until)
    )
    bins = range(_DRIFT_BINS)
    binned = get_latest_predictions(predictions).withColumns(
        {
            "week_start": date_sub(prediction_date, weekday(prediction_date)),
            "bin": at_least(
                "fraud_probability",
                [(index / _DRIFT_BINS, index) for index in reversed(bins[1:])],
                0,
            ),
        }
    )
    weekly_stats = binned.groupBy(*MODEL_KEY, "week_start").agg(
        count("*").alias("predictions"),
        avg("fraud_probability").alias("mean_probability"),
        *(count_if(col("bin") == index).alias(f"week_{index}") for index in bins),
        *(
            count_if((col("bin") == index) & in_baseline).alias(f"baseline_{index}")
            for index in bins
        ),
    )
    # Window partitions are small: after aggregation, each version has one row per week.
    baseline_counts = {
        f"baseline_{index}": F.sum(f"baseline_{index}").over(
            Window.partitionBy(*MODEL_KEY)
        )
        for index in bins
    }
    with_baseline = weekly_stats.withColumns(baseline_counts).withColumn(
        "baseline", sum(map(col, baseline_counts))
    )

    def compute_bin_psi(index: int) -> Column:
        actual_share = (col(f"week_{index}") + 1) / (col("predictions") + _DRIFT_BINS)
        expected_share = (col(f"baseline_{index}") + 1) / (
            col("baseline") + _DRIFT_BINS
        )
        return (actual_share - expected_share) * ln(actual_share / expected_share)

    psi = when(col("baseline") > 0, sum(map(compute_bin_psi, bins)))
    return with_baseline.select(
        *MODEL_KEY, "week_start", "predictions", "mean_probability", psi.alias("psi")
    )


def feature_importance(
    predictions: DataFrame, threshold: float = ALERT_PROBABILITY
) -> DataFrame:
    """Summarize each feature's frequency and weight in high-risk predictions, per model version."""
    prediction_key = ["transaction_id", *MODEL_KEY, "prediction_timestamp"]
    weights = (
        predictions.filter(col("fraud_probability") >= threshold)
        .select(
            *prediction_key, explode("feature_importance").alias("feature", "weight")
        )
        .filter(finite_or_null("weight").isNotNull())
        .groupBy(*prediction_key, "feature")
        .agg(F.max("weight").alias("weight"))
    )
    # Window partitions are small: after deduplication, each prediction has one row per feature.
    feature_rank = row_number().over(
        Window.partitionBy(*prediction_key).orderBy(desc("weight"), "feature")
    )
    return (
        weights.withColumn("is_top", feature_rank == 1)
        .groupBy(*MODEL_KEY, "feature")
        .agg(
            count("*").alias("mentions"),
            avg("weight").alias("mean_weight"),
            count_if("is_top").alias("times_top"),
        )
    )


def latency_observations(predictions: DataFrame) -> DataFrame:
    """Return deduplicated inference records with a non-null latency."""
    with_latency = predictions.filter(col("inference_latency_ms").isNotNull())
    return with_latency.select(
        "transaction_id", *MODEL_KEY, "prediction_timestamp", "inference_latency_ms"
    ).distinct()


def compute_latency_percentiles(
    predictions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily P50, P95 and P99 latency per model version, with relative rank error at most ``1 / accuracy``."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "inference_latency_ms", list(quantiles.values()), accuracy
    )
    return (
        latency_observations(predictions)
        .groupBy(
            *MODEL_KEY,
            utc_date(unix_millis("prediction_timestamp")).alias("prediction_date"),
        )
        .agg(
            count("*").alias("observations"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("inference_latency_ms").alias("max_ms"),
        )
    )
