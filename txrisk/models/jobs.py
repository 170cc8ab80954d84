"""Model evaluation and training jobs. Each job reads its input tables from the ``source`` directory."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txrisk.models import backtest, evaluation, training
from txrisk.models.outcomes import classification_report
from txrisk.payments import behavior
from txrisk.payments.feeds import Feeds
from txrisk.payments.scoring import score_point_in_time
from txrisk.sources.tables import read_table
from txrisk.storage.files import Folder
from txrisk.storage.outputs import publish
from txrisk.storage.scratch import materialize, resolve_output_path, scratch_scope


def model_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model version."""
    return evaluation.compute_model_quality(
        _read_predictions(spark, source), Feeds(spark, source).verdicts
    )


def model_version_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the model versions in an A/B test by traffic, ranking quality and calibration."""
    return evaluation.compare_model_versions(
        _read_predictions(spark, source), Feeds(spark, source).verdicts
    )


def model_drift(
    spark: SparkSession,
    source: str,
    baseline_from: str = "2025-03-03",
    baseline_until: str = "2025-03-17",
) -> DataFrame:
    """Compute weekly score drift for each model version relative to a baseline period."""
    return evaluation.compute_weekly_drift(
        _read_predictions(spark, source), baseline_from, baseline_until
    )


def feature_importance_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize feature importance for each model version's high-risk predictions."""
    return evaluation.feature_importance(_read_predictions(spark, source))


def approx_latency_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily median, P95 and P99 inference latency for each model version."""
    return evaluation.compute_latency_percentiles(_read_predictions(spark, source))


def rule_threshold_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest each blocking threshold using point-in-time scores."""
    feeds = Feeds(spark, source)
    scores = score_point_in_time(
        feeds.deliveries,
        feeds.table("profile_changes"),
        feeds.table("device_fingerprints"),
    )
    return backtest.backtest_thresholds(scores, feeds.verdicts)


def alert_type_precision(spark: SparkSession, source: str) -> DataFrame:
    """Compute each detector's alert volume, precision, recall and count of uniquely detected fraud."""
    feeds = Feeds(spark, source)
    alerts_by_feed = {
        "rule_alerts": feeds.rule_alerts,
        "comprehensive_alerts": feeds.comprehensive_alerts,
        "behavioral_anomalies": behavior.behavioral_anomalies(feeds.deliveries),
        "account_takeover": behavior.account_takeover(feeds.payments),
    }
    return backtest.evaluate_detectors(alerts_by_feed, feeds.payments, feeds.verdicts)


def fraud_model_training(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_from: str = "2025-04-08",
    model_name: str = "fraud_forest",
) -> DataFrame:
    """Train a classifier on labelled payments before ``test_from``, then score every payment.

    Saves the next model version under ``output/models/<model_name>``, then writes ``predictions`` and ``test_report``.
    """
    output = resolve_output_path(spark, output)
    model_dir = Folder(spark, f"{output}/models/{model_name}")
    version = max(map(int, model_dir.names()), default=0) + 1
    feeds = Feeds(spark, source)
    with scratch_scope():
        examples = materialize(
            training.with_label_and_split(feeds.features, feeds.verdicts, test_from)
        )
        training.train_model(examples).save(f"{model_dir.path}/{version}")
        scored = training.predict(
            PipelineModel.load(f"{model_dir.path}/{version}"), examples
        )
        predictions = publish(
            scored.drop("user_id", "event_time"), f"{output}/predictions"
        )

    is_flagged = col("fraud_probability") >= evaluation.ALERT_PROBABILITY
    report = classification_report(
        predictions.filter(col("split") == "test"), [], is_flagged, col("label")
    )
    versioned_report = report.select(
        lit(model_name).alias("model_name"), lit(version).alias("model_version"), "*"
    )
    publish(versioned_report, f"{output}/test_report")
    return predictions


def _read_predictions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "ml_predictions")
