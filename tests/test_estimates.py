"""Tests for jobs with approximate results: compare sketches with exact values and evaluate the classifier on held-out payments."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.builders import write_source_tables, make_payment
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from txrisk.functions.clock import DAY
from txrisk.models import jobs, training
from txrisk.payments.feeds import Feeds
from txrisk.payments.jobs import approx_daily_reach
from txrisk.specifications import load_specification


@pytest.fixture(scope="module")
def source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["source", "awkward_source"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_daily_reach_is_within_tolerance_of_exact_counts(spark, any_source):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_daily_reach(spark, any_source))
    }
    exact_counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            run_sql(load_specification("exact_daily_reach"), any_source)
        )
    }
    assert estimates == {
        group_key: pytest.approx(counts, rel=0.05, abs=3)
        for group_key, counts in exact_counts.items()
    }


def test_approx_latency_percentiles_are_within_rank_error_bound(spark, any_source):
    latencies = defaultdict(list)
    for _, model_name, version, predicted_at, latency in collect_sorted_rows(
        run_sql(load_specification("latency_observations"), any_source)
    ):
        latencies[model_name, version, predicted_at.date()].append(latency)
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            jobs.approx_latency_percentiles(spark, any_source)
        )
    }
    assert estimates.keys() == latencies.keys()
    for group_key, (count, *percentiles, max_latency) in estimates.items():
        sorted_latencies = sorted(latencies[group_key])
        assert (count, max_latency) == (len(sorted_latencies), sorted_latencies[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(sorted_latencies, value) + 1,
                bisect_right(sorted_latencies, value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


@pytest.fixture(scope="module")
def trained(spark, source, tmp_path_factory):
    output = tmp_path_factory.mktemp("model")
    return output, jobs.fraud_model_training(spark, source, output)


def test_classifier_meets_auc_threshold_on_test_split(spark, trained):
    output, predictions_df = trained
    test_rows = collect_sorted_rows(
        predictions_df.filter("split = 'test'").select("label", "fraud_probability")
    )
    fraud_scores, non_fraud_scores = (
        [probability for label, probability in test_rows if label is is_fraud]
        for is_fraud in (True, False)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in fraud_scores
        for negative in non_fraud_scores
    )
    assert u_statistic / (len(fraud_scores) * len(non_fraud_scores)) >= 0.85
    assert (
        predictions_df.filter("fraud_probability BETWEEN 0 AND 1").count()
        == predictions_df.count()
    )
    report = spark.read.parquet(f"{output}/test_report").first()
    assert (report.model_version, report.recall) == (
        1,
        sum(score >= 0.7 for score in fraud_scores) / len(fraud_scores),
    )
    assert PipelineModel.load(f"{output}/models/fraud_forest/1").stages


def test_held_out_labels_do_not_leak_into_training(spark, source, trained):
    feeds = Feeds(spark, source)
    examples_df = training.with_label_and_split(
        feeds.features, feeds.verdicts, "2025-04-08"
    )
    flipped_df = examples_df.withColumn(
        "label", col("label") != (col("split") == "test")
    ).repartition(5)
    rescored_df = training.predict(training.train_model(flipped_df), flipped_df)
    assert_same_rows(
        *(
            df.select("transaction_id", "fraud_probability")
            for df in (rescored_df, trained[1])
        )
    )


def test_single_class_training_falls_back_to_base_rate(spark, tmp_path):
    labels = [
        {"label_id": 1, "transaction_id": 1, "is_fraud": True},
        {"label_id": 2, "transaction_id": 2, "is_fraud": False},
    ]
    payments = [make_payment(1), make_payment(2, 30 * DAY), make_payment(3)]
    source = write_source_tables(
        tmp_path, transactions_raw=payments, profile_changes=[], fraud_labels=labels
    )
    expected = [
        (1, "train", True, 1.0),
        (2, "test", False, 1.0),
        (3, "unlabelled", None, 1.0),
    ]
    assert_same_rows(jobs.fraud_model_training(spark, source), expected)
