"""Tests that partition sizes stay bounded as input grows and wide rows are not shuffled unnecessarily."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, floor, spark_partition_id

from tests.builders import (
    write_source_tables,
    make_payment,
    prediction,
    make_profile_change,
)
from tests.comparison import assert_matches_reference, assert_same_rows
from txrisk.functions.clock import SECOND
from txrisk.models.training import with_label_and_split
from txrisk.operators.sieve import prefilter_by_keys
from txrisk.operators.sizing import TASK_BYTES_SETTING
from txrisk.operators.skew import MIN_ROWS_SETTING, profile_keys
from txrisk.payments import jobs
from txrisk.payments.feeds import Feeds
from txrisk.payments.rule_alerts import rule_alerts
from txrisk.storage.parallel import repartition_for_write, is_partitioned_for_write
from txrisk.storage.table import Table


def generate_tables(num_payments: int) -> dict[str, list[dict]]:
    """Generate source tables with ``num_payments`` payments, four per user. Cards, devices and addresses are synthetic."""
    num_users = num_payments // 4
    return {
        "transactions_raw": [
            make_payment(
                n,
                n * 10 * SECOND,
                n,
                user_id=n % num_users,
                card_last_four=f"{n % 7:04d}",
                device_id=f"d{n % num_users}",
            )
            for n in range(num_payments)
        ],
        "ml_predictions": [
            prediction(n, 0.8, n * 10 * SECOND) for n in range(0, num_payments, 10)
        ],
        "profile_changes": [
            make_profile_change(user_id, user_id, risk_score=user_id % 100)
            for user_id in range(num_users)
        ],
        "device_fingerprints": [
            {"log_offset": n, "device_id": f"d{n}", "is_vpn": n % 9 == 0}
            for n in range(num_users)
        ],
        "fraud_intel": [
            {"log_offset": 1, "indicator_value": "192.0.2.1", "threat_level": "LOW"}
        ],
        "fraud_labels": [
            {"label_id": n, "transaction_id": n, "is_fraud": n % 2 == 0}
            for n in range(0, num_payments, 5)
        ],
    }


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return [
        write_source_tables(tmp_path_factory.mktemp("scale"), **generate_tables(size))
        for size in (2000, 8000)
    ]


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({TASK_BYTES_SETTING: 16_384, "spark.sql.autoBroadcastJoinThreshold": -1})


def max_partition_rows(df) -> int:
    return max(
        Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def assert_partition_size_bounded(build_df, sources):
    """Assert that the largest partition less than doubles when the input quadruples."""
    small_input_max, large_input_max = (
        max_partition_rows(build_df(source)) for source in sources
    )
    assert large_input_max < 2 * small_input_max


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    ]


@pytest.fixture
def writes(monkeypatch):
    """Record the :func:`get_shuffle_columns` result for each Parquet write, keyed by output path."""
    shuffles_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        shuffles_by_path[path] = get_shuffle_columns(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffles_by_path


def test_feature_partition_size_is_bounded(spark, sources):
    assert_partition_size_bounded(lambda source: Feeds(spark, source).features, sources)
    assert_matches_reference(
        Feeds(spark, sources[0]).features, "ml_features", sources[0]
    )


def test_labeling_partition_size_is_bounded(spark, sources):
    def build_labeled_examples(source):
        feeds = Feeds(spark, source)
        return with_label_and_split(feeds.features, feeds.verdicts, "2025-04-08")

    assert_partition_size_bounded(build_labeled_examples, sources)


def test_velocity_partition_size_is_bounded(spark, sources):
    assert_partition_size_bounded(
        lambda source: jobs.velocity_analysis(spark, source), sources
    )
    assert_matches_reference(
        jobs.velocity_analysis(spark, sources[0]), "velocity_analysis", sources[0]
    )


def test_key_exceeding_task_size_is_hot_even_with_few_shuffle_partitions(
    spark, sources, configure
):
    configure({MIN_ROWS_SETTING: 64})
    [card_profile] = profile_keys(
        Feeds(spark, sources[1]).deliveries,
        ["card_last_four"],
        identity=["transaction_id"],
    )
    assert len(card_profile.hot_hashes) == 7


def test_baseline_partition_size_is_bounded(spark, sources):
    assert_partition_size_bounded(
        lambda source: jobs.behavior_baseline(spark, source), sources
    )


def test_baseline_deduplicates_payments_and_normalizes_negative_zero(
    spark, tmp_path, any_skew
):
    payments = [
        make_payment(n, latitude=lat, longitude=1.0)
        for n, lat in enumerate([0.0, -0.0, -0.04, 0.05, None])
    ]
    baseline_df = jobs.behavior_baseline(
        spark, write_source_tables(tmp_path, transactions_raw=payments * 2)
    )
    assert_same_rows(
        baseline_df.select(
            "total_transactions", "unique_locations", "unique_payment_methods"
        ),
        [(5, 2, 0)],
    )


def test_alert_feeds_do_not_shuffle_intermediate_measures(spark, sources):
    feeds = Feeds(spark, sources[0])
    payment_shuffles = [
        columns
        for columns in get_shuffle_columns(feeds.rule_alerts)
        if "transaction_id" in columns
    ]
    assert not set.union(*payment_shuffles) & {
        "speed_kmh",
        "txn_count_5m",
        "user_risk_score",
        "is_vpn",
    }
    assert (
        sum(
            "created_at" in columns
            for columns in get_shuffle_columns(feeds.comprehensive_alerts)
        )
        == 1
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 8000, 100).select(col("id").cast("int"))
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(8000), col("id") == 7, id=keys_df
        ).collect()
    }
    assert retained_ids >= {7, *range(0, 8000, 100)} and len(retained_ids) < 90


def test_write_partition_size_is_bounded(spark, sources):
    assert_partition_size_bounded(
        lambda source: repartition_for_write(
            Feeds(spark, source).deliveries, "created_at"
        ),
        sources,
    )


def test_is_partitioned_for_write_requires_few_files_and_small_partitions(spark):
    df = spark.range(8000, numPartitions=8)
    range_bucket = floor(col("id") / 100)
    assert is_partitioned_for_write(df, range_bucket)
    assert not is_partitioned_for_write(df, col("id") % 80)
    assert not is_partitioned_for_write(df.distinct(), range_bucket)
    assert not is_partitioned_for_write(
        spark.range(2_000_000, numPartitions=1), range_bucket
    )


def test_append_shuffles_only_when_input_is_not_clustered(spark, tmp_path, writes):
    df = spark.range(8000, numPartitions=8)
    for name, partition_expr in {
        "together": "id div 1000",
        "scattered": "id % 8",
    }.items():
        assert_same_rows(
            Table(spark, tmp_path / name).append(df, by=partition_expr).read(), df
        )
    assert [len(shuffles) for shuffles in writes.values()] == [0, 1]
