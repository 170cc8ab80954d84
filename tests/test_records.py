"""Tests for record transforms and column helpers."""

import statistics
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.builders import make_dataframe, make_order, prediction
from tests.comparison import assert_same_rows
from txrisk.functions import clock
from txrisk.functions.numbers import Moments
from txrisk.operators.records import (
    flatten_structs,
    from_messages,
    rename_fields,
    route_topic,
    to_messages,
)


def test_flatten_structs_recurses_and_rejects_name_collisions(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('b', named_struct('c', 2), 'd', cast(NULL AS struct<e: int>)) AS a"
    )
    flat_df = flatten_structs(nested_df)
    assert flat_df.columns == ["id", "a_b_c", "a_d_e"]
    assert_same_rows(flat_df, [(1, 2, None)])
    with pytest.raises(ValueError, match="a_b_c"):
        flatten_structs(nested_df.withColumn("a_b_c", lit(0)))


def test_route_topic_requires_full_match_and_replaces_once(spark):
    topics_df = spark.sql(
        "SELECT explode(array('fraud-scores', 'no-fraud-here')) AS topic"
    )
    routed_df = topics_df.select(
        route_topic(col("topic"), "fraud-(.*)|other", "risk-$1"),
        route_topic(col("topic"), ".*", "db-$0"),
    )
    assert_same_rows(
        routed_df,
        [("risk-scores", "db-fraud-scores"), ("no-fraud-here", "db-no-fraud-here")],
    )


def test_rename_fields_drops_excluded_fields_first(spark):
    assert rename_fields(
        spark.sql("SELECT 1 AS a, 2 AS b"), {"a": "b"}, ["b"]
    ).first().asDict() == {"b": 1}


def test_message_serialization_round_trip(spark):
    orders_df = make_dataframe(
        spark,
        "order_events",
        [make_order(1, city='Ä"\n'), make_order(2, None, None, address=None)],
    )
    predictions_df = make_dataframe(
        spark,
        "ml_predictions",
        [prediction(1, 0.1 + 0.2, at=0.001, feature_importance={"a": 1e-9})],
    )
    for df in (orders_df, predictions_df):
        assert_same_rows(from_messages(to_messages(df, df.columns[0]), df.schema), df)


@pytest.mark.parametrize(
    ("text", "hour", "weekday"),
    [
        ("2025-03-09T02:30:09.120", 2, 1),
        ("1969-12-31T23:59:59.999", 23, 4),
        ("2024-02-29T00:00:00.000", 0, 5),
    ],
)
def test_datetime_helpers_use_utc(spark, text, hour, weekday):
    millis = lit(clock.epoch_millis(text))
    date_parts_df = spark.range(1).select(
        clock.format_iso_timestamp(millis),
        clock.hour_of_day(millis),
        clock.day_of_week(millis),
    )
    assert_same_rows(date_parts_df, [(text, hour, weekday)])


@pytest.mark.parametrize(
    "amounts",
    [["9999999999999.99", "9999999999999.98", "9999999999999.96"], ["-0.10"] * 7],
)
def test_sample_stddev_preserves_precision(spark, amounts):
    amounts_df = spark.range(1).select(
        explode(lit(amounts).cast("array<decimal(15,2)>")).alias("amount")
    )
    stddev_df = amounts_df.agg(*Moments.aggregates(col("amount"), "m")).select(
        Moments.named("m").sample_deviation()
    )
    assert stddev_df.first()[0] == pytest.approx(
        float(statistics.stdev(map(Decimal, amounts))), rel=1e-12, abs=0
    )
