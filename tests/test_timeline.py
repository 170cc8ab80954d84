"""Tests for window measures against brute-force reference results, with and without key skew."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.comparison import assert_same_rows
from txrisk.functions.clock import period_index
from txrisk.operators.measures import (
    LAST_NON_NULL,
    MAX,
    SUM,
    Lag,
    PreviousWindowAggregate,
    RunningAggregate,
    RunningDistinctCount,
    ExistsInRange,
    RangeFrame,
    TrailingAggregate,
)
from txrisk.operators.ranking import with_rank
from txrisk.operators.skew import (
    MAX_PARTS,
    MIN_ROWS_SETTING,
    PARTS_SETTING,
    salted_join,
    profile_keys,
)
from txrisk.operators.timeline import SLICE_COLUMN, with_measures

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def events():
    """Return (id, key, time, value, tag) rows sorted by time and id. One key has about half the rows; null is also a hot key."""
    rng = Random(3)
    keys = ["busy"] * 12 + [None] * 6 + [f"key {n}" for n in range(6)]
    rows = [
        (
            event_id,
            (
                rng.choice(keys)
                if event_id % 9
                else f"rare {event_id % 4}{event_id // 100}"
            ),
            rng.choice([rng.randrange(-60, 60), 7]),
            rng.choice([None, rng.randrange(-9, 10)]),
            rng.choice("abcd"),
        )
        for event_id in range(400)
    ]
    return sorted(rows, key=lambda row: (row[2], row[0]))


@pytest.fixture
def check(spark, events, any_skew):
    """Return a function that compares measure columns with ``compute_expected(row, same-key rows up to and including it, all same-key rows)``."""

    def assert_measures_match(measures, columns, compute_expected):
        events_df = spark.createDataFrame(
            events, "id int, key string, time bigint, value int, tag string"
        ).coalesce(2)
        expected_rows = []
        for row in events:
            peers = [other for other in events if other[1] == row[1]]
            expected_rows.append(
                (row[0], *compute_expected(row, peers[: peers.index(row) + 1], peers))
            )
        assert_same_rows(
            with_measures(events_df, ["key"], ORDER_COLUMNS, *measures).select(
                "id", *columns
            ),
            expected_rows,
        )

    return assert_measures_match


def values(rows):
    return [row[3] for row in rows if row[3] is not None]


def test_running_aggregates(check):
    value = col("value")
    measures = [
        RunningAggregate(SUM, {"total": value}, within=period_index("time", 25)),
        RunningAggregate(MAX, {"highest": value}),
        RunningAggregate(LAST_NON_NULL, {"known": value}),
    ]

    def compute_expected(row, frame_rows, _):
        window_values = values(
            other for other in frame_rows if other[2] // 25 == row[2] // 25
        )
        return (
            sum(window_values) if window_values else None,
            max(values(frame_rows), default=None),
            [None, *values(frame_rows)][-1],
        )

    check(measures, ["total", "highest", "known"], compute_expected)


def test_running_distinct_counts(check):
    measure = RunningDistinctCount({"tags": "tag", "times": "time"})
    check(
        [measure],
        ["tags", "times"],
        lambda _, frame_rows, __: [
            len({row[index] for row in frame_rows}) for index in (4, 2)
        ],
    )


def test_lag_spans_short_slices_and_preserves_nulls(check):
    def compute_expected(_, frame_rows, __):
        return [
            frame_rows[-offset][3] if len(frame_rows) >= offset else None
            for offset in (2, 3, 4)
        ]

    check(
        [Lag(col("value"), ["one", "two", "three"])],
        ["one", "two", "three"],
        compute_expected,
    )


def test_previous_window_aggregates_are_null_after_gap(check):
    def compute_expected(row, _, peers):
        previous_window_rows = [
            other for other in peers if other[2] // 5 == row[2] // 5 - 1
        ]
        return len(previous_window_rows) or None, max(
            values(previous_window_rows), default=None
        )

    aggregates = {"rows": count("*"), "highest": F.max("value")}
    check(
        [PreviousWindowAggregate(aggregates, period_index("time", 5))],
        list(aggregates),
        compute_expected,
    )


def filter_peers_by_age(row, peers, min_age, max_age):
    return [other for other in peers if min_age <= row[2] - other[2] <= max_age]


@pytest.mark.parametrize("min_rows", [4, 140], ids=["dense", "sparse"])
def test_trailing_sums_and_distinct_counts(spark, check, configure, min_rows):
    """With the higher ``min_rows`` threshold, the dominant key is still hot but none of its time buckets are."""
    if spark.conf.get(MIN_ROWS_SETTING, None):
        configure({MIN_ROWS_SETTING: min_rows})
    sums = {
        "total": RangeFrame(col("value"), 10),
        "older": RangeFrame(lit(1), 8, until=3),
    }

    def compute_expected(row, _, peers):
        distinct_tag_counts = [
            len({other[4] for other in filter_peers_by_age(row, peers, 0, lookback)})
            for lookback in (1, 4)
        ]
        return (
            sum(values(filter_peers_by_age(row, peers, 0, 10))),
            len(filter_peers_by_age(row, peers, 3, 8)),
            *distinct_tag_counts,
        )

    check(
        [TrailingAggregate("time", sums, {"near": ("tag", 1), "far": ("tag", 4)})],
        [*sums, "near", "far"],
        compute_expected,
    )


def test_exists_in_range(check):
    measures = [
        ExistsInRange({"large": col("value") > 6}, "time", back=9, until=1),
        ExistsInRange({"same_tag": lit(True)}, "time", back=6, until=3, per=col("tag")),
    ]

    def compute_expected(row, _, peers):
        has_large_value = any(
            value > 6 for value in values(filter_peers_by_age(row, peers, 1, 9))
        )
        return has_large_value, any(
            other[4] == row[4] for other in filter_peers_by_age(row, peers, 3, 6)
        )

    check(measures, ["large", "same_tag"], compute_expected)


class SliceNumber:
    """Test measure that exposes the slice assigned to each row."""

    def whole(self, df, keys, order):
        return df.withColumn("piece", lit(0))

    def sliced(self, df, base, order):
        return df.withColumn("piece", col(SLICE_COLUMN))


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame where a third of the rows have key 0 and all rows share one timestamp."""
    configure({MIN_ROWS_SETTING: 1000, PARTS_SETTING: 16})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500 + 1)
    return spark.range(60_000).select("id", key.alias("key"), lit(5).alias("time"))


def test_only_dominant_key_is_hot(skewed):
    key_profile, id_profile = profile_keys(skewed, ["key"], ["id"], identity=["id"])
    assert_same_rows(
        skewed.filter(key_profile.is_hot()).select("key").distinct(), [(0,)]
    )
    assert not id_profile.hot_hashes


def test_hot_key_with_identical_timestamps_is_split_into_slices(skewed):
    slice_sizes_df = (
        with_measures(skewed, ["key"], ORDER_COLUMNS, SliceNumber())
        .groupBy("key", "piece")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 16


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 8,
        },
    )
    lookup_df = spark.range(400).select(
        col("id").alias("key"), (col("id") + 1).alias("attribute")
    )
    [key_profile] = profile_keys(skewed, ["key"], identity=["id"])
    joined_df = salted_join(skewed, lookup_df, key_profile, "id")
    assert_same_rows(
        joined_df.groupBy("key", "attribute").count(),
        skewed.join(lookup_df, "key", "left").groupBy("key", "attribute").count(),
    )
    key_partitions = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .distinct()
        .toArrow()
        .to_pylist()
    )
    assert sum(row["key"] == 0 for row in key_partitions) > 4


def test_rank_breaks_ties_by_name_with_nulls_last(spark):
    counts_df = spark.createDataFrame(
        [(None, 2), ("b", 2), ("a", 1), ("B", 2), ("é", 2), ("z", 9)],
        "name string, n bigint",
    )
    ranked_df = with_rank(counts_df, "n", ["name"]).select("name", "position")
    assert_same_rows(
        ranked_df, [("z", 1), ("B", 2), ("b", 3), ("é", 4), (None, 5), ("a", 6)]
    )


def test_query_planning_stays_fast_with_max_splits(spark, configure):
    configure({PARTS_SETTING: MAX_PARTS})
    ranked_df = with_rank(spark.range(100_000).withColumn("n", lit(1)), "n", ["id"])
    assert ranked_df.filter("position != id + 1").isEmpty()
