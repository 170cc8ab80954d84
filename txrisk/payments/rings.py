"""Fraud ring detection based on devices and IP addresses shared between users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    sort_array,
)

from txrisk.functions.clock import HOUR, tumbling_window, truncate_to_second
from txrisk.functions.numbers import sum_amounts
from txrisk.operators import graph
from txrisk.operators.skew import salted_join, profile_keys
from txrisk.payments.columns import PAYMENT_ID
from txrisk.storage.scratch import materialize

RING_MIN_USERS = 3
HIGH_THREAT_LEVELS = ("HIGH", "CRITICAL")

LINK_KEY = ["link_type", "link_value"]

_LINK_COLUMN_BY_TYPE = {"device": "device_id", "ip": "ip_address"}


def detect_hourly_rings(
    payments: DataFrame, min_users: int = RING_MIN_USERS
) -> DataFrame:
    """Find devices and IP addresses used by at least ``min_users`` users within the same UTC hour."""
    return rings_of_links(explode_payment_links(payments), min_users)


def explode_payment_links(payments: DataFrame) -> DataFrame:
    """Explode each payment into one row for its IP address and one for its device, skipping nulls."""
    link_map = create_map(
        *(
            arg
            for link_type, column in _LINK_COLUMN_BY_TYPE.items()
            for arg in (lit(link_type), column)
        )
    )
    links = payments.select(
        PAYMENT_ID,
        "user_id",
        "amount",
        "created_at",
        explode(link_map).alias(*LINK_KEY),
    )
    return links.filter(col("link_value").isNotNull())


def rings_of_links(links: DataFrame, min_users: int = RING_MIN_USERS) -> DataFrame:
    """Detect rings as in :func:`detect_hourly_rings`, given the output of :func:`explode_payment_links`."""
    per_user = links.groupBy(
        *LINK_KEY, *tumbling_window("created_at", HOUR), "user_id"
    ).agg(
        count("*").alias("payments"),
        F.sum("amount").alias("amount"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    return (
        per_user.groupBy(*LINK_KEY, "window_start", "window_end")
        .agg(
            count("*").alias("unique_users"),
            sort_array(collect_list("user_id")).alias("user_list"),
            F.sum("payments").alias("total_transactions"),
            sum_amounts().alias("total_amount"),
            truncate_to_second(F.min("first")).alias("first_seen"),
            truncate_to_second(F.max("last")).alias("last_seen"),
            lit("FRAUD_RING").alias("pattern_type"),
        )
        .filter(col("unique_users") >= min_users)
    )


def find_ring_components(
    payments: DataFrame, min_users: int = RING_MIN_USERS
) -> DataFrame:
    """Return the members of connected components with at least ``min_users`` users in the all-time shared-device graph."""
    shared_devices = _find_shared_devices(payments)
    user_totals = payments.groupBy(col("user_id").alias("member")).agg(
        F.sum("amount").alias("amount")
    )
    # Attribute each shared device to its lowest user ID so that it is counted only once.
    device_counts = (
        shared_devices.filter(col("member") == col("hub"))
        .groupBy("member")
        .agg(count("*").alias("devices"))
    )
    members = materialize(
        graph.find_connected_components(shared_devices)
        .join(user_totals, "member")
        .join(device_counts, "member", "left")
    )
    rings = members.groupBy("component").agg(
        F.min("member").alias("ring_id"),
        count("*").alias("ring_size"),
        F.sum("devices").alias("shared_devices"),
        sum_amounts().alias("ring_amount"),
    )
    [key_profile] = profile_keys(members, ["component"], identity=["member"])
    return salted_join(
        members,
        rings.filter(col("ring_size") >= min_users),
        key_profile,
        "member",
        how="inner",
    ).select(
        col("member").alias("user_id"),
        "ring_id",
        "ring_size",
        "shared_devices",
        "ring_amount",
    )


def compute_link_distance(payments: DataFrame, threat_matches: DataFrame) -> DataFrame:
    """Compute the shared-device hop count from each user to the nearest user who paid from a high-threat IP address."""
    suspects = threat_matches.filter(col("threat_level").isin(*HIGH_THREAT_LEVELS))
    distances = graph.compute_shortest_distances(
        _find_shared_devices(payments), suspects.select(col("user_id").alias("member"))
    )
    return distances.select(
        col("member").alias("user_id"), "hops", col("source").alias("nearest_suspect")
    )


def _find_shared_devices(payments: DataFrame) -> DataFrame:
    memberships = payments.select(
        col("user_id").alias("member"), col("device_id").alias("group")
    )
    return graph.find_shared_memberships(memberships)
