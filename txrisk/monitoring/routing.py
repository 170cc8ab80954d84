"""Group firing alerts into incidents and route notifications to receivers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from txrisk.functions.tiers import first_match
from txrisk.monitoring.series import label

_ALERT_GROUP_KEY = ["alert_name", "cluster", "service"]


@dataclass(frozen=True)
class RoutingPolicy:
    """Receivers, notification timing and inhibition: the ``silencing`` severity mutes ``silenced`` within a group."""

    receivers: Mapping[str, str] = field(
        default_factory=lambda: {
            "critical": "critical-alerts",
            "high": "high-alerts",
            "medium": "medium-alerts",
        }
    )
    default_receiver: str = "default"
    wait_seconds: int = 10
    repeat_seconds: int = 12 * 3_600
    silencing: str = "critical"
    silenced: str = "medium"


def build_notifications(
    episodes: DataFrame, policy: RoutingPolicy = RoutingPolicy()
) -> DataFrame:
    """Return one row per incident notification. An incident lasts while any series in an alert group is firing.

    Episodes are first reduced to the timestamps at which a group's firing series count changes.
    """
    route_key = [*_ALERT_GROUP_KEY, "receiver"]
    changed_at = col("at")
    firing_count = col("firing_series")
    ascending_window = Window.partitionBy(*route_key).orderBy("at")
    descending_window = Window.partitionBy(*route_key).orderBy(desc("at"))
    firing_intervals = (
        _count_firing_series(episodes, policy)
        .withColumns(
            {
                "opens": lag(firing_count, 1, 0).over(ascending_window) == 0,
                "until": lead("at").over(ascending_window),
            }
        )
        .withColumn(
            "start", F.max(when(col("opens"), changed_at)).over(ascending_window)
        )
        .withColumn(
            "end", F.min(when(firing_count == 0, changed_at)).over(descending_window)
        )
        .filter(firing_count > 0)
    )
    first_notification_at = col("start") + policy.wait_seconds

    def count_notifications_before(time_col: str) -> Column:
        return greatest(
            ceil((col(time_col) - first_notification_at) / policy.repeat_seconds),
            lit(0),
        )

    start_index = count_notifications_before("at")
    stop_index = count_notifications_before("until")
    notifications = firing_intervals.filter(start_index < stop_index).withColumn(
        "repeat_number", explode(sequence(start_index, stop_index - 1))
    )
    return notifications.select(
        *route_key,
        timestamp_seconds("start").alias("incident_start"),
        timestamp_seconds("end").alias("incident_end"),
        timestamp_seconds(
            first_notification_at + col("repeat_number") * policy.repeat_seconds
        ).alias("notified_at"),
        col("repeat_number").cast("int"),
        "firing_series",
    )


def _count_firing_series(episodes: DataFrame, policy: RoutingPolicy) -> DataFrame:
    """Count the uninhibited firing series per receiver at each timestamp (``at``) when an alert group changes."""
    severity = col("severity")
    routes = [(severity == level, name) for level, name in policy.receivers.items()]
    receiver = first_match(routes, policy.default_receiver)
    receiver_names = sorted({*policy.receivers.values(), policy.default_receiver})
    count_conditions = {"silencing": severity == policy.silencing}
    for index, name in enumerate(receiver_names):
        count_conditions[f"loud_{index}"] = (receiver == name) & (
            severity != policy.silenced
        )
        count_conditions[f"quiet_{index}"] = (receiver == name) & (
            severity == policy.silenced
        )

    deltas = create_map(
        unix_seconds("firing_at"), lit(1), unix_seconds("resolved_at"), lit(-1)
    )
    changes = (
        episodes.withColumns({name: label(name) for name in ("cluster", "service")})
        .select(*_ALERT_GROUP_KEY, severity, explode(deltas).alias("at", "step"))
        .groupBy(*_ALERT_GROUP_KEY, "at")
        .agg(
            *(
                F.sum(when(condition, col("step")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    cumulative_window = Window.partitionBy(*_ALERT_GROUP_KEY).orderBy("at")
    active_counts = changes.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_conditions}
    )

    def build_receiver_struct(index: int, name: str) -> Column:
        uninhibited_count = when(
            col("silencing") == 0, col(f"quiet_{index}")
        ).otherwise(0)
        return struct(
            lit(name).alias("receiver"),
            (col(f"loud_{index}") + uninhibited_count).alias("firing_series"),
        )

    return active_counts.select(
        *_ALERT_GROUP_KEY,
        "at",
        inline(array(*starmap(build_receiver_struct, enumerate(receiver_names)))),
    )
