"""Retention policies for archiving or deleting expired rows."""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_millis, when

from txrisk.functions.clock import DAY, epoch_millis, utc_date
from txrisk.storage.outputs import (
    SUPERSEDED_DIR,
    IncompleteDeletionError,
    publish,
    union_superseded,
)
from txrisk.storage.table import Table


class RetentionPolicy(NamedTuple):
    """A retention period in 24-hour days, and the action to apply to expired rows."""

    days: int
    action: Literal["archive", "delete"]


class RetentionDataset(NamedTuple):
    """A dataset subject to retention, with its record key and timestamp column."""

    rows: DataFrame
    key: str
    time: Column


# The platform's default retention policies.
DEFAULT_POLICIES: Mapping[str, RetentionPolicy] = {
    "transactions": RetentionPolicy(2555, "archive"),
    "alerts": RetentionPolicy(2555, "archive"),
    "scores": RetentionPolicy(365, "archive"),
    "predictions": RetentionPolicy(365, "delete"),
}


def apply_retention_policy(
    dataset: RetentionDataset, policy: RetentionPolicy, as_of: str, output: str
) -> DataFrame:
    """Write the ``kept``, ``archive`` and ``report`` tables under ``output``, and return the report.

    The archive is cumulative, so records archived by earlier runs remain. The input dataset is not modified.
    Superseded outputs are never removed, so :class:`IncompleteDeletionError` is raised if one still contains rows
    that must be deleted.
    """
    if policy.action not in ("archive", "delete"):
        raise ValueError(f"Unknown retention action {policy.action}.")
    millis = unix_millis(dataset.time)
    is_expired = (millis < epoch_millis(as_of) - policy.days * DAY).eqNullSafe(True)
    action = when(is_expired, policy.action).otherwise("keep")
    df = dataset.rows
    if policy.action == "archive":
        # Upsert by key: all incoming rows for a key, including duplicates, replace its previously archived rows.
        Table(df.sparkSession, f"{output}/archive").merge(
            df.filter(is_expired), [dataset.key], lambda _, new_df: new_df
        )
    retained_df = publish(df.filter(~is_expired), f"{output}/kept")
    if (
        policy.action == "delete"
        and not union_superseded(retained_df, f"{output}/kept")
        .filter(is_expired)
        .isEmpty()
    ):
        raise IncompleteDeletionError(
            f"Expired rows remain in {output}/kept/{SUPERSEDED_DIR}. Remove that folder and sweep again."
        )
    report_df = df.groupBy(
        action.alias("action"), utc_date(millis).alias("record_date")
    ).agg(
        count("*").alias("row_count"),
        F.min(dataset.time).alias("oldest"),
        F.max(dataset.time).alias("newest"),
    )
    return publish(report_df, f"{output}/report")
