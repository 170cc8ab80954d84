"""Latest-value and point-in-time lookups over change logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from txrisk.operators.measures import LAST_NON_NULL, RunningAggregate
from txrisk.operators.timeline import with_measures


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], sequence_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``sequence_by`` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), sequence_by).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def get_latest_values(
    changes: DataFrame,
    key: str,
    sequence_by: str,
    columns: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """For each non-null key, return each column's non-null value with the highest ``sequence_by``.

    Each value's sequence number is returned in ``<column>_seq``, so a previous result can be passed as
    ``existing_df`` to upsert further changes in any order.
    """
    versions = changes.filter(col(key).isNotNull()).select(
        key,
        *columns,
        *(
            when(col(name).isNotNull(), col(sequence_by)).alias(f"{name}_seq")
            for name in columns
        ),
    )
    if existing_df is not None:
        versions = versions.unionByName(existing_df)
    return versions.groupBy(key).agg(
        *(max_by(name, f"{name}_seq").alias(name) for name in columns),
        *(F.max(f"{name}_seq").alias(f"{name}_seq") for name in columns),
    )


def as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_order: tuple[str, str],
    version_order: tuple[str, str],
) -> DataFrame:
    """Join each fact to the last non-null value of every version column at or before the fact's time.

    Each order tuple names a time column and a unique tie-breaker. The result also includes the latest matching version's
    time. Facts and versions are unioned and forward-filled per key, which avoids joining each fact to every version.
    """
    fact_time, fact_id = fact_order
    version_time, version_id = version_order
    value_columns = [name for name in versions.columns if name not in (key, version_id)]
    version_events = versions.filter(
        col(key).isNotNull() & col(version_time).isNotNull()
    ).select(
        key,
        struct(*value_columns).alias("_version"),
        col(version_time).alias("_time"),
        lit(False).alias("_is_fact"),
        col(version_id).alias("_id"),
    )
    # A fact with a null key matches nothing, so give it its own window partition.
    null_key_salt = when(col(key).isNull(), col(fact_id))
    events = facts.withColumns(
        {
            "_alone": null_key_salt,
            "_time": col(fact_time),
            "_is_fact": lit(True),
            "_id": col(fact_id),
        }
    ).unionByName(version_events, allowMissingColumns=True)
    forward_fill = RunningAggregate(
        LAST_NON_NULL, {name: col("_version")[name] for name in value_columns}
    )
    filled_df = with_measures(
        events, [key, "_alone"], ["_time", "_is_fact", "_id"], forward_fill
    )
    return filled_df.filter("_is_fact").select(*facts.columns, *value_columns)
