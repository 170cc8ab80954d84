"""Global ranking and top-k previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txrisk.operators.measures import SUM, RunningAggregate
from txrisk.operators.timeline import with_global_measures


def with_rank(df: DataFrame, count_column: str, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``position``, ordered by ``count_column`` descending, then by the unique ``keys`` with nulls last."""
    sort_columns = {"_fewer": -col(count_column)}
    for name in keys:
        sort_columns |= {f"_no_{name}": col(name).isNull(), f"_{name}": col(name)}
    ranked_df = with_global_measures(
        df.withColumns(sort_columns),
        list(sort_columns),
        RunningAggregate(SUM, {"position": lit(1)}),
    )
    return ranked_df.select(*df.columns, "position")


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``. Runs as a top-k, which is repeatable and avoids a full sort."""
    return df.orderBy(*order_by).limit(limit)
