"""Temporary views for querying input and derived tables with Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from txrisk.plans.catalog import JOBS
from txrisk.schemas import TABLE_SCHEMAS
from txrisk.sources.tables import read_table


def register_views(spark: SparkSession, source: str, names: Iterable[str]) -> None:
    """Register a temporary view for each input table or job in ``names``. Jobs that write their output run eagerly."""
    for name in names:
        df = (
            read_table(spark, source, name)
            if name in TABLE_SCHEMAS
            else JOBS[name](spark, source)
        )
        df.createOrReplaceTempView(name)
