"""Helpers for operators implemented with native column expressions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)
