"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so that the optimizer does not inline it into downstream expressions."""
    return explode(array(expr))
