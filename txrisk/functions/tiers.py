"""CASE WHEN expressions for threshold tiers. The first matching tier applies, and null matches no tier."""

import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from txrisk.functions.columns import to_column

Tiers = Sequence[tuple[float, Any]]


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the result of the first ``(condition, result)`` pair whose condition is true."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def tier_above(value: Column | str, tiers: Tiers, otherwise: Any = None) -> Column:
    """Return the result of the first tier where ``value > threshold``."""
    return _match_tier(operator.gt, value, tiers, otherwise)


def at_least(value: Column | str, tiers: Tiers, otherwise: Any = None) -> Column:
    """Return the result of the first tier where ``value >= threshold``."""
    return _match_tier(operator.ge, value, tiers, otherwise)


def tier_below(value: Column | str, tiers: Tiers, otherwise: Any = None) -> Column:
    """Return the result of the first tier where ``value < threshold``."""
    return _match_tier(operator.lt, value, tiers, otherwise)


def _match_tier(
    op: Callable[[Column, float], Column],
    value: Column | str,
    tiers: Tiers,
    otherwise: Any,
) -> Column:
    value = to_column(value)
    return first_match(
        ((op(value, threshold), result) for threshold, result in tiers), otherwise
    )
