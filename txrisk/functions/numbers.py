"""Numeric helpers: finite values, exact monetary totals, and mean and standard deviation from exact sums."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, sqrt, try_divide, when

from txrisk.functions.columns import to_column
from txrisk.schemas import MONEY_TOTAL_TYPE


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, to_column(value))


def sum_amounts(amount: Column | str = "amount") -> Column:
    """Return an aggregate expression for the exact sum of ``amount``."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


class Moments(NamedTuple):
    """The count, sum and sum of squares of amounts in integer cents.

    All three are exact, so results do not depend on the order in which partial aggregates are merged, and
    identical amounts have a standard deviation of exactly 0.
    """

    size: Column
    cents: Column
    squares: Column

    @classmethod
    def terms(cls, amount: Column, prefix: str) -> dict[str, Column]:
        """Return the per-row term of each moment, keyed by its aggregate column name."""
        cents = (amount * 100).cast("decimal(15,0)")
        return {
            f"{prefix}_size": lit(1),
            f"{prefix}_cents": cents,
            f"{prefix}_squares": cents * cents,
        }

    @classmethod
    def aggregates(cls, amount: Column, prefix: str) -> list[Column]:
        """Return expressions that sum :meth:`terms`, for use in ``agg``."""
        return [
            F.sum(term).alias(name) for name, term in cls.terms(amount, prefix).items()
        ]

    @classmethod
    def named(cls, prefix: str) -> "Moments":
        """Build moments from the aggregated :meth:`terms` columns with the given ``prefix``."""
        return cls(*(col(f"{prefix}_{name}") for name in cls._fields))

    def mean(self) -> Column:
        """Return the mean amount."""
        return self.cents.cast("double") / (self.size * 100)

    def population_deviation(self) -> Column:
        """Return the population standard deviation (divisor n)."""
        return sqrt(self._squared_deviations() / self.size) / 100

    def sample_deviation(self) -> Column:
        """Return the sample standard deviation (divisor n - 1), or null for a single amount."""
        return sqrt(try_divide(self._squared_deviations(), self.size - 1)) / 100

    def _squared_deviations(self) -> Column:
        # Centre on the truncated mean in decimal arithmetic, so only small terms are cast to double.
        mean_cents = integer_divide(self.cents, self.size)
        remainder = self.cents % self.size
        centred_squares = self.squares - mean_cents * (self.cents + remainder)
        return (
            centred_squares.cast("double")
            - F.pow(remainder.cast("double"), 2) / self.size
        )
