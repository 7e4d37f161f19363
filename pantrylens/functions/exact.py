"""Exact decimal rounding, with ties rounded away from zero (HALF_UP).

Published figures are decimals, which doubles only approximate, so floating-point error can push an
exact tie in either direction. Decimal arithmetic avoids this but is much slower. Each formula is
therefore evaluated in doubles, then re-evaluated in decimals only for rows whose result is close
to a tie.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Unrounded differences below this tolerance are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class Arithmetic:
    """Numeric types for evaluating a formula, so one definition covers doubles and decimals."""

    real_type: str
    whole_type: str
    constant_type: type

    def real(self, value: Column | str) -> Column:
        """Cast a fractional value, such as a rate, to ``real_type``."""
        return as_column(value).try_cast(self.real_type)

    def whole(self, value: Column | str) -> Column:
        """Cast an integer value, such as a count, to ``whole_type``."""
        return as_column(value).try_cast(self.whole_type)

    def constant(self, value: float) -> Column:
        """Build a literal from the string form of a weight or factor, preserving its digits."""
        return F.lit(self.constant_type(str(value)))


FLOATING = Arithmetic("double", "double", float)
# 12 integer and 12 fractional digits leave room for products within Spark's 38-digit precision.
DECIMAL = Arithmetic("decimal(24,12)", "decimal(20,0)", Decimal)
# Sums need no headroom for multiplication, so they can use all 38 digits.
_SUM_TYPE, _SUM_LIMIT = "decimal(38,12)", 1e26
# Several times the relative error of one floating-point operation.
_RELATIVE_TOLERANCE = 2.0**-50


def round_exact(formula: Callable[[Arithmetic], Column], places: int) -> Column:
    """Round the formula's decimal value to ``places``, returning a double that is never -0.0.

    If an input overflows the decimal type, fall back to rounding the double result's decimal
    representation, also with ties away from zero.
    """
    scale_factor = 10.0**places
    approximate = formula(FLOATING)
    scaled = approximate * scale_factor
    nearest = F.rint(scaled)
    is_near_tie = F.abs(scaled - nearest) + F.abs(scaled) * _RELATIVE_TOLERANCE > 0.499
    exact = F.round(formula(DECIMAL), places).cast("double")
    rounded_half_up = F.coalesce(exact, F.round(approximate, places))
    return F.when(is_near_tie, rounded_half_up).otherwise(nearest / scale_factor + 0.0)


def round_difference(left: Column | str, right: Column | str, places: int) -> Column:
    """Round ``left - right``, returning null if either input is null."""
    return round_exact(lambda n: n.real(left) - n.real(right), places)


def round_ratio(count: Column | str, denominator: Column | str, places: int) -> Column:
    """Round the ratio of two integers, returning null for a null input or zero denominator."""
    return round_exact(
        lambda n: F.try_divide(n.whole(count), n.whole(denominator)), places
    )


def over(aggregate: Column, window: WindowSpec | None) -> Column:
    """Apply the aggregate over ``window`` if given, or return it unchanged for use in ``agg``."""
    return aggregate if window is None else aggregate.over(window)


def decimal_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum values without accumulating floating-point error, so row order does not matter.

    The sum is computed in decimals and returned as the nearest double, ready for ``round_exact``.
    It falls back to doubles only if a value or the total reaches 1e26, overflowing the decimal.
    """
    fits_decimal = over(F.max(F.abs(value)), window) < _SUM_LIMIT
    exact_sum = over(F.try_sum(as_column(value).try_cast(_SUM_TYPE)), window).cast(
        "double"
    )
    return F.coalesce(F.when(fits_decimal, exact_sum), over(F.sum(value), window))


def to_scaled_integer(value: Column | str, places: int) -> Column:
    """Scale a value already rounded to ``places`` to an integer (22.9 -> 2290 for 2 places).

    Integers sum exactly in doubles, which is much faster than ``decimal_sum``.
    """
    return F.rint(as_column(value) * 10.0**places)


def round_mean(value: Column | str, places: int) -> Column:
    """Return an aggregate expression for the rounded mean of the non-null values."""
    total, count = decimal_sum(value), F.count(value)
    return round_exact(lambda n: F.try_divide(n.real(total), n.whole(count)), places)


def row_mean(columns: Sequence[str], n: Arithmetic) -> Column:
    """Return the row-wise mean of ``columns``, ignoring nulls, for use in a formula."""
    total = reduce(add, (n.real(F.zeroifnull(column)) for column in columns))
    count = reduce(add, (F.isnotnull(column).cast("int") for column in columns))
    return F.try_divide(total, n.whole(count))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``FLOAT_TOLERANCE`` of zero with 0, so equal figures differ by 0."""
    return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)
