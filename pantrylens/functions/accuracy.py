"""Regression metrics as single-pass aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(value: Column | str) -> Column:
    """Check whether values differ. Uses min/max, as float error can make a variance nonzero."""
    return F.min(value) < F.max(value)


def mean_absolute_error(actual: str, predicted: str) -> Column:
    """Return the mean absolute error (MAE) between predicted and actual values."""
    return F.avg(F.abs(F.col(predicted) - F.col(actual)))


def r_squared(actual: str, predicted: str) -> Column:
    """Return the coefficient of determination, or null if the actual values are constant."""
    error = F.col(predicted) - F.col(actual)
    return F.when(
        has_variation(actual), 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    )
