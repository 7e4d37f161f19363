"""Sequential month indices, so that consecutive months can span year boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number() -> Column:
    """Return the months since January of year 0, from the ``year`` and ``month`` columns."""
    return F.col("year") * 12 + F.col("month") - 1


def year_of(month_index: Column) -> Column:
    """Extract the year from a ``month_number`` index."""
    return F.floor(month_index / 12)


def month_of(month_index: Column) -> Column:
    """Extract the calendar month (1 to 12) from a ``month_number`` index."""
    return F.pmod(month_index, F.lit(12)) + 1
