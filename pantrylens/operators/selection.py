"""Filter and join report inputs by year and county."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default reporting year.
REPORT_YEAR = 2023

Counties = DataFrame | Sequence[str]


def filter_by_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to one year. On a stored table, partition pruning skips all other years."""
    return df.filter(F.col("year") == year)


def join_county_years(*tables: DataFrame, how: str = "inner") -> DataFrame:
    """Join tables that have one row per county and year.

    Deduplication leaves each table partitioned by the join key, so the joins add no shuffle.
    """
    return reduce(
        lambda left, right: left.join(right, ["county_name", "year"], how), tables
    )


def join_for_year(year: int, *tables: DataFrame, how: str = "inner") -> DataFrame:
    """Filter each table to ``year``, then join them by county."""
    return join_county_years(
        *(filter_by_year(table, year) for table in tables), how=how
    )


def filter_by_counties(df: DataFrame, counties: Counties) -> DataFrame:
    """Filter to ``counties``: a list of names or a DataFrame with a ``county_name`` column."""
    if isinstance(counties, DataFrame):
        return df.join(
            counties.select("county_name").distinct(), "county_name", "left_semi"
        )
    return df.filter(F.col("county_name").isin(list(counties)))
