"""Window helpers for per-county time series.

Lags and frames are row-based, not time-based, so a missing period shifts them. Each series is
deduplicated, so its length is bounded by the number of periods and no county can cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def yearly_window() -> WindowSpec:
    """Return a window partitioned by county and ordered by year."""
    return Window.partitionBy("county_name").orderBy("year")


def monthly_window() -> WindowSpec:
    """Return a window partitioned by county and ordered by year and month."""
    return Window.partitionBy("county_name").orderBy("year", "month")


def trailing_lag_columns(
    column: str, window: WindowSpec, num_rows: int
) -> dict[str, Column]:
    """Return the current value and up to ``num_rows - 1`` lags as columns for ``row_mean``.

    A mean over columns can be rounded exactly without summing every window frame as decimals.
    """
    return {
        f"back_{offset}": F.lag(column, offset).over(window)
        for offset in range(num_rows)
    }


def repartition_by_county_range(df: DataFrame) -> DataFrame:
    """Range-partition by county so that the window and the sort share one shuffle."""
    return df.repartitionByRange("county_name")
