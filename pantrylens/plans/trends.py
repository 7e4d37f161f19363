"""Time series queries over yearly food insecurity and monthly unemployment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators import forecast, labor, trends
from pantrylens.operators.selection import REPORT_YEAR
from pantrylens.plans.catalog import Catalog, Source


def insecurity_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each county's year-over-year change in food insecurity."""
    return trends.insecurity_yoy(Catalog.of(spark, source).insecurity)


def insecurity_rolling(
    spark: SparkSession, source: Source, years: int = 5
) -> DataFrame:
    """Compute the rolling mean and all-time range of each county's food insecurity rate."""
    return trends.insecurity_rolling(Catalog.of(spark, source).insecurity, years)


def recovery_status(
    spark: SparkSession,
    source: Source,
    base_year: int = trends.BASE_YEAR,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Report whether each county's food insecurity has returned to its pre-pandemic level."""
    return trends.recovery_status(Catalog.of(spark, source).insecurity, base_year, year)


def insecurity_rank_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the year-over-year change in each county's food insecurity rank."""
    return trends.insecurity_rank_movement(Catalog.of(spark, source).insecurity)


def focus_trends(
    spark: SparkSession, source: Source, counties: Sequence[str] | None = None
) -> DataFrame:
    """Return food insecurity trends for the focus counties."""
    catalog = Catalog.or_empty(spark, source)
    return trends.focus_trends(catalog.insecurity, catalog.chosen_counties(counties))


def linear_forecast(
    spark: SparkSession,
    source: Source,
    horizon: int = 2,
    include_first_year: bool = False,
) -> DataFrame:
    """Forecast each county's food insecurity rate using its least-squares slope."""
    insecurity_df = Catalog.of(spark, source).insecurity
    return forecast.linear_forecast(insecurity_df, horizon, include_first_year)


def forecast_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the linear forecast against a naive no-change baseline."""
    return forecast.forecast_backtest(Catalog.of(spark, source).insecurity)


def unemployment_spikes(
    spark: SparkSession, source: Source, years: Sequence[int] = labor.PANDEMIC_YEARS
) -> DataFrame:
    """Compare monthly unemployment with its rolling means, by default for the pandemic years."""
    return labor.unemployment_spikes(Catalog.of(spark, source).labor, years)


def unemployment_changes(
    spark: SparkSession, source: Source, counties: Sequence[str] | None = None
) -> DataFrame:
    """Compute monthly and yearly changes in unemployment for the focus counties."""
    catalog = Catalog.of(spark, source)
    return labor.unemployment_changes(catalog.labor, catalog.chosen_counties(counties))


def unemployment_spike_episodes(
    spark: SparkSession, source: Source, threshold: float = labor.SPIKE_THRESHOLD
) -> DataFrame:
    """Group each county's unemployment spikes into episodes with a start, duration and peak."""
    return labor.unemployment_spike_episodes(Catalog.of(spark, source).labor, threshold)


def deseasonalize_unemployment(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose monthly unemployment into trend and seasonality to isolate non-seasonal rises."""
    return labor.deseasonalize_unemployment(Catalog.of(spark, source).labor)
