"""Monthly county unemployment. Lags and windows are row-based, so a missing month shifts them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions.exact import (
    row_mean,
    round_difference,
    round_exact,
    snap_to_zero,
)
from pantrylens.functions.months import month_number, month_of, year_of
from pantrylens.operators.selection import Counties, filter_by_counties
from pantrylens.operators.series import (
    repartition_by_county_range,
    monthly_window,
    trailing_lag_columns,
)

PANDEMIC_YEARS = (2019, 2020, 2021)
# Percentage points above a county's rolling mean beyond which unemployment counts as a spike.
SPIKE_THRESHOLD = 2.0

_SERIES_COLUMNS = ("county_name", "year", "month", "unemployment_rate")


def unemployment_spikes(
    labor: DataFrame, years: Sequence[int] = PANDEMIC_YEARS
) -> DataFrame:
    """Filter to ``years``, then compute the 3-month mean and deviation from the 12-month mean."""
    rate = F.col("unemployment_rate")
    rolling_3mo_avg = F.avg(rate).over(monthly_window().rowsBetween(-2, 0))
    rolling_12mo_avg = F.avg(rate).over(monthly_window().rowsBetween(-11, 0))
    return (
        repartition_by_county_range(labor.filter(F.col("year").isin(list(years))))
        .select(
            *_SERIES_COLUMNS,
            rolling_3mo_avg.alias("rolling_3mo_avg"),
            snap_to_zero(rate - rolling_12mo_avg).alias("deviation_from_12mo_avg"),
        )
        .orderBy("county_name", "year", "month")
    )


def unemployment_changes(labor: DataFrame, counties: Counties) -> DataFrame:
    """Compute month-over-month (lag 1) and year-over-year (lag 12) changes for ``counties``."""
    rate = F.col("unemployment_rate")
    return (
        repartition_by_county_range(filter_by_counties(labor, counties))
        .withColumns(
            {
                "month_ago": F.lag(rate, 1).over(monthly_window()),
                "year_ago": F.lag(rate, 12).over(monthly_window()),
            }
        )
        .select(
            *_SERIES_COLUMNS,
            round_difference(rate, "month_ago", 2).alias("mom_change"),
            round_difference(rate, "year_ago", 2).alias("yoy_change"),
        )
        .orderBy("county_name", "year", "month")
    )


def labor_series_gaps(labor: DataFrame) -> DataFrame:
    """Return one row per gap: consecutive months without a rate between two months with one."""
    gap_start = F.col("first_absent")
    return (
        _filter_measured_months(labor)
        .select(
            "county_name",
            (month_number() + 1).alias("first_absent"),
            F.lead(month_number()).over(monthly_window()).alias("next_present"),
        )
        .filter(F.col("next_present") > gap_start)
        .select(
            "county_name",
            year_of(gap_start).alias("start_year"),
            month_of(gap_start).alias("start_month"),
            (F.col("next_present") - gap_start).alias("months_missing"),
        )
    )


def unemployment_spike_episodes(
    labor: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive months with a rate more than ``threshold`` above its 12-row mean."""
    rate = F.col("unemployment_rate")
    lags = trailing_lag_columns("unemployment_rate", monthly_window(), 12)
    is_spike = F.col("deviation") > threshold
    # Gaps and islands: the month number minus the running spike count is constant within a run.
    run_id = month_number() - F.count_if(is_spike).over(monthly_window())
    return (
        _filter_measured_months(labor)
        .withColumns(lags)
        .withColumn(
            "deviation",
            round_exact(lambda n: n.real(rate) - row_mean(list(lags), n), 6),
        )
        .withColumn("run", run_id)
        .filter(is_spike)
        .groupBy("county_name", "run")
        .agg(
            F.min("year").alias("start_year"),
            month_of(F.min(month_number())).alias("start_month"),
            F.count("*").alias("months"),
            F.max(rate).alias("peak_rate"),
            F.max("deviation").alias("peak_deviation"),
        )
        .drop("run")
    )


def deseasonalize_unemployment(labor: DataFrame) -> DataFrame:
    """Compute ``trend``, ``seasonal`` and the seasonally ``adjusted_rate`` for each observed month.

    The trend is a centred moving average over 13 calendar months with half weight on both ends, and
    is null if any of them is missing. The seasonal component is the median detrended rate for that
    month of the year, centred so that a county's twelve components sum to zero. If any of the
    twelve is missing, all are null for that county.
    """
    rate = F.col("unemployment_rate")
    window = monthly_window()
    by_county = Window.partitionBy("county_name")
    by_county_month = Window.partitionBy("county_name", "month")
    month_span = F.lead("number", 6).over(window) - F.lag("number", 6).over(window)
    endpoint_sum = F.lead(rate, 6).over(window) + F.lag(rate, 6).over(window)
    trend = F.when(
        month_span == 12,
        (F.sum(rate).over(window.rowsBetween(-5, 5)) + endpoint_sum / 2) / 12,
    )
    month_effect = F.median(rate - F.col("trend")).over(by_county_month)
    deduped_effect = F.when(F.col("year") == F.col("first_year"), F.col("effect"))
    seasonal = F.when(
        F.count(deduped_effect).over(by_county) == 12,
        F.col("effect") - F.avg(deduped_effect).over(by_county),
    )
    return (
        _filter_measured_months(labor)
        .select(*_SERIES_COLUMNS, month_number().alias("number"))
        .withColumn("trend", snap_to_zero(trend))
        .withColumns(
            {"effect": month_effect, "first_year": F.min("year").over(by_county_month)}
        )
        .withColumn("seasonal", snap_to_zero(seasonal))
        .withColumn("adjusted_rate", snap_to_zero(rate - F.col("seasonal")))
        .drop("number", "effect", "first_year")
    )


def _filter_measured_months(labor: DataFrame) -> DataFrame:
    return labor.filter(
        F.col("month").between(1, 12) & F.col("unemployment_rate").isNotNull()
    )
