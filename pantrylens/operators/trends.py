"""Yearly food insecurity trends. Lags and frames count a county's rows, not calendar years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions import labels
from pantrylens.functions.exact import row_mean, round_difference, round_exact
from pantrylens.operators.ranking import Descending, with_rank
from pantrylens.operators.selection import REPORT_YEAR, Counties, filter_by_counties
from pantrylens.operators.series import (
    repartition_by_county_range,
    trailing_lag_columns,
    yearly_window,
)
from pantrylens.operators.views import v_insecurity_trends

# The last pre-pandemic year, used as the baseline for recovery.
BASE_YEAR = 2019


def insecurity_yoy(insecurity: DataFrame) -> DataFrame:
    """Return each county's year-over-year change, sorted by county and year."""
    return v_insecurity_trends(repartition_by_county_range(insecurity)).orderBy(
        "county_name", "year"
    )


def focus_trends(insecurity: DataFrame, counties: Counties) -> DataFrame:
    """Return yearly rates and year-over-year changes for the given counties."""
    return v_insecurity_trends(filter_by_counties(insecurity, counties))


def insecurity_rolling(insecurity: DataFrame, years: int = 5) -> DataFrame:
    """Return each county's trailing average rate, with its historical minimum and maximum."""
    lags = trailing_lag_columns("insecurity_rate", yearly_window(), years)
    full_window = yearly_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        repartition_by_county_range(insecurity)
        .withColumns(lags)
        .select(
            "county_name",
            "year",
            "insecurity_rate",
            round_exact(lambda arith: row_mean(list(lags), arith), 3).alias(
                f"rolling_{years}yr_avg"
            ),
            F.min("insecurity_rate").over(full_window).alias("historical_min"),
            F.max("insecurity_rate").over(full_window).alias("historical_max"),
        )
        .orderBy("county_name", "year")
    )


def recovery_status(
    insecurity: DataFrame, base_year: int = BASE_YEAR, year: int = REPORT_YEAR
) -> DataFrame:
    """Classify recovery for counties present in both years, using the unrounded rate change."""
    rate_cols = {yr: f"rate_{yr}" for yr in (base_year, year)}
    base_rate = F.col(rate_cols[base_year])
    current_rate = F.col(rate_cols[year])
    return (
        insecurity.filter(F.col("year").isin(base_year, year))
        .groupBy("county_name")
        .agg(
            F.count("*").alias("years"),
            *(
                F.max(F.when(F.col("year") == yr, F.col("insecurity_rate"))).alias(name)
                for yr, name in rate_cols.items()
            ),
        )
        .filter(F.col("years") == len(rate_cols))
        .select(
            "county_name",
            *rate_cols.values(),
            round_difference(current_rate, base_rate, 2).alias("net_change"),
            labels.RECOVERY.label(current_rate - base_rate).alias("recovery_status"),
        )
        .orderBy(F.desc("net_change"), "county_name")
    )


def insecurity_rank_movement(insecurity: DataFrame) -> DataFrame:
    """Return each county's yearly rank and how far it moved towards rank 1 since the prior year."""
    rates_df = insecurity.select("county_name", "year", "insecurity_rate").dropna()
    ranked_df = with_rank(
        rates_df, "insecurity_rank", [Descending("insecurity_rate")], within=["year"]
    )
    has_prev_year = F.lag("year").over(yearly_window()) == F.col("year") - 1
    return ranked_df.withColumn(
        "prev_year_rank",
        F.when(has_prev_year, F.lag("insecurity_rank").over(yearly_window())),
    ).withColumn("places_worsened", F.col("prev_year_rank") - F.col("insecurity_rank"))
