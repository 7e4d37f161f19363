"""The six shared views used by the extracts, the dashboard and ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.exact import round_difference
from pantrylens.operators.ranking import Descending, with_rank, with_tile
from pantrylens.operators.selection import REPORT_YEAR, filter_by_year, join_for_year
from pantrylens.operators.series import monthly_window, yearly_window

RISK_SORT_ORDER = (Descending("raw_risk_score"), "zip_code")


def with_yearly_change(insecurity: DataFrame) -> DataFrame:
    """Add the rate from the county's previous row and the change since, rounded to 2 decimals."""
    df = insecurity.withColumn(
        "prev_year_rate", F.lag("insecurity_rate").over(yearly_window())
    )
    return df.withColumn(
        "yoy_change", round_difference("insecurity_rate", "prev_year_rate", 2)
    )


def v_insecurity_trends(insecurity: DataFrame) -> DataFrame:
    """Return each county's yearly insecurity rate and its change (null in the first year)."""
    return with_yearly_change(
        insecurity.select("county_name", "year", "insecurity_rate")
    )


def v_partner_efficiency(partners: DataFrame) -> DataFrame:
    """Return each partner with its efficiency metrics."""
    return partners.select(
        "partner_id",
        "partner_name",
        "county",
        "org_type",
        "annual_meals_delivered",
        "annual_budget_usd",
        "meals_per_dollar",
        "population_served",
        "geographic_reach_score",
        "composite_efficiency_score",
        "efficiency_tier",
    )


def v_zip_risk(zips: DataFrame) -> DataFrame:
    """Add each ZIP's ``risk_quartile`` (1 is highest risk), breaking ties by ascending ZIP code."""
    return with_tile(zips, "risk_quartile", RISK_SORT_ORDER, 4)


def v_county_profile(
    census: DataFrame,
    food_access: DataFrame,
    labor: DataFrame,
    insecurity: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return one row per census county for ``year``, left-joined to the other three sources."""
    unemployment_df = labor.groupBy("county_name", "year").agg(
        F.avg("unemployment_rate").alias("latest_unemployment")
    )
    return join_for_year(
        year, census, food_access, unemployment_df, insecurity, how="left"
    ).select(
        "county_name",
        "total_pop",
        "poverty_rate",
        "median_income",
        "snap_participation_rate",
        "food_desert_score",
        "latest_unemployment",
        F.col("insecurity_rate").alias("latest_insecurity_rate"),
        "child_insecurity_rate",
        "meal_gap_millions",
    )


def v_unemployment_trends(labor: DataFrame) -> DataFrame:
    """Return each county's monthly unemployment rate and its change from the previous row."""
    df = labor.withColumn("previous", F.lag("unemployment_rate").over(monthly_window()))
    return df.select(
        "county_name",
        "year",
        "month",
        "unemployment_rate",
        round_difference("unemployment_rate", "previous", 2).alias("mom_change"),
    )


def v_insecurity_ranking(insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rank counties by insecurity rate for ``year``, where rank 1 has the highest rate."""
    rates_df = filter_by_year(insecurity, year).select("county_name", "insecurity_rate")
    return with_rank(rates_df, "insecurity_rank", [Descending("insecurity_rate")])
