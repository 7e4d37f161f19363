"""Datasets for the four dashboard pages, each computed for all rows in one batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.text import (
    PERCENT,
    TWO_DECIMALS,
    INTEGER_WITH_COMMAS,
    NumberFormat,
)
from pantrylens.operators.counties import (
    county_kpis,
    poverty_vs_insecurity,
    top_counties,
)
from pantrylens.operators.forecast import linear_forecast
from pantrylens.operators.measures import format_measures, risk_band
from pantrylens.operators.partners import (
    LEADERBOARD_COLUMNS,
    county_leaders,
    county_supply,
    partner_kpis,
    with_tier_order,
)
from pantrylens.operators.ranking import Descending, with_rank
from pantrylens.operators.selection import REPORT_YEAR, Counties, filter_by_counties
from pantrylens.operators.zips import zip_vs_county

_LEADER_COLUMNS = ("first_partner_id", "second_partner_id", "third_partner_id")


def zip_lookup_page(zips: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each ZIP's score, band, county comparison and top 3 partners, sorted by ZIP string."""
    leader_ids = [
        F.max(F.when(F.col("partner_position") == position, F.col("partner_id"))).alias(
            name
        )
        for position, name in enumerate(_LEADER_COLUMNS, start=1)
    ]
    leaders = (
        county_leaders(partners, len(leader_ids)).groupBy("county").agg(*leader_ids)
    )
    scored = zips.select("zip_code", "county", "raw_risk_score")
    return (
        risk_band(zip_vs_county(scored, county_facts=leaders))
        .select(*scored.columns, "risk_band", "county_avg", "delta", *_LEADER_COLUMNS)
        .orderBy("zip_code")
    )


def county_dashboard_page(
    census: DataFrame, insecurity: DataFrame, year: int = REPORT_YEAR, top_n: int = 20
) -> DataFrame:
    """Compare poverty and food insecurity per county, labelling the ``top_n`` worst by severity."""
    return _mark_worst_counties(
        poverty_vs_insecurity(census, insecurity, year), top_n, "severity"
    )


def county_status(
    profile: DataFrame, partners: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return latest need and partner supply per county, with bar labels for the ``top_n`` worst."""
    need_cols = [
        "county_name",
        "latest_unemployment",
        "latest_insecurity_rate",
        "meal_gap_millions",
    ]
    supply_cols = [
        F.zeroifnull(name).alias(name) for name in ("partner_count", "partner_meals")
    ]
    return (
        _mark_worst_counties(profile, top_n, "bar_label")
        .join(county_supply(partners), "county_name", "left")
        .select(*need_cols, *supply_cols, "top_position", "bar_label")
    )


def partner_analytics_page(partners: DataFrame) -> DataFrame:
    """Return the efficiency leaderboard, with each partner's position in the tier chart."""
    tiered = with_tier_order(partners.select(*LEADERBOARD_COLUMNS))
    chart_ranked = with_rank(tiered, "chart_position", ["tier_order", "partner_id"])
    order_by = [Descending("composite_efficiency_score"), "partner_id"]
    return with_rank(chart_ranked, "leaderboard_position", order_by).select(
        *LEADERBOARD_COLUMNS, "leaderboard_position", "chart_position"
    )


def trends_forecast_page(insecurity: DataFrame, counties: Counties) -> DataFrame:
    """Return the two-year forecast for ``counties``, formatted for display."""
    formats = {"latest_rate": PERCENT, "forecast_1": PERCENT, "forecast_2": PERCENT}
    return format_measures(
        linear_forecast(filter_by_counties(insecurity, counties)), formats
    ).select(
        "county_name",
        "latest_year",
        *(f"{name}_text" for name in formats),
        "trajectory",
    )


def dashboard_headlines(
    census: DataFrame,
    insecurity: DataFrame,
    partners: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the headline KPIs for the county and partner pages, formatted for display."""
    county_formats = {
        "counties_tracked": NumberFormat(0),
        "avg_insecurity_rate": PERCENT,
        "worst_insecurity_rate": PERCENT,
        "total_meal_gap": NumberFormat(1, "M"),
    }
    partner_formats = {
        "total_partners": NumberFormat(0),
        "total_meals": INTEGER_WITH_COMMAS,
        "avg_meals_per_dollar": TWO_DECIMALS,
    }
    county_metrics = county_kpis(poverty_vs_insecurity(census, insecurity, year))
    return _format_headlines("county", county_metrics, county_formats).union(
        _format_headlines("partner", partner_kpis(partners), partner_formats)
    )


def _mark_worst_counties(counties: DataFrame, top_n: int, label_col: str) -> DataFrame:
    top_labels = top_counties(counties, top_n).select(
        "county_name", "top_position", label_col
    )
    # Safe to broadcast: at most ``top_n`` rows, regardless of the number of counties.
    return counties.join(F.broadcast(top_labels), "county_name", "left")


def _format_headlines(
    page: str, kpis: DataFrame, formats: Mapping[str, NumberFormat]
) -> DataFrame:
    # Round to 9 decimals first so floating-point error in a mean cannot change how ties round.
    formatted = kpis.withColumns(
        {name: fmt.text(F.round(name, 9)) for name, fmt in formats.items()}
    )
    return formatted.unpivot(F.lit(page).alias("page"), list(formats), "figure", "text")
