"""Queries that compare counties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pantrylens.functions.scores import RISK_WEIGHTS, RiskWeights
from pantrylens.operators import counties as compare
from pantrylens.operators import coverage, scenarios, statistics
from pantrylens.operators.selection import REPORT_YEAR, join_for_year
from pantrylens.plans.catalog import Catalog, Source


def meal_gap_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the food-insecure population and meal gap per county and year."""
    return Catalog.of(spark, source).insecurity.select(
        "county_name",
        "year",
        "population",
        "insecurity_rate",
        "insecurity_count",
        "meal_gap_millions",
    )


def county_ranking(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank all counties by food insecurity rate."""
    return compare.county_ranking(Catalog.of(spark, source).insecurity, year)


def county_snapshot(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Join each county's demographics, food access and food insecurity."""
    catalog = Catalog.of(spark, source)
    return compare.county_snapshot(
        catalog.census, catalog.food_access, catalog.insecurity, year
    )


def snap_coverage_gap(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Identify counties where SNAP participation is low relative to the poverty rate."""
    catalog = Catalog.of(spark, source)
    return compare.snap_coverage_gap(catalog.census, catalog.insecurity, year)


def food_desert_tiers(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Split counties into tertiles by food desert score, with their insecurity and meal gap."""
    catalog = Catalog.of(spark, source)
    return compare.food_desert_tiers(catalog.food_access, catalog.insecurity, year)


def child_adult_gap(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank counties by the gap between child and overall food insecurity rates."""
    return compare.child_adult_gap(Catalog.of(spark, source).insecurity, year)


def unemployment_insecurity_ratio(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each county's ratio of annual unemployment to food insecurity."""
    catalog = Catalog.of(spark, source)
    return compare.unemployment_insecurity_ratio(
        catalog.census, catalog.insecurity, year
    )


def county_risk_index(
    spark: SparkSession,
    source: Source,
    year: int = REPORT_YEAR,
    weights: RiskWeights = RISK_WEIGHTS,
) -> DataFrame:
    """Score and rank counties by poverty, unemployment, food deserts and SNAP participation."""
    catalog = Catalog.of(spark, source)
    return compare.county_risk_index(
        catalog.census, catalog.food_access, catalog.insecurity, year, weights
    )


def risk_weight_sensitivity(
    spark: SparkSession,
    source: Source,
    year: int = REPORT_YEAR,
    weights: RiskWeights = RISK_WEIGHTS,
    step: float = 0.05,
) -> DataFrame:
    """Measure how each county's risk rank changes when the weights are perturbed by ``step``."""
    catalog = Catalog.of(spark, source)
    counties = join_for_year(
        year, catalog.census, catalog.food_access, catalog.insecurity
    )
    return scenarios.risk_weight_sensitivity(counties, weights, step)


def grocery_access_tiers(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Classify counties by grocery stores per capita and include their food insecurity."""
    catalog = Catalog.of(spark, source)
    return compare.grocery_access_tiers(catalog.food_access, catalog.insecurity, year)


def income_bracket_summary(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate insecurity, poverty and meal gap by county income bracket."""
    catalog = Catalog.of(spark, source)
    return compare.income_bracket_summary(catalog.census, catalog.insecurity, year)


def poverty_vs_insecurity(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return poverty, insecurity and meal gap for the dashboard's scatter plot."""
    catalog = Catalog.or_empty(spark, source)
    return compare.poverty_vs_insecurity(catalog.census, catalog.insecurity, year)


def county_kpis(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the county count, mean and maximum insecurity rates, and total meal gap."""
    return compare.county_kpis(poverty_vs_insecurity(spark, source, year))


def top_counties(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR, count: int = 20
) -> DataFrame:
    """Return the counties with the highest insecurity rates, labelled by severity."""
    return compare.top_counties(poverty_vs_insecurity(spark, source, year), count)


def regional_summary(
    spark: SparkSession,
    source: Source,
    year: int = REPORT_YEAR,
    counties: Sequence[str] | None = None,
) -> DataFrame:
    """Build the focus counties' executive summary of need, poverty, food access and partners."""
    catalog = Catalog.of(spark, source)
    return coverage.regional_summary(
        catalog.insecurity,
        catalog.census,
        catalog.food_access,
        catalog.partners,
        catalog.chosen_counties(counties),
        year,
    )


def focus_region_totals(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate need and partner supply by reporting region."""
    catalog = Catalog.of(spark, source)
    return coverage.focus_region_totals(
        catalog.focus, catalog.insecurity, catalog.partners, year
    )


def meal_gap_coverage(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute partner coverage of each county's meal gap and the cost of the shortfall."""
    catalog = Catalog.of(spark, source)
    return coverage.meal_gap_coverage(catalog.insecurity, catalog.partners, year)


def underserved_counties(spark: SparkSession, source: Source) -> DataFrame:
    """Rank counties by population in the highest-risk ZIPs; flag those with no strong partner."""
    catalog = Catalog.of(spark, source)
    return coverage.underserved_counties(catalog.zips, catalog.partners)


def zip_rollup_vs_county(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile each county's aggregated ZIP indicators with its county-level values."""
    catalog = Catalog.of(spark, source)
    return coverage.zip_rollup_vs_county(
        catalog.zips, catalog.census, catalog.food_access, year
    )


def indicator_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between each county indicator and food insecurity, per year."""
    catalog = Catalog.of(spark, source)
    return statistics.indicator_correlations(
        catalog.census, catalog.food_access, catalog.insecurity
    )


def insecurity_driver_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress food insecurity on the risk index inputs to validate the fixed weights."""
    catalog = Catalog.of(spark, source)
    return statistics.insecurity_driver_regression(
        catalog.census, catalog.food_access, catalog.insecurity
    )
