"""ZIP-level and geospatial risk queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators import cards, maps, measures, scenarios, zips
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.sources.schemas import LABOR_RELEASES, ZIP_DIRECTORY, ZIPS

# Default county for county_zip_risk.
HOME_COUNTY = "Quillmarsh"


def flatten_zip_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each county's nested ZIP list into rows, with ZIP codes as strings."""
    return zips.flatten_zip_directory(
        Catalog.of(spark, source).delivered(ZIP_DIRECTORY)
    )


def zip_risk_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ZIP's risk score and risk band."""
    return measures.risk_band(
        Catalog.of(spark, source).prepared(ZIPS, "county", "raw_risk_score")
    )


def zip_list(spark: SparkSession, source: Source) -> DataFrame:
    """List all ZIP codes in lexicographic order for the lookup page selector."""
    return zips.zip_list(Catalog.of(spark, source).zips)


def zip_lookup(
    spark: SparkSession, source: Source, zip_code: str | None = None
) -> DataFrame:
    """Look up one ZIP and its overall risk quartile, defaulting to the first in the ZIP list."""
    return zips.zip_lookup(Catalog.of(spark, source).zips, zip_code)


def zip_risk_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every ZIP to a labeled quartile by risk score."""
    return zips.zip_risk_quartiles(Catalog.of(spark, source).zips)


def approx_zip_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign risk quartiles using approximate quantiles for faster refreshes."""
    return zips.approx_zip_quartiles(
        Catalog.of(spark, source).prepared(ZIPS, "raw_risk_score")
    )


def approx_county_risk_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and upper ZIP risk percentiles per county to show need that a mean hides."""
    return zips.approx_county_risk_percentiles(Catalog.of(spark, source).zips)


def county_zip_risk(
    spark: SparkSession, source: Source, county: str = HOME_COUNTY
) -> DataFrame:
    """List one county's ZIPs by descending risk."""
    return zips.county_zip_risk(Catalog.of(spark, source).zips, county)


def risk_factor_breakdown(
    spark: SparkSession, source: Source, zip_code: str | None = None
) -> DataFrame:
    """Break down the risk score into its four factor contributions for one ZIP or all ZIPs."""
    factor_cols = (
        "poverty_rate",
        "unemployment_rate",
        "food_desert_score",
        "snap_participation_rate",
    )
    zips_df = Catalog.of(spark, source).prepared(ZIPS, *factor_cols)
    return zips.risk_factor_breakdown(zips.filter_by_zip(zips_df, zip_code))


def zip_vs_county(
    spark: SparkSession, source: Source, zip_code: str | None = None
) -> DataFrame:
    """Compare the risk score with the county mean for one ZIP or all ZIPs."""
    zips_df = Catalog.of(spark, source).prepared(ZIPS, "county", "raw_risk_score")
    return zips.run_for_zip(zips.zip_vs_county, zip_code, zips_df)


def nearby_partners(
    spark: SparkSession, source: Source, count: int = 3, zip_code: str | None = None
) -> DataFrame:
    """Return the most efficient partners in the same county for one ZIP or all ZIPs."""
    catalog = Catalog.of(spark, source)
    find_partners = partial(zips.nearby_partners, count=count)
    return zips.run_for_zip(find_partners, zip_code, catalog.zips, catalog.partners)


def zip_card_texts(
    spark: SparkSession, source: Source, zip_code: str | None = None
) -> DataFrame:
    """Format metrics as lookup card text for one ZIP or all ZIPs."""
    return zips.run_for_zip(
        cards.zip_card_texts, zip_code, Catalog.of(spark, source).zips
    )


def zip_risk_early_warning(spark: SparkSession, source: Source) -> DataFrame:
    """Find ZIPs that move to a higher risk band given their county's latest unemployment change."""
    catalog = Catalog.of(spark, source)
    releases_df = catalog.delivered(LABOR_RELEASES)
    return scenarios.zip_risk_early_warning(catalog.zips, releases_df, catalog.labor)


def risk_label_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between the three risk labeling schemes on the same scores."""
    return zips.risk_label_agreement(
        Catalog.of(spark, source).prepared(ZIPS, "raw_risk_score")
    )


def risk_heatmap_cells(
    spark: SparkSession, source: Source, cells_per_degree: int = maps.CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate ZIP risk into grid cells for the heat map."""
    required_cols = ("latitude", "longitude", "total_pop", "raw_risk_score")
    zips_df = Catalog.of(spark, source).prepared(ZIPS, *required_cols)
    return maps.risk_heatmap_cells(zips_df, cells_per_degree)


def risk_hotspot_regions(
    spark: SparkSession,
    source: Source,
    min_score: float = maps.AT_RISK_SCORE,
    cells_per_degree: int = maps.CELLS_PER_DEGREE,
) -> DataFrame:
    """Find contiguous regions of at-risk ZIPs, ignoring county boundaries."""
    at_risk_df = Catalog.of(spark, source).prepared(
        ZIPS, where=maps.is_at_risk(min_score)
    )
    return maps.risk_hotspot_regions(at_risk_df, min_score, cells_per_degree)


def nearest_served_zip(
    spark: SparkSession, source: Source, reach_km: float = maps.SEARCH_RADIUS_KM
) -> DataFrame:
    """For ZIPs in counties without a partner, find the nearest ZIP in a county that has one."""
    catalog = Catalog.of(spark, source)
    return maps.nearest_served_zip(catalog.zips, catalog.partners, reach_km)
