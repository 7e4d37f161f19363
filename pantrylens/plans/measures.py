"""Queries for individual derived measures, for trying other weights, thresholds and assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantrylens.functions import labels, scores
from pantrylens.functions.text import TWO_DECIMALS, YEARLY_MEALS
from pantrylens.operators import measures
from pantrylens.operators.selection import join_county_years
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.sources.schemas import ZIPS


def risk_score(
    spark: SparkSession,
    source: Source,
    weights: scores.RiskWeights = scores.RISK_WEIGHTS,
) -> DataFrame:
    """Return each ZIP's indicators and its risk score under the given weights."""
    return measures.risk_score(Catalog.of(spark, source).zips, weights)


def risk_band(
    spark: SparkSession,
    source: Source,
    weights: scores.RiskWeights = scores.RISK_WEIGHTS,
) -> DataFrame:
    """Assign a risk band to each county and year based on its risk index."""
    catalog = Catalog.of(spark, source)
    index = scores.compute_risk_score(weights, "unemployment_rate_annual").alias(
        "county_index"
    )
    county_years = join_county_years(catalog.census, catalog.food_access)
    return measures.risk_band(
        county_years.select("county_name", "year", index), "county_index"
    )


def predicted_risk_label(spark: SparkSession, source: Source) -> DataFrame:
    """Label each ZIP as a perfect model would, by applying the model bins to the formula score."""
    scored_df = Catalog.of(spark, source).prepared(ZIPS, "raw_risk_score")
    return measures.predicted_risk_label(scored_df, "raw_risk_score")


def efficiency_score(
    spark: SparkSession,
    source: Source,
    weights: scores.EfficiencyWeights = scores.EFFICIENCY_WEIGHTS,
) -> DataFrame:
    """Return each partner's input metrics and its efficiency score under the given weights."""
    metrics_df = Catalog.of(spark, source).partners.select(
        "partner_id",
        "annual_meals_delivered",
        "annual_budget_usd",
        "population_served",
        "geographic_reach_score",
    )
    return measures.efficiency_score(metrics_df, weights)


def efficiency_tier(
    spark: SparkSession,
    source: Source,
    tiers: labels.ThresholdScale = labels.EFFICIENCY_TIERS,
) -> DataFrame:
    """Assign each partner an efficiency tier using the given thresholds."""
    scored_df = Catalog.of(spark, source).partners.select(
        "partner_id", "composite_efficiency_score"
    )
    return measures.efficiency_tier(scored_df, tiers)


def insecurity_count(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate food-insecure counts from the census population instead of the source's own."""
    catalog = Catalog.of(spark, source)
    rates_df = join_county_years(catalog.census, catalog.insecurity).select(
        "county_name", "year", "total_pop", "insecurity_rate"
    )
    return measures.insecurity_count(rates_df, "total_pop")


def meal_gap(
    spark: SparkSession, source: Source, meals_per_day: int = measures.MEALS_PER_DAY
) -> DataFrame:
    """Compute each county's annual meal gap at ``meals_per_day`` missed per food-insecure person."""
    counts_df = Catalog.of(spark, source).insecurity.select(
        "county_name", "year", "insecurity_count"
    )
    return measures.meal_gap(counts_df, meals_per_day)


def format_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Format each partner's meal count and score as display strings for the ZIP lookup."""
    formats = {
        "annual_meals_delivered": YEARLY_MEALS,
        "composite_efficiency_score": TWO_DECIMALS,
    }
    partners = Catalog.of(spark, source).partners.select("partner_id", *formats)
    return measures.format_measures(partners, formats)
