"""Queries about partner organizations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators import history, partners
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.sources.schemas import PARTNER_REPORTS, PARTNER_ROSTER


def assign_partner_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive IDs to partner organizations in roster order."""
    return partners.assign_partner_ids(
        Catalog.of(spark, source).delivered(PARTNER_ROSTER)
    )


def county_partner_ranking(
    spark: SparkSession, source: Source, county: str | None = None
) -> DataFrame:
    """Rank partners by efficiency within each county, optionally filtered to one county."""
    return partners.county_partner_ranking(Catalog.of(spark, source).partners, county)


def meals_per_dollar_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all partners by meals delivered per budget dollar."""
    return partners.meals_per_dollar_ranking(Catalog.of(spark, source).partners)


def org_type_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize partner size and efficiency by organization type."""
    return partners.org_type_summary(Catalog.of(spark, source).partners)


def cost_per_person(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each partner's cost and meals delivered per person served."""
    return partners.cost_per_person(Catalog.of(spark, source).partners)


def volunteer_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute people served and meals delivered per volunteer for each partner."""
    return partners.volunteer_capacity(Catalog.of(spark, source).partners)


def partner_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the partner count, total meals delivered and mean meals per dollar."""
    return partners.partner_kpis(Catalog.or_empty(spark, source).partners)


def partners_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data for the dashboard's tier bar chart, Platinum first."""
    return partners.partners_by_tier(Catalog.or_empty(spark, source).partners)


def partner_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all partners by descending efficiency."""
    return partners.partner_leaderboard(Catalog.or_empty(spark, source).partners)


def partner_tier_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods during which each reporting partner held a tier or was closed."""
    return history.partner_tier_history(
        Catalog.of(spark, source).delivered(PARTNER_REPORTS)
    )
