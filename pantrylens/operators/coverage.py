"""Compare food need with supply. ZIPs and partners are aggregated by county before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions import scores
from pantrylens.functions.exact import snap_to_zero
from pantrylens.operators.measures import DAYS_PER_YEAR, MEALS_PER_DAY
from pantrylens.operators.partners import county_supply
from pantrylens.operators.ranking import Descending, with_rank
from pantrylens.operators.selection import (
    REPORT_YEAR,
    Counties,
    filter_by_counties,
    filter_by_year,
    join_for_year,
)
from pantrylens.operators.views import v_zip_risk

STRONG_TIERS = ("Platinum", "Gold")


def regional_summary(
    insecurity: DataFrame,
    census: DataFrame,
    food_access: DataFrame,
    partners: DataFrame,
    counties: Counties,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Summarize need and supply for the given counties. Meals are null for those with no partners."""
    county_metrics = filter_by_counties(
        join_for_year(year, insecurity, census, food_access), counties
    )
    return (
        county_metrics.join(county_supply(partners), "county_name", "left")
        .select(
            "county_name",
            "insecurity_rate",
            "meal_gap_millions",
            "poverty_rate",
            "median_income",
            "food_desert_score",
            F.zeroifnull("partner_count").alias("active_partners"),
            F.col("partner_meals").alias("total_partner_meals"),
        )
        .orderBy(F.desc("insecurity_rate"), "county_name")
    )


def meal_gap_coverage(
    insecurity: DataFrame, partners: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the share of each county's meal gap covered by partners and the cost to close it."""
    meals_needed = F.col("meals_needed")
    meals_delivered = F.col("partner_meals")
    unmet_meals = F.when(
        meals_needed.isNotNull(), F.greatest(meals_needed - meals_delivered, F.lit(0))
    )
    return (
        filter_by_year(insecurity, year)
        .withColumn(
            "meals_needed",
            F.try_multiply("insecurity_count", F.lit(DAYS_PER_YEAR * MEALS_PER_DAY)),
        )
        .join(county_supply(partners), "county_name", "left")
        .fillna(0, ["partner_count", "partner_meals"])
        .select(
            "county_name",
            meals_needed,
            "partner_count",
            meals_delivered,
            F.try_divide(100.0 * meals_delivered, meals_needed).alias("coverage_pct"),
            unmet_meals.alias("unmet_meals"),
            (unmet_meals * F.col("cost_per_meal")).alias("cost_to_close_usd"),
        )
    )


def focus_region_totals(
    focus_regions: DataFrame,
    insecurity: DataFrame,
    partners: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Aggregate need and supply by reporting region. A county in two regions counts in both."""
    measured_counties = filter_by_year(insecurity, year).dropna(
        subset=["population", "insecurity_rate"]
    )
    population = F.zeroifnull(F.sum("population"))
    insecure_people = F.zeroifnull(F.sum("insecurity_count"))
    return (
        focus_regions.dropna(subset=["region_name"])
        .distinct()
        .join(measured_counties, "county_name", "left")
        .join(county_supply(partners), "county_name", "left")
        .groupBy("region_name")
        .agg(
            F.count("*").alias("counties"),
            F.count("population").alias("measured_counties"),
            population.alias("population"),
            insecure_people.alias("insecure_people"),
            F.try_divide(100.0 * insecure_people, population).alias("insecurity_rate"),
            F.zeroifnull(F.sum("partner_count")).alias("partner_count"),
            F.zeroifnull(F.sum("partner_meals")).alias("partner_meals"),
        )
    )


def underserved_counties(zips: DataFrame, partners: DataFrame) -> DataFrame:
    """Rank counties by population in top-quartile risk ZIPs, flagging those with no strong partner."""
    partner_counts = partners.groupBy("county").agg(
        F.count("*").alias("partner_count"),
        F.count_if(F.col("efficiency_tier").isin(*STRONG_TIERS)).alias(
            "strong_partners"
        ),
    )
    counties = (
        v_zip_risk(zips.select("zip_code", "county", "raw_risk_score", "total_pop"))
        .filter((F.col("risk_quartile") == 1) & F.col("county").isNotNull())
        .groupBy("county")
        .agg(
            F.count("*").alias("critical_zips"),
            F.zeroifnull(F.sum("total_pop")).alias("critical_population"),
        )
        .join(partner_counts, "county", "left")
        .fillna(0, ["partner_count", "strong_partners"])
        .withColumn("underserved", F.col("strong_partners") == 0)
    )
    return with_rank(counties, "need_rank", [Descending("critical_population")])


def zip_rollup_vs_county(
    zips: DataFrame,
    census: DataFrame,
    food_access: DataFrame,
    year: int = REPORT_YEAR,
    weights: scores.RiskWeights = scores.RISK_WEIGHTS,
) -> DataFrame:
    """Compare each county's population-weighted ZIP risk with its county-level risk index."""
    population = F.col("total_pop")
    rollup = (
        zips.dropna(subset=["county", "raw_risk_score"])
        .filter(population > 0)
        .groupBy(F.col("county").alias("county_name"))
        .agg(
            F.count("*").alias("scored_zips"),
            F.sum(population).alias("zip_population"),
            (F.sum(population * F.col("raw_risk_score")) / F.sum(population)).alias(
                "weighted_zip_risk"
            ),
        )
    )
    county_index = join_for_year(year, census, food_access).select(
        "county_name",
        scores.compute_risk_score(weights, "unemployment_rate_annual").alias(
            "county_index"
        ),
    )
    return rollup.join(county_index, "county_name", "left").withColumn(
        "risk_difference",
        snap_to_zero(F.col("weighted_zip_risk") - F.col("county_index")),
    )
