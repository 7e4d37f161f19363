"""Compare counties within a single year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions import labels, scores
from pantrylens.functions.exact import (
    decimal_sum,
    round_difference,
    round_exact,
    round_mean,
)
from pantrylens.functions.text import PERCENT
from pantrylens.operators.ranking import Descending, with_rank, with_tile
from pantrylens.operators.selection import REPORT_YEAR, filter_by_year, join_for_year


def county_ranking(insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rank counties by descending insecurity rate, including people affected and the meal gap."""
    county_metrics = filter_by_year(insecurity, year).select(
        "county_name", "insecurity_rate", "insecurity_count", "meal_gap_millions"
    )
    return with_rank(county_metrics, "insecurity_rank", [Descending("insecurity_rate")])


def county_snapshot(
    census: DataFrame,
    food_access: DataFrame,
    insecurity: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Left join census counties to food access and insecurity metrics, which are null if missing."""
    return (
        join_for_year(year, census, food_access, insecurity, how="left")
        .select(
            "county_name",
            "total_pop",
            "poverty_rate",
            "median_income",
            "snap_participation_rate",
            "food_desert_score",
            "grocery_stores_per_10k",
            "insecurity_rate",
            "child_insecurity_rate",
            "meal_gap_millions",
        )
        .orderBy(F.desc("insecurity_rate"), "county_name")
    )


def snap_coverage_gap(
    census: DataFrame, insecurity: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the poverty rate minus SNAP participation. The status uses the unrounded gap."""
    gap = F.col("poverty_rate") - F.col("snap_participation_rate")
    return (
        join_for_year(year, census, insecurity)
        .select(
            "county_name",
            "poverty_rate",
            "snap_participation_rate",
            round_difference("poverty_rate", "snap_participation_rate", 2).alias(
                "snap_gap"
            ),
            "insecurity_rate",
            labels.SNAP_COVERAGE.label(gap).alias("snap_coverage_status"),
        )
        .orderBy(F.desc("snap_gap"), "county_name")
    )


def food_desert_tiers(
    food_access: DataFrame, insecurity: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Assign counties to tertiles by food desert score, then drop those without insecurity data."""
    access_for_year = filter_by_year(food_access, year)
    sort_order = [Descending("food_desert_score"), "county_name"]
    tiered = with_tile(access_for_year, "desert_tier", sort_order, 3)
    return (
        join_for_year(year, tiered, insecurity)
        .select(
            "county_name",
            "food_desert_score",
            "desert_tier",
            labels.DESERT_ACCESS.label("desert_tier").alias("access_label"),
            "insecurity_rate",
            "meal_gap_millions",
        )
        .orderBy(F.desc("food_desert_score"), "county_name")
    )


def child_adult_gap(insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rank counties by the unrounded gap between the child and overall insecurity rates."""
    gaps = filter_by_year(insecurity, year).select(
        "county_name",
        "year",
        F.col("insecurity_rate").alias("adult_insecurity_rate"),
        "child_insecurity_rate",
        round_difference("child_insecurity_rate", "insecurity_rate", 2).alias(
            "child_adult_gap"
        ),
        (F.col("child_insecurity_rate") - F.col("insecurity_rate")).alias("unrounded"),
    )
    return with_rank(gaps, "gap_rank", [Descending("unrounded")]).drop("unrounded")


def unemployment_insecurity_ratio(
    census: DataFrame, insecurity: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Divide annual unemployment by the insecurity rate. The ratio is null where that rate is 0."""
    ratio = round_exact(
        lambda arithmetic: F.try_divide(
            arithmetic.real("unemployment_rate_annual"),
            arithmetic.real("insecurity_rate"),
        ),
        3,
    )
    return (
        join_for_year(year, census, insecurity)
        .select(
            "county_name",
            "unemployment_rate_annual",
            "insecurity_rate",
            ratio.alias("ue_to_insecurity_ratio"),
        )
        .orderBy(F.desc("ue_to_insecurity_ratio"), "county_name")
    )


def county_risk_index(
    census: DataFrame,
    food_access: DataFrame,
    insecurity: DataFrame,
    year: int = REPORT_YEAR,
    weights: scores.RiskWeights = scores.RISK_WEIGHTS,
) -> DataFrame:
    """Rank counties by the unrounded ZIP risk formula, including the observed insecurity rate."""
    scored = join_for_year(year, census, food_access, insecurity).select(
        "county_name",
        scores.compute_risk_score(weights, "unemployment_rate_annual").alias(
            "weighted_risk_index"
        ),
        "insecurity_rate",
        scores.unrounded_risk_score(weights, "unemployment_rate_annual").alias(
            "unrounded"
        ),
    )
    return with_rank(scored, "risk_rank", [Descending("unrounded")]).drop("unrounded")


def grocery_access_tiers(
    food_access: DataFrame, insecurity: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Classify counties by grocery stores per capita, sorted in ascending order."""
    return (
        join_for_year(year, food_access, insecurity)
        .select(
            "county_name",
            "grocery_stores_per_10k",
            "low_income_low_access_pct",
            "insecurity_rate",
            labels.GROCERY_ACCESS.label("grocery_stores_per_10k").alias(
                "grocery_access_tier"
            ),
        )
        .orderBy("grocery_stores_per_10k", "county_name")
    )


def income_bracket_summary(
    census: DataFrame, insecurity: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute unweighted mean insecurity and poverty rates and total meal gap per income bracket."""
    return (
        join_for_year(year, census, insecurity)
        .groupBy(labels.INCOME_BRACKETS.label("median_income").alias("income_bracket"))
        .agg(
            F.count("*").alias("county_count"),
            round_mean("insecurity_rate", 2).alias("avg_insecurity_rate"),
            round_mean("poverty_rate", 2).alias("avg_poverty_rate"),
            decimal_sum("meal_gap_millions").alias("total_meal_gap"),
        )
        .orderBy(F.desc("avg_insecurity_rate"), "income_bracket")
    )


def county_kpis(profile: DataFrame) -> DataFrame:
    """Aggregate the county profile into a single row of KPIs."""
    return profile.agg(
        F.count("*").alias("counties_tracked"),
        F.avg("latest_insecurity_rate").alias("avg_insecurity_rate"),
        F.max("latest_insecurity_rate").alias("worst_insecurity_rate"),
        F.coalesce(decimal_sum("meal_gap_millions"), F.lit(0.0)).alias(
            "total_meal_gap"
        ),
    )


def poverty_vs_insecurity(
    census: DataFrame, insecurity: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the county profile columns plotted on the dashboard, using only two source tables."""
    return join_for_year(year, census, insecurity, how="left").select(
        "county_name",
        "poverty_rate",
        F.col("insecurity_rate").alias("latest_insecurity_rate"),
        "meal_gap_millions",
    )


def top_counties(profile: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` counties by insecurity rate, with position, severity and label."""
    rate = F.col("latest_insecurity_rate")
    top_n = (
        profile.filter(rate.isNotNull())
        .orderBy(rate.desc(), "county_name")
        .limit(count)
    )
    sorted_counties = F.sort_array(
        F.collect_list(F.struct((-rate).alias("order"), "county_name", rate))
    )
    return (
        top_n.agg(sorted_counties.alias("counties"))
        .select(F.posexplode("counties"))
        .select(
            (F.col("pos") + 1).cast("long").alias("top_position"),
            "col.county_name",
            "col.latest_insecurity_rate",
        )
        .withColumns(
            {"severity": labels.SEVERITY.label(rate), "bar_label": PERCENT.text(rate)}
        )
    )
