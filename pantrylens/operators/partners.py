"""Rankings and summary metrics for partner organisations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions import labels
from pantrylens.functions.exact import round_ratio, to_scaled_integer
from pantrylens.functions.text import INTEGER_WITH_COMMAS
from pantrylens.operators.keyed import top_per_key
from pantrylens.operators.ranking import Descending, with_rank, with_row_number

LEADERBOARD_COLUMNS = (
    "partner_id",
    "partner_name",
    "county",
    "efficiency_tier",
    "annual_meals_delivered",
    "meals_per_dollar",
    "population_served",
    "composite_efficiency_score",
)
_SPENDING_COLUMNS = (
    "partner_id",
    "partner_name",
    "county",
    "org_type",
    "annual_meals_delivered",
    "annual_budget_usd",
    "meals_per_dollar",
)


def assign_partner_ids(roster: DataFrame) -> DataFrame:
    """Assign consecutive ids from 1 to distinct roster rows, by listing time, then text columns."""
    order_by = ["listed_at", "partner_name", "county", "org_type"]
    numbered = with_row_number(roster.distinct(), "partner_id", order_by)
    return numbered.select("partner_id", *roster.columns)


def county_partner_ranking(partners: DataFrame, county: str | None = None) -> DataFrame:
    """Rank partners by efficiency score within each county, optionally filtered to ``county``."""
    county_filter = (
        F.col("county").isNotNull() if county is None else F.col("county") == county
    )
    filtered = partners.filter(county_filter).select(
        *_SPENDING_COLUMNS,
        "population_served",
        "composite_efficiency_score",
        "efficiency_tier",
    )
    order_by = [Descending("composite_efficiency_score")]
    return with_rank(filtered, "efficiency_rank", order_by, within=["county"])


def meals_per_dollar_ranking(partners: DataFrame) -> DataFrame:
    """Rank all partners by their unrounded meals per budget dollar."""
    ratios = partners.select(
        *_SPENDING_COLUMNS,
        "efficiency_tier",
        F.try_divide("annual_meals_delivered", "annual_budget_usd").alias("unrounded"),
    )
    ranked = with_rank(ratios, "mpd_rank", [Descending("unrounded")])
    return ranked.select(*_SPENDING_COLUMNS, "mpd_rank", "efficiency_tier")


def org_type_summary(partners: DataFrame) -> DataFrame:
    """Aggregate totals and unweighted mean efficiency by organisation type."""
    return (
        partners.groupBy("org_type")
        .agg(
            F.count("*").alias("num_organizations"),
            F.sum("annual_meals_delivered").alias("total_meals"),
            _mean_of_rounded("meals_per_dollar", 3).alias("avg_meals_per_dollar"),
            _mean_of_rounded("composite_efficiency_score", 4).alias(
                "avg_efficiency_score"
            ),
            F.sum("population_served").alias("total_population_served"),
        )
        .orderBy(F.desc("avg_efficiency_score"), "org_type")
    )


def cost_per_person(partners: DataFrame) -> DataFrame:
    """Compute cost and meals per person served, lowest cost first; null if nobody is served."""
    return partners.select(
        "partner_id",
        "partner_name",
        "county",
        "annual_budget_usd",
        "population_served",
        round_ratio("annual_budget_usd", "population_served", 2).alias(
            "cost_per_person"
        ),
        round_ratio("annual_meals_delivered", "population_served", 1).alias(
            "meals_per_person"
        ),
        "efficiency_tier",
    ).orderBy("cost_per_person", "partner_id")


def volunteer_capacity(partners: DataFrame) -> DataFrame:
    """Compute people and meals per volunteer, most meals first; null if there are no volunteers."""
    return partners.select(
        "partner_id",
        "partner_name",
        "volunteers",
        "population_served",
        round_ratio("population_served", "volunteers", 1).alias("people_per_volunteer"),
        "annual_meals_delivered",
        round_ratio("annual_meals_delivered", "volunteers", 0).alias(
            "meals_per_volunteer"
        ),
        "efficiency_tier",
    ).orderBy(F.desc("meals_per_volunteer"), "partner_id")


def partner_kpis(partners: DataFrame) -> DataFrame:
    """Return one row of KPIs. Meals per dollar is a mean of ratios, not a ratio of totals."""
    total_meals = F.coalesce(F.sum("annual_meals_delivered"), F.lit(0))
    return partners.agg(
        F.count("*").alias("total_partners"),
        total_meals.alias("total_meals"),
        INTEGER_WITH_COMMAS.text(total_meals).alias("total_meals_text"),
        F.avg("meals_per_dollar").alias("avg_meals_per_dollar"),
    )


def with_tier_order(partners: DataFrame) -> DataFrame:
    """Add ``tier_order``, 1 for Platinum to 4 for Bronze, and drop partners of any other tier."""
    tier_order = labels.EFFICIENCY_TIERS.position("efficiency_tier")
    return partners.withColumn("tier_order", tier_order).filter(F.col("tier_order") > 0)


def partners_by_tier(partners: DataFrame) -> DataFrame:
    """Return the tier chart's rows, sorted from Platinum to Bronze and then by partner id."""
    return (
        with_tier_order(partners)
        .orderBy("tier_order", "partner_id")
        .select(
            "efficiency_tier",
            "partner_id",
            "partner_name",
            "composite_efficiency_score",
        )
    )


def partner_leaderboard(partners: DataFrame) -> DataFrame:
    """Return all partners sorted by descending efficiency score."""
    return partners.select(*LEADERBOARD_COLUMNS).orderBy(*_efficiency_sort_order())


def county_leaders(partners: DataFrame, count: int = 3) -> DataFrame:
    """Return each county's ``count`` most efficient partners, ranked in ``partner_position``."""
    with_county = partners.filter(F.col("county").isNotNull())
    return top_per_key(
        with_county, ["county"], _efficiency_sort_order(), count, "partner_position"
    )


def county_supply(partners: DataFrame) -> DataFrame:
    """Aggregate ``partner_count`` and ``partner_meals`` by ``county_name``."""
    return partners.groupBy(F.col("county").alias("county_name")).agg(
        F.count("*").alias("partner_count"),
        F.sum("annual_meals_delivered").alias("partner_meals"),
    )


def _efficiency_sort_order() -> list[Column]:
    return [F.desc("composite_efficiency_score"), F.asc("partner_id")]


def _mean_of_rounded(column: str, scale: int) -> Column:
    """Return the exact mean of a column with ``scale`` decimals, rounded to the same scale."""
    return (
        round_ratio(F.sum(to_scaled_integer(column, scale)), F.count(column), 0)
        / 10.0**scale
    )
