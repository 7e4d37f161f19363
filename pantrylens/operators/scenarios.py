"""Risk scenario analysis using alternative weights or the latest unemployment data."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.exact import Arithmetic, round_difference, round_exact
from pantrylens.functions.labels import RISK_BANDS
from pantrylens.functions.scores import (
    RISK_WEIGHTS,
    RiskWeights,
    risk_factors,
    unrounded_risk_score,
)
from pantrylens.operators.keyed import join_lookup, latest_per_key
from pantrylens.operators.ranking import Descending, with_rank
from pantrylens.operators.revisions import (
    RELEASE_KEY,
    RELEASE_VERSION,
    is_valid_release,
)

# All combinations of keeping, lowering or raising the four weights. The first is the baseline.
_WEIGHT_SHIFTS = [list(shifts) for shifts in product((0, -1, 1), repeat=4)]


def risk_weight_sensitivity(
    counties: DataFrame, weights: RiskWeights, step: float
) -> DataFrame:
    """Return each county's baseline index and rank, and its rank range as weights shift by ``step``.

    ``counties`` has one row per county; those missing any of the four risk inputs are excluded.
    Indexes are rounded to 6 decimals before ranking, and shifted weights are not renormalized.
    """
    unemployment_col = "unemployment_rate_annual"

    def compute_risk_index(arith: Arithmetic) -> Column:
        deltas = risk_factors(
            RiskWeights(step, step, step, step), unemployment_col, arith
        ).values()
        adjustments = (F.col("shifts")[i] * delta for i, delta in enumerate(deltas))
        return reduce(
            add, adjustments, unrounded_risk_score(weights, unemployment_col, arith)
        )

    shifts = F.from_json(F.lit(str(_WEIGHT_SHIFTS)), "array<array<tinyint>>")
    scenarios_df = (
        counties.filter(unrounded_risk_score(weights, unemployment_col).isNotNull())
        .select("*", F.posexplode(shifts).alias("weighting", "shifts"))
        .select(
            "county_name",
            "weighting",
            round_exact(compute_risk_index, 6).alias("index"),
        )
    )
    return (
        with_rank(scenarios_df, "rank", [Descending("index")], within=["weighting"])
        .groupBy("county_name")
        .agg(
            F.min_by("index", "weighting").alias("base_index"),
            F.min_by("rank", "weighting").alias("base_rank"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            F.count_if(F.col("rank") <= 20).alias("times_in_top_twenty"),
        )
    )


def zip_risk_early_warning(
    zips: DataFrame, releases: DataFrame, labor: DataFrame
) -> DataFrame:
    """Rescore each ZIP with its county's latest unemployment change and flag risk band increases.

    The change is measured against the same month of the prior year to remove seasonality.
    """
    latest_df = latest_per_key(
        releases.filter(is_valid_release()),
        ["county_name"],
        ["year", "month", *RELEASE_VERSION],
    )
    prior_year_df = labor.select(
        "county_name",
        F.try_add("year", F.lit(1)).alias("year"),
        "month",
        F.col("unemployment_rate").alias("earlier_rate"),
    )
    changes_df = latest_df.join(prior_year_df, list(RELEASE_KEY)).select(
        F.col("county_name").alias("county"),
        round_difference("unemployment_rate", "earlier_rate", 2).alias(
            "unemployment_change"
        ),
    )

    def compute_current_risk(arith: Arithmetic) -> Column:
        adjustment = arith.constant(RISK_WEIGHTS.unemployment) * arith.real(
            "unemployment_change"
        )
        return unrounded_risk_score(RISK_WEIGHTS, n=arith) + adjustment

    has_risen = RISK_BANDS.position("current_band") < RISK_BANDS.position("risk_band")
    return (
        join_lookup(zips, changes_df, ["county"], spread_by="zip_code")
        .withColumn("current_risk_score", round_exact(compute_current_risk, 2))
        .select(
            "zip_code",
            "county",
            "unemployment_change",
            "raw_risk_score",
            "current_risk_score",
        )
        .withColumn("risk_band", RISK_BANDS.label("raw_risk_score"))
        .withColumn("current_band", RISK_BANDS.label("current_risk_score"))
        .withColumn("warning", has_risen)
    )
