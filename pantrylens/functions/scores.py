"""Weighted scoring formulas for area risk and partner efficiency."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions.exact import FLOATING, Arithmetic, round_exact


@dataclass(frozen=True)
class RiskWeights:
    """Weights of the four risk factors. The factors are neither normalized nor clamped."""

    poverty: float = 0.35
    unemployment: float = 0.25
    food_desert: float = 0.25
    snap_gap: float = 0.15


@dataclass(frozen=True)
class EfficiencyWeights:
    """Partner efficiency weights and the targets at which components reach their full weight."""

    meals_per_dollar: float = 0.4
    population: float = 0.3
    reach: float = 0.3
    full_meals_per_dollar: float = 6.5
    full_population: int = 15_000


RISK_WEIGHTS = RiskWeights()
EFFICIENCY_WEIGHTS = EfficiencyWeights()


def risk_factors(
    weights: RiskWeights,
    unemployment_col: str = "unemployment_rate",
    n: Arithmetic = FLOATING,
) -> dict[str, Column]:
    """Return each factor's unrounded contribution to the risk score, keyed by display name."""
    snap_gap = n.constant(100) - n.real("snap_participation_rate")
    return {
        "Poverty Rate": n.constant(weights.poverty) * n.real("poverty_rate"),
        "Unemployment Rate": n.constant(weights.unemployment)
        * n.real(unemployment_col),
        "Food Desert Score": n.constant(weights.food_desert)
        * n.real("food_desert_score"),
        "SNAP Gap": n.constant(weights.snap_gap) * snap_gap,
    }


def unrounded_risk_score(
    weights: RiskWeights,
    unemployment_col: str = "unemployment_rate",
    n: Arithmetic = FLOATING,
) -> Column:
    """Sum the risk factors from left to right, returning null if any input is null."""
    return reduce(add, risk_factors(weights, unemployment_col, n).values())


def compute_risk_score(
    weights: RiskWeights, unemployment_col: str = "unemployment_rate"
) -> Column:
    """Compute the risk score, rounded to 2 decimal places."""
    return round_exact(lambda n: unrounded_risk_score(weights, unemployment_col, n), 2)


def compute_efficiency_score(weights: EfficiencyWeights) -> Column:
    """Compute a partner's uncapped score to 4 decimals; null for a null input or zero budget."""

    def compute_score(n: Arithmetic) -> Column:
        meals_term = F.try_divide(
            n.constant(weights.meals_per_dollar) * n.whole("annual_meals_delivered"),
            n.constant(weights.full_meals_per_dollar) * n.whole("annual_budget_usd"),
        )
        size_term = F.try_divide(
            n.constant(weights.population) * n.whole("population_served"),
            n.whole(F.lit(weights.full_population)),
        )
        return (
            meals_term
            + size_term
            + n.constant(weights.reach) * n.real("geographic_reach_score")
        )

    return round_exact(compute_score, 4)
