"""Derived measures. Each function appends one column, row by row and without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions import labels, scores
from pantrylens.functions.exact import round_exact, round_ratio
from pantrylens.functions.text import NumberFormat

DAYS_PER_YEAR = 365
MEALS_PER_DAY = 3


def risk_score(
    zips: DataFrame, weights: scores.RiskWeights = scores.RISK_WEIGHTS
) -> DataFrame:
    """Add ``raw_risk_score``, a weighted score of poverty, unemployment, food desert, SNAP gap."""
    return zips.withColumn("raw_risk_score", scores.compute_risk_score(weights))


def risk_band(df: DataFrame, score_col: str = "raw_risk_score") -> DataFrame:
    """Add ``risk_band``, the label shown in the ZIP lookup. A null score maps to Low."""
    return df.withColumn("risk_band", labels.RISK_BANDS.label(score_col))


def predicted_risk_label(
    df: DataFrame, score_col: str = "predicted_risk_score"
) -> DataFrame:
    """Add ``risk_label``, the model's label. It is null for a score outside (0, 100]."""
    return df.withColumn("risk_label", labels.RISK_BINS.label(score_col))


def meals_per_dollar(partners: DataFrame) -> DataFrame:
    """Add ``meals_per_dollar``, rounded to 3 decimals; null for a zero budget."""
    return partners.withColumn(
        "meals_per_dollar",
        round_ratio("annual_meals_delivered", "annual_budget_usd", 3),
    )


def efficiency_score(
    partners: DataFrame, weights: scores.EfficiencyWeights = scores.EFFICIENCY_WEIGHTS
) -> DataFrame:
    """Add ``composite_efficiency_score``, weighting meals per dollar, people served and reach."""
    return partners.withColumn(
        "composite_efficiency_score", scores.compute_efficiency_score(weights)
    )


def efficiency_tier(
    partners: DataFrame, tiers: labels.ThresholdScale = labels.EFFICIENCY_TIERS
) -> DataFrame:
    """Add ``efficiency_tier``, Platinum to Bronze, from the rounded score. Null maps to Bronze."""
    return partners.withColumn(
        "efficiency_tier", tiers.label("composite_efficiency_score")
    )


def insecurity_count(df: DataFrame, population_col: str = "population") -> DataFrame:
    """Add ``insecurity_count``: the number of food-insecure people, truncated to an integer."""
    insecure_population = F.col(population_col) * F.col("insecurity_rate") / 100
    return df.withColumn("insecurity_count", insecure_population.try_cast("long"))


def meal_gap(df: DataFrame, meals_per_day: int = MEALS_PER_DAY) -> DataFrame:
    """Add ``meal_gap_millions``: annual meals for ``insecurity_count`` people, to 3 decimals."""
    millions_per_person = DAYS_PER_YEAR * meals_per_day / 1_000_000
    gap = round_exact(
        lambda n: n.whole("insecurity_count") * n.constant(millions_per_person), 3
    )
    return df.withColumn("meal_gap_millions", gap)


def with_partner_measures(partners: DataFrame) -> DataFrame:
    """Add meals per dollar, efficiency score and tier."""
    return efficiency_tier(efficiency_score(meals_per_dollar(partners)))


def with_insecurity_measures(insecurity: DataFrame) -> DataFrame:
    """Add the number of food-insecure people and their meal gap."""
    return meal_gap(insecurity_count(insecurity))


def format_measures(df: DataFrame, formats: Mapping[str, NumberFormat]) -> DataFrame:
    """Add ``<column>_text`` for each column in ``formats``."""
    return df.withColumns(
        {f"{name}_text": fmt.text(name) for name, fmt in formats.items()}
    )
