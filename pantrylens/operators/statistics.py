"""Correlation and regression analysis of food insecurity against county indicators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.accuracy import has_variation
from pantrylens.functions.exact import snap_to_zero
from pantrylens.operators.selection import join_county_years
from pantrylens.runtime import summary_frame

INDICATORS = (
    "poverty_rate",
    "median_income",
    "snap_participation_rate",
    "unemployment_rate_annual",
    "food_desert_score",
    "grocery_stores_per_10k",
    "low_income_low_access_pct",
)
RISK_INDEX_INPUTS = (
    "poverty_rate",
    "unemployment_rate_annual",
    "food_desert_score",
    "snap_participation_rate",
)

# Features are treated as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def indicator_correlations(
    census: DataFrame,
    food_access: DataFrame,
    insecurity: DataFrame,
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Compute the Pearson correlation between each indicator and the insecurity rate, per year."""
    pairs_df = (
        join_county_years(insecurity, census, food_access, how="left")
        .unpivot(["year", "insecurity_rate"], list(indicators), "indicator", "value")
        .dropna()
    )
    stddev_product = F.stddev_pop("value") * F.stddev_pop("insecurity_rate")
    pearson = snap_to_zero(
        F.try_divide(F.covar_pop("value", "insecurity_rate"), stddev_product)
    )
    return pairs_df.groupBy("year", "indicator").agg(
        F.count("*").alias("pairs"),
        F.when(
            has_variation("value") & has_variation("insecurity_rate"), pearson
        ).alias("correlation"),
    )


def insecurity_driver_regression(
    census: DataFrame, food_access: DataFrame, insecurity: DataFrame
) -> DataFrame:
    """Regress the observed insecurity rate on the risk index inputs, across all county-years."""
    county_years_df = join_county_years(insecurity, census, food_access)
    return least_squares(county_years_df, "insecurity_rate", RISK_INDEX_INPUTS)


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares with an intercept on complete rows and return one row per term.

    Coefficients are derived from means and covariances computed in a single aggregation. They are
    null if the solution is not unique, whereas a library solver would silently pick one.
    """
    cols = [*features, target]
    moments = (
        df.dropna(subset=cols)
        .agg(
            F.count("*").alias("observations"),
            F.array(*(F.avg(name) for name in cols)).alias("means"),
            F.array(*(has_variation(name) for name in cols)).alias("varying"),
            F.array(*(F.covar_pop(*sorted((a, b))) for a in cols for b in cols)).alias(
                "joint"
            ),
        )
        .first()
    )
    coefficients, r2 = [None] * len(cols), None
    if all(moments.varying[:-1]):
        covariance = np.reshape(moments.joint, (len(cols), len(cols)))
        slopes = _solve_normal_equations(covariance[:-1, :-1], covariance[:-1, -1])
        if slopes is not None:
            coefficients = [moments.means[-1] - slopes @ moments.means[:-1], *slopes]
            r2 = (
                slopes @ covariance[:-1, -1] / covariance[-1, -1]
                if moments.varying[-1]
                else None
            )
    terms = zip(["intercept", *features], coefficients, strict=True)
    return summary_frame(
        df.sparkSession,
        [(term, coefficient, moments.observations, r2) for term, coefficient in terms],
        "term string, coefficient double, observations bigint, r2 double",
    )


def _solve_normal_equations(
    cov_xx: np.ndarray, cov_xy: np.ndarray
) -> np.ndarray | None:
    stddev = np.sqrt(np.diag(cov_xx))
    correlation = cov_xx / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlation, cov_xy / stddev) / stddev
