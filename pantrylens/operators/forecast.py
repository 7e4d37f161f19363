"""Linear forecasting and backtesting of county insecurity rates.

The regression is fitted to a county's *usable* years: those with a year-over-year change, which
requires a rate in both the current and previous rows. This excludes each county's first year.
Forecasts extrapolate from the last observed rate, not the fitted value, and are floored at zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pantrylens.functions import labels
from pantrylens.functions.accuracy import mean_absolute_error, r_squared
from pantrylens.functions.exact import (
    DECIMAL,
    Arithmetic,
    decimal_sum,
    over,
    round_exact,
)
from pantrylens.operators.series import yearly_window

MIN_USABLE_YEARS = 3


def linear_forecast(
    insecurity: DataFrame, horizon: int = 2, include_first_year: bool = False
) -> DataFrame:
    """Compute each county's slope, trajectory and ``forecast_1`` to ``forecast_<horizon>``.

    Counties with fewer than three usable years are excluded. With ``include_first_year``, every
    year with a non-null rate is usable.
    """
    fitted = (
        _with_regression_points(insecurity, include_first_year)
        .filter(F.col("y").isNotNull())
        .groupBy("county_name")
        .agg(
            F.max("year").alias("latest_year"),
            F.max_by("y", "year").alias("latest_rate"),
            *_least_squares_sums(),
        )
        .filter(F.col("points") >= MIN_USABLE_YEARS)
        .select("county_name", "latest_year", "latest_rate", _slope().alias("slope"))
    )
    forecasts = {
        f"forecast_{years_ahead}": _projected_rate("latest_rate", years_ahead)
        for years_ahead in range(1, horizon + 1)
    }
    return fitted.withColumns(
        {**forecasts, "trajectory": labels.classify_trajectory("slope")}
    )


def forecast_backtest(insecurity: DataFrame) -> DataFrame:
    """Compare one-year forecast error with a naive no-change baseline, by year and trajectory.

    Each fit uses an expanding window up to a usable year and is evaluated on the next calendar year.
    """
    county_window = yearly_window()
    expanding_window = county_window.rowsBetween(Window.unboundedPreceding, 0)
    predictions = (
        _with_regression_points(insecurity)
        .select(
            F.col("y").alias("last_rate"),
            F.lead("insecurity_rate").over(county_window).alias("actual"),
            (F.lead("year").over(county_window) - F.col("year")).alias("years_ahead"),
            (F.col("year") + 1).alias("year"),
            *_least_squares_sums(expanding_window),
        )
        .filter((F.col("points") >= MIN_USABLE_YEARS) & (F.col("years_ahead") == 1))
        .dropna(subset=["last_rate", "actual"])
        .withColumn("slope", _slope())
        .withColumn("forecast", _projected_rate("last_rate", 1))
    )
    return predictions.groupBy(
        "year", labels.classify_trajectory("slope").alias("trajectory")
    ).agg(
        F.count("*").alias("cases"),
        mean_absolute_error("actual", "forecast").alias("mae"),
        mean_absolute_error("actual", "last_rate").alias("naive_mae"),
        r_squared("actual", "forecast").alias("r2"),
    )


def _with_regression_points(
    insecurity: DataFrame, include_first_year: bool = False
) -> DataFrame:
    """Add ``x`` (years since the county's first year) and ``y`` (rate), null for unusable years."""
    rate = F.col("insecurity_rate")
    county_window = yearly_window()
    is_usable = rate.isNotNull()
    if not include_first_year:
        is_usable &= F.lag(rate).over(county_window).isNotNull()
    years_elapsed = (F.col("year") - F.min("year").over(county_window)).cast("double")
    return insecurity.withColumns(
        {"x": F.when(is_usable, years_elapsed), "y": F.when(is_usable, rate)}
    )


def _least_squares_sums(window: WindowSpec | None = None) -> list[Column]:
    x, y = F.col("x"), F.col("y")
    return [
        over(F.count(y), window).alias("points"),
        over(F.sum(x), window).alias("sum_x"),
        over(F.sum(x * x), window).alias("sum_xx"),
        decimal_sum(y, window).alias("sum_y"),
        decimal_sum(x * y, window).alias("sum_xy"),
    ]


def _slope() -> Column:
    """Return the least-squares slope, rounded to 6 decimal places.

    Rounding keeps floating-point error from pushing a slope of exactly 0.3 over the threshold.
    """

    def compute_slope(arithmetic: Arithmetic) -> Column:
        points, sum_x = F.col("points"), F.col("sum_x")
        numerator = points.try_cast("int") * arithmetic.real("sum_xy") - sum_x.try_cast(
            "int"
        ) * arithmetic.real("sum_y")
        return F.try_divide(
            numerator, arithmetic.whole(points * F.col("sum_xx") - sum_x * sum_x)
        )

    return round_exact(compute_slope, 6)


def _projected_rate(rate_col: str, years_ahead: int) -> Column:
    exact_projection = (
        DECIMAL.real(rate_col) + years_ahead * DECIMAL.real("slope")
    ).cast("double")
    return F.greatest(
        F.coalesce(exact_projection, F.col(rate_col) + years_ahead * F.col("slope")),
        F.lit(0.0),
    )
