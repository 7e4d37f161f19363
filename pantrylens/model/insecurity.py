"""Small-area estimation of ZIP-level food insecurity from county-level observations.

A random forest is trained on the observed rates, using features available for both counties and
ZIPs. Its ZIP-level predictions are then scaled so that they average to each county's observed rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.accuracy import r_squared
from pantrylens.model.dataset import FEATURES, Target, with_test_flag
from pantrylens.model.forest import Forest, predict
from pantrylens.operators.keyed import join_lookup
from pantrylens.operators.selection import join_county_years
from pantrylens.runtime import checkpoint

# Exclude population because county and ZIP populations are not comparable.
COUNTY_INSECURITY_TARGET = Target(
    label="insecurity_rate",
    features=tuple(name for name in FEATURES if name != "total_pop"),
    key=("county_name", "year"),
    example="county and year with all five features and a rate",
)


def build_county_examples(
    census_df: DataFrame, food_access_df: DataFrame, insecurity_df: DataFrame
) -> DataFrame:
    """Return complete county-year rows, with ``is_test`` set for a seeded 20% sample of counties.

    A county's years are correlated, so splitting them across train and test would inflate scores.
    """
    target = COUNTY_INSECURITY_TARGET
    joined_df = join_county_years(census_df, food_access_df, insecurity_df)
    renamed_df = joined_df.withColumnRenamed(
        "unemployment_rate_annual", "unemployment_rate"
    )
    examples = checkpoint(
        renamed_df.select(*target.key, *target.features, target.label).dropna()
    )
    counties_df = with_test_flag(
        examples.select("county_name").distinct(), "county_name", F.lit(True)
    )
    return examples.join(counties_df, "county_name")


def holdout_r2(forest: Forest, split: DataFrame) -> Column:
    """Return the unrounded R-squared on the holdout counties as a literal column."""
    predictions_df = predict(forest, split.filter("is_test"), COUNTY_INSECURITY_TARGET)
    r2 = predictions_df.agg(
        r_squared(COUNTY_INSECURITY_TARGET.label, "prediction")
    ).first()[0]
    return F.lit(r2).cast("double")


def estimate_zip_rates(
    forest: Forest, zips: DataFrame, observed_df: DataFrame
) -> DataFrame:
    """Return each ZIP's ``model_rate`` and ``estimated_rate``, given one year of observed rates.

    Estimates are scaled so that each county's population-weighted mean equals its ``county_rate``.
    """
    model_rate = F.col("model_rate")
    predictions_df = predict(forest, zips, COUNTY_INSECURITY_TARGET)
    zip_rates_df = checkpoint(
        predictions_df.select(
            "zip_code", "county", "total_pop", F.col("prediction").alias("model_rate")
        )
    )
    population = F.col("total_pop").cast("double")
    county_means_df = (
        zip_rates_df.filter((population > 0) & model_rate.isNotNull())
        .groupBy("county")
        .agg((F.sum(model_rate * population) / F.sum(population)).alias("mean_rate"))
    )
    county_rates_df = observed_df.select(
        F.col("county_name").alias("county"),
        F.col("insecurity_rate").alias("county_rate"),
    ).join(county_means_df, "county", "left")
    estimate = F.try_divide(model_rate * F.col("county_rate"), F.col("mean_rate"))
    return join_lookup(
        zip_rates_df, county_rates_df, ["county"], spread_by="zip_code"
    ).select(
        "zip_code",
        "county",
        "county_rate",
        model_rate,
        estimate.alias("estimated_rate"),
    )
