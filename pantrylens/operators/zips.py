"""ZIP-level risk transformations."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions import labels, scores
from pantrylens.functions.exact import to_scaled_integer, snap_to_zero
from pantrylens.functions.text import ZIP_DIGITS, format_zip_code
from pantrylens.operators.keyed import join_lookup
from pantrylens.operators.partners import county_leaders
from pantrylens.operators.ranking import ntile_end_positions
from pantrylens.operators.views import v_zip_risk
from pantrylens.runtime import summary_frame


def flatten_zip_directory(directory: DataFrame, digits: int = ZIP_DIGITS) -> DataFrame:
    """Explode each county's ZIP array into rows with string ZIP codes, keeping duplicates."""
    return (
        directory.select("county", F.inline("zips"))
        .filter(F.col("zip") >= 0)
        .select(
            format_zip_code("zip", digits).alias("zip_code"),
            "county",
            "latitude",
            "longitude",
        )
    )


def zip_list(zips: DataFrame) -> DataFrame:
    """Return all ZIP codes in lexicographic order."""
    return zips.select("zip_code").orderBy("zip_code")


def zip_lookup(zips: DataFrame, zip_code: str | None = None) -> DataFrame:
    """Return one ZIP (the first by default) with its overall risk quartile, or no rows if unknown.

    The quartile is derived by counting higher-ranked ZIPs, which avoids a global sort.
    """
    schema = zips.withColumn("risk_quartile", F.lit(None).cast("long")).schema
    zip_row = filter_by_zip(zips, zip_code).orderBy("zip_code").first()
    if zip_row is None:
        return summary_frame(zips.sparkSession, [], schema)
    score = F.col("raw_risk_score")
    zip_score = F.lit(zip_row.raw_risk_score)
    is_riskier = F.coalesce(score > zip_score, score.isNotNull())
    is_ahead = is_riskier | (
        score.eqNullSafe(zip_score) & (F.col("zip_code") < zip_row.zip_code)
    )
    num_ahead, total = zips.agg(F.count_if(is_ahead), F.count("*")).first()
    quartile = 1 + bisect_right(ntile_end_positions(total, 4), num_ahead)
    return summary_frame(zips.sparkSession, [(*zip_row, quartile)], schema)


def filter_by_zip(df: DataFrame, zip_code: str | None) -> DataFrame:
    """Filter to one ZIP code by string comparison, or return all rows if ``zip_code`` is None."""
    return df if zip_code is None else df.filter(F.col("zip_code") == zip_code)


def run_for_zip(
    query: Callable[..., DataFrame],
    zip_code: str | None,
    zips: DataFrame,
    *other_dfs: DataFrame,
) -> DataFrame:
    """Run ``query(zips, *other_dfs)`` for all ZIPs, or for one using only its county's rows."""
    if zip_code is None:
        return query(zips, *other_dfs)
    zip_row = filter_by_zip(zips, zip_code).select("county").first()
    county = zip_row.county if zip_row else None
    same_county = F.col("county") == F.lit(county)
    county_zips = (
        filter_by_zip(zips, zip_code) if county is None else zips.filter(same_county)
    )
    return filter_by_zip(
        query(county_zips, *(df.filter(same_county) for df in other_dfs)), zip_code
    )


def zip_risk_quartiles(zips: DataFrame) -> DataFrame:
    """Return all ZIPs by descending risk score, with quartiles labelled Critical to Low."""
    selected_df = zips.select(
        "zip_code",
        "county",
        "raw_risk_score",
        "poverty_rate",
        "unemployment_rate",
        "food_desert_score",
    )
    return (
        v_zip_risk(selected_df)
        .withColumn("risk_label", labels.RISK_QUARTILES.label("risk_quartile"))
        .orderBy(F.desc("raw_risk_score"), "zip_code")
    )


def approx_zip_quartiles(zips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Assign quartiles from approximate percentiles, with relative rank error <= ``1 / accuracy``.

    Tied scores share a quartile, and a null score gives a null quartile.
    """
    score = F.col("raw_risk_score")
    cut_points = zips.agg(
        F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy)
    ).scalar()
    quartile = 1 + sum((score <= cut_points[i]).cast("long") for i in range(3))
    return zips.select("zip_code", score, quartile.alias("risk_quartile"))


def approx_county_risk_percentiles(zips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate each county's p50, p90 and p99 risk score using bounded-size sketches."""
    score = F.col("raw_risk_score")
    percentiles = F.percentile_approx(score, [0.5, 0.9, 0.99], accuracy)
    return (
        zips.dropna(subset=["county", "raw_risk_score"])
        .groupBy("county")
        .agg(
            F.count("*").alias("scored_zips"),
            F.max(score).alias("max_score"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p90"),
            percentiles[2].alias("p99"),
        )
    )


def county_zip_risk(zips: DataFrame, county: str) -> DataFrame:
    """Return one county's ZIPs by descending risk score."""
    return (
        zips.filter(F.col("county") == county)
        .select(
            "zip_code",
            "county",
            "raw_risk_score",
            "poverty_rate",
            "unemployment_rate",
            "food_desert_score",
            "snap_participation_rate",
            "median_income",
        )
        .orderBy(F.desc("raw_risk_score"), "zip_code")
    )


def risk_factor_breakdown(
    zips: DataFrame, weights: scores.RiskWeights = scores.RISK_WEIGHTS
) -> DataFrame:
    """Unpivot each ZIP into four factor contributions that sum to its unrounded risk score."""
    factors = scores.risk_factors(weights)
    return zips.withColumns(factors).unpivot(
        "zip_code", list(factors), "factor", "contribution"
    )


def zip_vs_county(zips: DataFrame, county_facts: DataFrame | None = None) -> DataFrame:
    """Add ``county_avg`` (the county's mean score) and ``delta`` (the ZIP's score minus the mean).

    Each is a single division of integer hundredths, so it is the double nearest to the exact value
    and rounds the same way. Both are null for a ZIP with a null county. The same join adds the
    columns of ``county_facts``, which must have one row per ``county``.
    """
    hundredths = to_scaled_integer("raw_risk_score", 2)
    total = F.col("_total")
    count = F.col("_count")
    county_stats = zips.groupBy("county").agg(
        F.sum(hundredths).alias("_total"), F.count("raw_risk_score").alias("_count")
    )
    if county_facts is not None:
        county_stats = county_stats.join(county_facts, "county", "left")
    comparison_cols = {
        "county_avg": F.try_divide(total, count * 100),
        "delta": snap_to_zero(F.try_divide(hundredths * count - total, count * 100)),
    }
    joined_df = join_lookup(zips, county_stats, ["county"], spread_by="zip_code")
    return joined_df.withColumns(comparison_cols).drop("_total", "_count")


def nearby_partners(zips: DataFrame, partners: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` most efficient partners in each ZIP's county."""
    top_partners = county_leaders(partners, count)
    return join_lookup(
        zips, top_partners, ["county"], spread_by="zip_code", how="inner"
    ).select(
        "zip_code",
        "partner_position",
        "partner_id",
        "partner_name",
        "efficiency_tier",
        "annual_meals_delivered",
        "composite_efficiency_score",
    )


def risk_label_agreement(zips: DataFrame) -> DataFrame:
    """Count ZIPs for each combination of quartile label, lookup band and model bin.

    Each (band, bin) group covers a contiguous rank range, and there are at most nine groups. Their
    overlap with the quartiles is derived from the group sizes, which avoids a global sort.
    """
    score = F.col("raw_risk_score")
    bin_label = F.ifnull(labels.RISK_BINS.label(score), F.lit("Unlabelled"))
    groups = (
        zips.groupBy(
            labels.RISK_BANDS.label(score).alias("band"), bin_label.alias("bin")
        )
        .agg(
            F.count("*").alias("zips"),
            F.ifnull(F.max(score), F.lit(-math.inf)).alias("top"),
        )
        .collect()
    )
    groups.sort(key=lambda group: -group.top)
    group_bounds = list(accumulate((group.zips for group in groups), initial=0))
    quartile_bounds = [0, *ntile_end_positions(group_bounds[-1], 4)]
    quartiles = zip(
        labels.RISK_QUARTILES.labels, pairwise(quartile_bounds), strict=True
    )
    overlaps = [
        (
            quartile,
            group.band,
            group.bin,
            min(end, quartile_end) - max(start, quartile_start),
        )
        for quartile, (quartile_start, quartile_end) in quartiles
        for group, (start, end) in zip(groups, pairwise(group_bounds), strict=True)
    ]
    return summary_frame(
        zips.sparkSession,
        [overlap for overlap in overlaps if overlap[-1] > 0],
        "quartile_label string, band_label string, bin_label string, zip_count bigint",
    )
