"""Geospatial analysis of ZIP risk. ZIPs without valid coordinates are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.geo import grid_cell, has_valid_coordinates
from pantrylens.operators.keyed import join_lookup
from pantrylens.operators.nearest import nearest_within
from pantrylens.operators.regions import label_regions
from pantrylens.runtime import checkpoint

CELLS_PER_DEGREE = 20
# The lower bound of the Moderate band.
AT_RISK_SCORE = 30.0
SEARCH_RADIUS_KM = 10.0

_CELL_COLUMNS = ["cell_row", "cell_col"]


def is_at_risk(min_score: float = AT_RISK_SCORE) -> Column:
    """Return whether a ZIP counts towards a hotspot."""
    return has_valid_coordinates() & (F.col("raw_risk_score") >= min_score)


def risk_heatmap_cells(
    zips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate scored ZIPs by grid cell and identify each cell's highest-risk ZIP."""
    score = F.col("raw_risk_score")
    return (
        zips.filter(has_valid_coordinates() & score.isNotNull())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.count("*").alias("zip_count"),
            F.zeroifnull(F.sum("total_pop")).alias("population"),
            F.avg(score).alias("avg_risk_score"),
            F.max(score).alias("max_risk_score"),
            F.min(F.struct(-score, "zip_code"))["zip_code"].alias("riskiest_zip"),
        )
    )


def risk_hotspot_regions(
    zips: DataFrame,
    min_score: float = AT_RISK_SCORE,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Group contiguous grid cells with at-risk ZIPs into regions keyed by their lowest ZIP code."""
    cell_counties = checkpoint(
        zips.filter(is_at_risk(min_score))
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*_CELL_COLUMNS, "county")
        .agg(
            F.min("zip_code").alias("first_zip"),
            F.count("*").alias("zip_count"),
            F.sum("total_pop").alias("population"),
            F.max("raw_risk_score").alias("max_risk_score"),
        )
    )
    regions = label_regions(
        cell_counties.select(*_CELL_COLUMNS).distinct(), 180 * cells_per_degree
    )
    return (
        cell_counties.join(regions, _CELL_COLUMNS)
        .groupBy("region")
        .agg(
            F.min("first_zip").alias("hotspot_id"),
            F.count_distinct(*_CELL_COLUMNS).alias("cells"),
            F.sum("zip_count").alias("zip_count"),
            F.count_distinct("county").alias("counties"),
            F.zeroifnull(F.sum("population")).alias("population"),
            F.max("max_risk_score").alias("max_risk_score"),
        )
        .drop("region")
    )


def nearest_served_zip(
    zips: DataFrame, partners: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Find the nearest served ZIP (its county has a partner) within range of each unserved ZIP."""
    served_counties = (
        partners.select("county").distinct().withColumn("served", F.lit(True))
    )
    geocoded = zips.filter(has_valid_coordinates()).select(
        "zip_code", "county", "latitude", "longitude"
    )
    flagged = checkpoint(
        join_lookup(geocoded, served_counties, ["county"], spread_by="zip_code")
    )
    unserved = flagged.filter(F.col("served").isNull())
    origins = unserved.withColumnRenamed("zip_code", "origin")
    # A nullable id makes both passes over the targets read the same columns and share a shuffle.
    target = F.when(F.col("served"), F.struct("zip_code", "county"))
    targets = flagged.filter("served").withColumn("target", target)
    nearest = nearest_within(origins, targets, radius_km).select(
        F.col("origin").alias("zip_code"),
        F.col("target.zip_code").alias("nearest_zip"),
        F.col("target.county").alias("nearest_county"),
        "distance_km",
    )
    return unserved.select("zip_code", "county").join(nearest, "zip_code", "left")
