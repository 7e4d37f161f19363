"""Data quality checks for the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators import labor, quality
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.sources.schemas import CENSUS, CORE_TABLES, ZIP_DIRECTORY, ZIPS


def source_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate rows and per-column null and out-of-range values in the six core sources."""
    catalog = Catalog.of(spark, source)
    return quality.source_quality_report(
        {table.name: catalog.delivered(table) for table in CORE_TABLES}
    )


def unmatched_county_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find county names that census joins silently drop, and suggest the likely match."""
    catalog = Catalog.of(spark, source)
    non_census_dfs = {
        table.name: catalog.prepared(table) for table in CORE_TABLES if table != CENSUS
    }
    return quality.unmatched_county_names(catalog.census, non_census_dfs)


def labor_series_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in the monthly series, which misalign month-over-month and rolling metrics."""
    return labor.labor_series_gaps(Catalog.of(spark, source).labor)


def zip_directory_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find mismatches between the ZIP directory and the ZIP indicators."""
    catalog = Catalog.of(spark, source)
    return quality.zip_directory_mismatches(
        catalog.delivered(ZIP_DIRECTORY), catalog.delivered(ZIPS)
    )
