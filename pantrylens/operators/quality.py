"""Data quality checks on source tables: invalid values and rows that joins would silently drop."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from pantrylens.functions.text import ZIP_DIGITS, normalize_county_name
from pantrylens.operators.keyed import top_per_key
from pantrylens.operators.zips import flatten_zip_directory

# Inclusive bounds for specific columns. Other rate and share columns are percentages, and all
# remaining numeric columns are counts or amounts, which must be non-negative.
VALUE_LIMITS = {
    "unemployment_rate_annual": (0, 100),
    "food_desert_score": (1, 10),
    "geographic_reach_score": (0, 1),
    "month": (1, 12),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each table, computed in a single query."""
    count_dfs = (
        df.agg(F.lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)


def source_quality_report(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate row, null and out-of-range counts for each column of the raw tables."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in raw_tables.items())
    )


def census_name_lookup(census: DataFrame) -> DataFrame:
    """Map each normalized county name (``normal``) to its census spelling (``suggested_name``).

    If several names normalize to the same value, pick the one with the most years of data,
    breaking ties by name.
    """
    year_counts_df = census.groupBy("county_name").agg(F.count("*").alias("years"))
    return top_per_key(
        year_counts_df.withColumn("normal", normalize_county_name("county_name")),
        ["normal"],
        [F.desc("years"), F.asc("county_name")],
        1,
        "choice",
    ).select("normal", F.col("county_name").alias("suggested_name"))


def unmatched_county_names(
    census: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return county names in ``tables`` that are missing from the census, with suggested matches."""
    known_df = census.select("county_name").distinct()
    suggestions_df = census_name_lookup(census)
    names_df = reduce(
        DataFrame.union, (_county_names(name, df) for name, df in tables.items())
    )
    return (
        names_df.groupBy("table_name", "county_name")
        .agg(F.count("*").alias("row_count"))
        .join(known_df, "county_name", "left_anti")
        .withColumn("normal", normalize_county_name("county_name"))
        .join(suggestions_df, "normal", "left")
        .select("table_name", "county_name", "row_count", "suggested_name")
    )


def zip_directory_mismatches(directory: DataFrame, zips: DataFrame) -> DataFrame:
    """Return ZIP codes missing from either table, or listed under other counties in the directory.

    Uses a union and two aggregations instead of a join, so neither duplicate rows nor a ZIP code
    listed under many counties can cause skew.
    """
    listings_df = flatten_zip_directory(directory).select(
        "zip_code",
        "county",
        F.lit(True).alias("listed"),
        F.lit(False).alias("measured"),
    )
    measured_df = zips.select("zip_code", "county", F.lit(False), F.lit(True))
    listed = F.col("listed")
    measured = F.col("measured")
    has_county = F.col("county").isNotNull()
    per_zip_df = (
        listings_df.union(measured_df)
        .groupBy("zip_code", "county")
        .agg(F.max(listed).alias("listed"), F.max(measured).alias("measured"))
        .groupBy("zip_code")
        .agg(
            F.max(listed).alias("listed"),
            F.max(measured).alias("measured"),
            F.max(listed & measured & has_county).alias("agrees"),
            F.max(F.when(measured, F.col("county"))).alias("county"),
            F.count_if(listed & has_county).alias("listed_counties"),
        )
    )
    issue = (
        F.when(~listed, "not_in_directory")
        .when(~measured, "no_indicators")
        .when(~F.col("agrees"), "other_county")
        .when(F.col("listed_counties") > 1, "several_counties")
    )
    return per_zip_df.select(
        "zip_code", issue.alias("issue"), "county", "listed_counties"
    ).filter(F.col("issue").isNotNull())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table in one scan and one shuffle, using distinct rows and their frequencies."""

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("copies"))))

    column_metrics = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            count_where(F.col(field.name).isNull()).alias("null_count"),
            count_where(~is_in_range(field)).alias("out_of_range"),
        )
        for field in df.schema
    ]
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .agg(
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.zeroifnull(F.sum(F.col("copies") - 1)).alias("repeated_rows"),
            F.array(*column_metrics).alias("findings"),
        )
        .select("row_count", "repeated_rows", F.inline("findings"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "repeated_rows",
            "null_count",
            "out_of_range",
        )
    )


def is_in_range(field: StructField) -> Column:
    """Check that a column's value is within bounds. Nulls in bounded columns evaluate to null."""
    value = F.col(field.name)
    if field.name == "zip_code":
        return value.rlike(rf"\A[0-9]{{{ZIP_DIGITS}}}\z")
    if field.name in VALUE_LIMITS:
        return value.between(*VALUE_LIMITS[field.name])
    if field.name.endswith(("_rate", "_pct")):
        return value.between(0, 100)
    return value >= 0 if isinstance(field.dataType, NumericType) else F.lit(True)


def county_column_name(df: DataFrame) -> str:
    """Return the name of the table's county column."""
    return "county_name" if "county_name" in df.columns else "county"


def _county_names(table_name: str, df: DataFrame) -> DataFrame:
    county_col = F.col(county_column_name(df))
    return df.filter(county_col.isNotNull()).select(
        F.lit(table_name).alias("table_name"), county_col.alias("county_name")
    )
