"""The six shared views, exposed as DataFrame queries and as temp views for ad hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators import views
from pantrylens.operators.quality import row_counts
from pantrylens.operators.selection import REPORT_YEAR
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.runtime import checkpoint, map_concurrently
from pantrylens.sources.readers import MissingTableError
from pantrylens.sources.schemas import CORE_TABLES

RISING_COUNTIES_SQL = """
SELECT county_name, ranking.insecurity_rate, insecurity_rank, yoy_change, latest_unemployment
FROM v_insecurity_ranking AS ranking
JOIN v_insecurity_trends USING (county_name)
LEFT JOIN v_county_profile USING (county_name)
WHERE year = :year AND yoy_change > :min_change
"""


def v_insecurity_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return each county's yearly food insecurity rate and its year-over-year change."""
    return views.v_insecurity_trends(Catalog.of(spark, source).insecurity)


def v_partner_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each partner's meals per dollar, efficiency score and tier."""
    return views.v_partner_efficiency(Catalog.of(spark, source).partners)


def v_zip_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ZIP's risk score and risk quartile."""
    return views.v_zip_risk(Catalog.of(spark, source).zips)


def v_county_profile(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Join the four county-level sources into one profile per county."""
    catalog = Catalog.of(spark, source)
    return views.v_county_profile(
        catalog.census, catalog.food_access, catalog.labor, catalog.insecurity, year
    )


def v_unemployment_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return each county's monthly unemployment rate and its change."""
    return views.v_unemployment_trends(Catalog.of(spark, source).labor)


def v_insecurity_ranking(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank counties by food insecurity rate."""
    return views.v_insecurity_ranking(Catalog.of(spark, source).insecurity, year)


VIEWS = {
    view.__name__: view
    for view in (
        v_insecurity_trends,
        v_partner_efficiency,
        v_zip_risk,
        v_county_profile,
        v_unemployment_trends,
        v_insecurity_ranking,
    )
}
SQL_NAMES = (*(table.name for table in CORE_TABLES), *VIEWS)
_VIEWS_OF_ONE_YEAR = (v_county_profile, v_insecurity_ranking)


def get_view(catalog: Catalog, name: str, year: int = REPORT_YEAR) -> DataFrame:
    """Return a shared view or a prepared core table by name."""
    if name not in SQL_NAMES:
        raise MissingTableError(
            f"There is no view {name}. Choose from {', '.join(SQL_NAMES)}."
        )
    core_tables = {table.name: table for table in CORE_TABLES}
    if name in core_tables:
        return catalog.prepared(core_tables[name])
    view_kwargs = {"year": year} if VIEWS[name] in _VIEWS_OF_ONE_YEAR else {}
    return VIEWS[name](catalog.spark, catalog, **view_kwargs)


def define_views(
    catalog: Catalog, year: int = REPORT_YEAR, names: Sequence[str] = SQL_NAMES
) -> dict[str, DataFrame]:
    """Create or replace a temp view for each named table or view."""
    view_dfs = map_concurrently(
        catalog.spark, lambda name: get_view(catalog, name, year), names
    )
    for name, df in zip(names, view_dfs, strict=True):
        df.createOrReplaceTempView(name)
    return dict(zip(names, view_dfs, strict=True))


def register_views(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Register the six core tables and six views for SQL, and return their names and row counts."""
    registered_views = define_views(Catalog.of(spark, source), year)
    return row_counts({name: spark.table(name) for name in registered_views})


def load_view(
    spark: SparkSession,
    source: Source,
    name: str = "v_county_profile",
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Load a view by name and checkpoint it so that repeated reads do not recompute it.

    The result is empty before the first build.
    """
    return checkpoint(get_view(Catalog.or_empty(spark, source), name, year))


def sql_over_views(
    spark: SparkSession,
    source: Source,
    sql: str = RISING_COUNTIES_SQL,
    parameters: Mapping[str, Any] | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run ad hoc SQL with named parameters; by default, list counties with rising insecurity."""
    # Defining a ranked view scans its sort keys, so only register names that appear in the SQL.
    referenced_names = [name for name in SQL_NAMES if name in sql.lower()]
    define_views(Catalog.of(spark, source), year, referenced_names)
    return spark.sql(sql, args={"year": year, "min_change": 0.0, **(parameters or {})})
