"""Build stored tables, SQL views and CSV extracts for BI tools from the source data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.quality import row_counts
from pantrylens.operators.selection import REPORT_YEAR, filter_by_year
from pantrylens.plans import views
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.runtime import map_concurrently, resolve_output_folder
from pantrylens.sources.exports import export_csv
from pantrylens.sources.readers import MissingTableError
from pantrylens.sources.schemas import (
    CORE_TABLES,
    SOURCE_TABLES,
    STORED_TABLES,
    ZIPS,
    Table,
)
from pantrylens.sources.store import Store, Write

# Maps each exported view to its extract name. Extracts with a {year} placeholder in the name are
# filtered to that year.
_EXTRACTED_VIEWS = {
    "v_county_profile": "county_profile",
    "v_partner_efficiency": "partner_efficiency",
    "v_zip_risk": "zip_risk",
    "v_insecurity_trends": "insecurity_trends",
    "v_unemployment_trends": "unemployment_{year}",
}


def store_dir(output_dir: str) -> str:
    """Return the store directory under ``output_dir``."""
    return f"{output_dir}/store"


def extracts_dir(output_dir: str) -> str:
    """Return the CSV extracts directory under ``output_dir``."""
    return f"{output_dir}/extracts"


def resolve_store(catalog: Catalog, output_dir: str | None) -> Store:
    """Return a job's target store: the catalog's if set, otherwise the one under ``output_dir``."""
    return catalog.store or Store(
        catalog.spark, store_dir(resolve_output_folder(catalog.spark, output_dir))
    )


def store_tables(
    catalog: Catalog, store: Store, tables: Iterable[Table] = CORE_TABLES
) -> Catalog:
    """Overwrite stored core tables with prepared source data and return a store-backed catalog."""
    source_catalog = catalog.with_store(None)

    def build_write(table: Table) -> Write:
        return Write(STORED_TABLES[table], source_catalog.prepared(table))

    store.commit(*map_concurrently(catalog.spark, build_write, tables))
    return catalog.with_store(store)


def store_missing_tables(
    catalog: Catalog, output_dir: str | None, needed: Iterable[Table]
) -> Catalog:
    """Write any ``needed`` tables missing from the job's store and return a store-backed catalog.

    Existing tables are left unchanged, which preserves previously merged revisions.
    """
    store = resolve_store(catalog, output_dir)
    missing = [table for table in needed if not store.has(table)]
    return (
        store_tables(catalog, store, missing) if missing else catalog.with_store(store)
    )


def ensure_stored_catalog(
    spark: SparkSession, source: Source, output_dir: str | None, needed: Iterable[Table]
) -> Catalog:
    """Return a catalog for the source's store, or else the output store with missing tables added."""
    catalog = Catalog.of(spark, source)
    return (
        catalog if catalog.store else store_missing_tables(catalog, output_dir, needed)
    )


def build_store(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Store the six core tables, define the six views and export the five extracts.

    Returns the row count of each, computed from the stored data. The tables are committed
    atomically, so an interrupted build leaves the previous versions intact and is safe to rerun.
    """
    catalog = Catalog.of(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    defined = views.define_views(
        store_tables(catalog, resolve_store(catalog, output_dir)), year
    )
    outputs = {
        "table": {table.name: defined[table.name] for table in CORE_TABLES},
        "view": {name: defined[name] for name in views.VIEWS},
        "extract": _export_all(spark, defined, output_dir, year),
    }
    counts = (
        row_counts(dfs).select(F.lit(kind).alias("kind"), "*")
        for kind, dfs in outputs.items()
    )
    return reduce(DataFrame.union, counts)


def load_table(spark: SparkSession, source: Source, name: str = ZIPS.name) -> DataFrame:
    """Load a raw source table and validate it against its declared schema."""
    by_name = {table.name: table for table in SOURCE_TABLES}
    if name not in by_name:
        raise MissingTableError(
            f"There is no table {name}. Choose from {', '.join(by_name)}."
        )
    return Catalog.of(spark, source).delivered(by_name[name])


def save_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store the six core tables and return their row counts (the first build step only)."""
    catalog = Catalog.of(spark, source)
    stored_catalog = store_tables(catalog, resolve_store(catalog, output_dir))
    return row_counts(
        {table.name: stored_catalog.prepared(table) for table in CORE_TABLES}
    )


def export_extracts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export the five CSV extracts (the last build step only), for example after a merge."""
    defined = views.define_views(
        Catalog.of(spark, source), year, list(_EXTRACTED_VIEWS)
    )
    return row_counts(
        _export_all(spark, defined, resolve_output_folder(spark, output_dir), year)
    )


def export_county_profile(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export one profile per county as CSV."""
    return _export_view(spark, source, "v_county_profile", output_dir, year)


def export_partner_efficiency(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export every partner's meals per dollar, efficiency score and tier as CSV."""
    return _export_view(spark, source, "v_partner_efficiency", output_dir)


def export_zip_risk(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export every ZIP's risk score and quartile as CSV."""
    return _export_view(spark, source, "v_zip_risk", output_dir)


def export_insecurity_trends(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export each county's year-over-year change in food insecurity as CSV."""
    return _export_view(spark, source, "v_insecurity_trends", output_dir)


def export_unemployment_year(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export a year of monthly unemployment as CSV. January is compared with the prior December."""
    return _export_view(spark, source, "v_unemployment_trends", output_dir, year)


def _export_view(
    spark: SparkSession,
    source: Source,
    view: str,
    output_dir: str | None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    view_df = views.get_view(Catalog.of(spark, source), view, year)
    return _write_extract(view_df, view, resolve_output_folder(spark, output_dir), year)


def _write_extract(rows: DataFrame, view: str, output_dir: str, year: int) -> DataFrame:
    name = _EXTRACTED_VIEWS[view]
    extract_df = filter_by_year(rows, year) if "{year}" in name else rows
    return export_csv(extract_df, extracts_dir(output_dir), name.format(year=year))


def _export_all(
    spark: SparkSession, defined: Mapping[str, DataFrame], output_dir: str, year: int
) -> dict[str, DataFrame]:
    extracts = map_concurrently(
        spark,
        lambda view: _write_extract(defined[view], view, output_dir, year),
        _EXTRACTED_VIEWS,
    )
    names = (name.format(year=year) for name in _EXTRACTED_VIEWS.values())
    return dict(zip(names, extracts, strict=True))
