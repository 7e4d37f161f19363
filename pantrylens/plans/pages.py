"""Queries for the four dashboard pages, backed by the tables stored by the build.

If the source is a raw data directory rather than a store, a page reads the store in its output
directory, first building only the missing tables. If the source is neither, the page is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators import cards, pages
from pantrylens.operators.selection import REPORT_YEAR
from pantrylens.operators.zips import run_for_zip, filter_by_zip
from pantrylens.plans.build import ensure_stored_catalog
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.runtime import resolve_output_folder
from pantrylens.sources.schemas import CENSUS, INSECURITY, PARTNERS, ZIPS, Table
from pantrylens.sources.store import Store, Write


def dashboard_catalog(
    spark: SparkSession, store_dir: str, source_dir: str | None = None
) -> Catalog:
    """Return a store-backed catalog that reads missing tables as empty instead of failing.

    ``source_dir`` is only needed for the list of focus counties.
    """
    return Catalog(spark, source_dir, Store(spark, store_dir), missing_ok=True)


def zip_lookup_page(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    zip_code: str | None = None,
) -> DataFrame:
    """Return the risk, county comparison and top three partners for one ZIP or all ZIPs."""
    catalog = _page_catalog(spark, source, output_dir, [ZIPS, PARTNERS])
    return run_for_zip(pages.zip_lookup_page, zip_code, catalog.zips, catalog.partners)


def publish_zip_cards(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    zip_code: str | None = None,
) -> DataFrame:
    """Write one lookup card record per ZIP and return the cards, optionally filtered by ZIP.

    Existing cards are replaced atomically. Files are range-partitioned by ZIP code, so
    ``fetch_zip_cards`` can look up a single card without a full scan.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    catalog = _page_catalog(spark, source, output_dir, [ZIPS, PARTNERS])
    cards_df = cards.zip_cards(catalog.zips, catalog.partners).repartitionByRange(
        "zip_code"
    )
    _card_store(spark, output_dir).commit(Write(cards.ZIP_CARDS, cards_df))
    return fetch_zip_cards(spark, output_dir, zip_code)


def fetch_zip_cards(
    spark: SparkSession, output_dir: str, zip_code: str | None = None
) -> DataFrame:
    """Read the cards for one ZIP or all ZIPs. The result is empty until they are published."""
    return filter_by_zip(
        _card_store(spark, output_dir).read(cards.ZIP_CARDS, missing_ok=True), zip_code
    )


def county_dashboard_page(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Compare poverty and food insecurity by county, labeling the 20 worst by severity."""
    catalog = _page_catalog(spark, source, output_dir, [CENSUS, INSECURITY])
    return pages.county_dashboard_page(catalog.census, catalog.insecurity, year)


def partner_analytics_page(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the efficiency leaderboard with each partner's position in the tier chart."""
    catalog = _page_catalog(spark, source, output_dir, [PARTNERS])
    return pages.partner_analytics_page(catalog.partners)


def trends_forecast_page(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    counties: Sequence[str] | None = None,
) -> DataFrame:
    """Return the formatted two-year forecast and trajectory for each focus county."""
    catalog = _page_catalog(spark, source, output_dir, [INSECURITY])
    return pages.trends_forecast_page(
        catalog.insecurity, catalog.chosen_counties(counties)
    )


def dashboard_headlines(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the headline KPIs for the county and partner pages, formatted for display."""
    catalog = Catalog.or_empty(spark, source)
    return pages.dashboard_headlines(
        catalog.census, catalog.insecurity, catalog.partners, year
    )


def _card_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(spark, f"{output_dir}/cards")


def _page_catalog(
    spark: SparkSession, source: Source, output_dir: str | None, needed: Sequence[Table]
) -> Catalog:
    return ensure_stored_catalog(
        spark, Catalog.or_empty(spark, source), output_dir, needed
    )
