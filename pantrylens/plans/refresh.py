"""Jobs made of other jobs: the analysts' report pack, the full refresh and the update."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pantrylens.model.forest import FOREST_SETTINGS, ForestSettings
from pantrylens.operators.pages import county_status
from pantrylens.plans import (
    build,
    counties,
    merges,
    model,
    pages,
    partners,
    trends,
    views,
    zips,
)
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.runtime import map_concurrently, resolve_output_folder, summary_frame
from pantrylens.sources.exports import export_parquet
from pantrylens.sources.files import Journal
from pantrylens.sources.schemas import CORE_TABLES, FOCUS_COUNTIES
from pantrylens.sources.store import Store

Query = Callable[[SparkSession, Source], DataFrame]

ANALYST_REPORTS: tuple[Query, ...] = (
    counties.county_ranking,
    trends.insecurity_yoy,
    partners.county_partner_ranking,
    counties.county_snapshot,
    trends.unemployment_spikes,
    zips.zip_risk_quartiles,
    trends.unemployment_changes,
    counties.snap_coverage_gap,
    partners.meals_per_dollar_ranking,
    trends.insecurity_rolling,
    zips.county_zip_risk,
    counties.food_desert_tiers,
    counties.child_adult_gap,
    partners.org_type_summary,
    trends.recovery_status,
    counties.unemployment_insecurity_ratio,
    counties.county_risk_index,
    counties.grocery_access_tiers,
    partners.cost_per_person,
    counties.regional_summary,
    partners.volunteer_capacity,
    counties.income_bracket_summary,
)

DASHBOARD_PAGES: tuple[Query, ...] = (
    pages.zip_lookup_page,
    pages.county_dashboard_page,
    pages.partner_analytics_page,
    pages.trends_forecast_page,
)


def analyst_report_pack(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all 22 analyst reports from one state of the store; return their row counts."""
    output_dir = resolve_output_folder(spark, output_dir)
    tables = build.ensure_stored_catalog(spark, source, output_dir, CORE_TABLES)

    def write(report: Query) -> int:
        rows = report(spark, tables)
        return export_parquet(rows, f"{output_dir}/reports", report.__name__).count()

    counts = map_concurrently(spark, write, ANALYST_REPORTS)
    numbered = enumerate(zip(ANALYST_REPORTS, counts, strict=True), start=1)
    return summary_frame(
        spark,
        [(report.__name__, number, count) for number, (report, count) in numbered],
        "report string, report_number bigint, row_count bigint",
    )


def full_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Run the build, the model job and the four dashboard pages; return their row counts.

    A journal records each stage once its output is completely stored. A stopped refresh resumes
    at the first stage without a record, provided that deliveries, store and settings are still as
    it left them. Otherwise, and after a finished refresh, it starts from the beginning.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    store = Store(spark, build.store_dir(output_dir))
    tables = Catalog.of(spark, source).with_store(store)

    def run_build() -> int:
        build.build_store(spark, tables, output_dir)
        return sum(
            map_concurrently(
                spark, lambda table: store.read(table).count(), CORE_TABLES
            )
        )

    def run_model() -> int:
        return model.train_and_score_zips(spark, tables, output_dir, settings).count()

    def run_page(page: Query) -> int:
        return _write_page(tables, output_dir, page).count()

    stages = {"build_store": run_build, "train_and_score_zips": run_model}
    stages |= {page.__name__: partial(run_page, page) for page in DASHBOARD_PAGES}

    inputs = f"{tables.stamp(*CORE_TABLES, FOCUS_COUNTIES)} {settings}"
    journal = Journal(spark, f"{output_dir}/_refresh")
    last = journal.latest
    unchanged = (last.get("inputs"), last.get("store_version")) == (
        inputs,
        store.version,
    )
    done = last["done"] if unchanged and len(last["done"]) < len(stages) else {}
    for name, run in stages.items():
        if name not in done:
            done[name] = run()
            journal.append(
                {"inputs": inputs, "store_version": store.version, "done": done}
            )
    return summary_frame(
        spark,
        [(name, number, done[name]) for number, name in enumerate(stages, start=1)],
        "stage string, stage_number bigint, row_count bigint",
    )


def refresh_from_feeds(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the three feeds to the store, renew extracts and pages; return each county's status.

    Only tables that the store lacks are built. Every step can be repeated to the same effect, so a
    stopped update is simply run again.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    tables = build.store_missing_tables(
        Catalog.of(spark, source), output_dir, CORE_TABLES
    )
    merges.merge_labor_releases(spark, tables)
    merges.merge_partner_reports(spark, tables)
    merges.merge_insecurity_delivery(spark, tables)
    build.export_extracts(spark, tables, output_dir)
    map_concurrently(spark, partial(_write_page, tables, output_dir), DASHBOARD_PAGES)
    return county_status(views.v_county_profile(spark, tables), tables.partners)


def _write_page(tables: Catalog, output_dir: str, page: Query) -> DataFrame:
    return export_parquet(
        page(tables.spark, tables), f"{output_dir}/pages", page.__name__
    )
