"""Tests for the store build, dashboard pages, ad-hoc SQL, report pack and full refresh."""

from __future__ import annotations

from itertools import chain, pairwise

import pytest
from pyspark.sql import functions as F

from pantrylens.model.forest import ForestSettings
from pantrylens.plans import (
    build,
    counties,
    merges,
    model,
    pages,
    partners,
    refresh,
    trends,
    views,
    zips,
)
from pantrylens.plans.equivalent_sql import equivalent_sql
from pantrylens.sources import schemas
from pantrylens.sources.store import Store
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.deliveries import write_source_file
from tests.failures import Stopped, simulate_executor_loss, inject_failure

TINY_FOREST_SETTINGS = ForestSettings(trees=2, max_depth=2)


def run_reference_sql(query_name: str, source_dir: str):
    return run_sql(equivalent_sql(query_name), source_dir)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("built"))
    build.save_tables(spark, awkward_dir, output_dir)
    return pages.dashboard_catalog(spark, build.store_dir(output_dir), awkward_dir)


@pytest.mark.parametrize("page", refresh.DASHBOARD_PAGES)
def test_page_is_empty_with_same_schema_when_store_is_missing(
    spark, built, tmp_path, page
):
    empty_df = page(spark, str(tmp_path / "not built"))
    assert empty_df.collect() == []
    assert empty_df.dtypes == page(spark, built).dtypes


@pytest.mark.parametrize(
    "query", [pages.partner_analytics_page, zips.risk_hotspot_regions]
)
def test_query_accepts_store_directory_as_source(spark, built, awkward_dir, query):
    assert_same_rows(
        query(spark, built.store.root), run_reference_sql(query.__name__, awkward_dir)
    )


def test_loaded_view_is_materialized_or_empty_when_store_is_missing(
    spark, built, tmp_path
):
    assert views.load_view(spark, built, "v_zip_risk").inputFiles() == []
    empty_df = views.load_view(spark, str(tmp_path / "not built"), "v_zip_risk")
    assert (
        empty_df.isEmpty() and empty_df.dtypes == views.v_zip_risk(spark, built).dtypes
    )


def test_kpis_use_defaults_and_trends_are_empty_when_store_is_missing(spark, tmp_path):
    missing_dir = str(tmp_path / "not built")
    assert collect_tuples(counties.county_kpis(spark, missing_dir)) == [
        (0, None, None, 0.0)
    ]
    assert collect_tuples(partners.partner_kpis(spark, missing_dir)) == [
        (0, 0, "0", None)
    ]
    assert ("partner", "total_partners", "0") in collect_tuples(
        pages.dashboard_headlines(spark, missing_dir)
    )
    assert trends.focus_trends(spark, missing_dir).isEmpty()


def test_downstream_jobs_read_merged_rows_without_modifying_store(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path)
    build.save_tables(spark, sample_dir, output_dir)
    n_county_years = merges.merge_insecurity_delivery(
        spark, sample_dir, output_dir
    ).count()
    n_partners = merges.merge_partner_reports(spark, sample_dir, output_dir).count()
    merges.merge_labor_releases(spark, sample_dir, output_dir)
    version = Store(spark, build.store_dir(output_dir)).version

    page_results = {
        page.__name__: page(spark, sample_dir, output_dir)
        for page in refresh.DASHBOARD_PAGES
    }
    summary = refresh.analyst_report_pack(spark, sample_dir, output_dir)
    model.train_and_score_zips(spark, sample_dir, output_dir, TINY_FOREST_SETTINGS)

    assert Store(spark, build.store_dir(output_dir)).version == version
    counts = dict(collect_tuples(summary, "report", "row_count"))
    assert (
        counts["insecurity_yoy"]
        == n_county_years
        != run_reference_sql("insecurity_yoy", sample_dir).num_rows
    )
    assert (
        counts["cost_per_person"]
        == page_results["partner_analytics_page"].count()
        == n_partners
    )
    assert (2024,) in collect_tuples(
        page_results["trends_forecast_page"], "latest_year"
    )
    assert (2024,) in collect_tuples(
        spark.read.parquet(f"{output_dir}/reports/unemployment_changes"), "year"
    )


def test_headline_mean_at_midpoint_rounds_up(spark, tmp_path):
    rows = [
        {"county_name": str(n), "year": 2023, "insecurity_rate": 12.35}
        for n in range(7)
    ]
    for table in (schemas.CENSUS, schemas.INSECURITY):
        write_source_file(tmp_path, table, rows)
    write_source_file(tmp_path, schemas.PARTNERS, [])
    headlines = collect_tuples(pages.dashboard_headlines(spark, str(tmp_path)))
    assert ("county", "avg_insecurity_rate", "12.4%") in headlines


def test_single_zip_lookup_matches_row_in_full_page(spark, built):
    full_df = pages.zip_lookup_page(spark, built)
    for predicate in ("first_partner_id IS NOT NULL AND delta != 0", "county IS NULL"):
        row = full_df.filter(predicate).first()
        assert pages.zip_lookup_page(spark, built, zip_code=row.zip_code).collect() == [
            row
        ]
    assert pages.zip_lookup_page(spark, built, zip_code="7").isEmpty()
    assert zips.zip_lookup(spark, built, "7").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        zips.risk_factor_breakdown,
        zips.zip_vs_county,
        zips.nearby_partners,
        zips.zip_card_texts,
    ],
)
def test_single_zip_card_query_matches_filtered_full_result(spark, built, query):
    full_df = query(spark, built)
    null_county_row = built.zips.filter("county IS NULL").first()
    for zip_code in (full_df.dropna().first().zip_code, null_county_row.zip_code, "7"):
        assert_same_rows(
            query(spark, built, zip_code=zip_code),
            full_df.filter(F.col("zip_code") == zip_code),
        )


def test_zip_lookup_matches_view_at_quartile_boundaries(spark, built):
    ranked = (
        views.v_zip_risk(spark, built)
        .orderBy(F.desc("raw_risk_score"), "zip_code")
        .collect()
    )
    boundary_pairs = [
        pair
        for pair in pairwise(ranked)
        if pair[0].risk_quartile != pair[1].risk_quartile
    ]
    for row in chain(*boundary_pairs, ranked[-1:]):
        assert zips.zip_lookup(spark, built, row.zip_code).collect() == [row]


def test_fetch_zip_cards_reads_only_latest_published_cards(
    spark, built, sample_dir, tmp_path
):
    output_dir = str(tmp_path)
    assert pages.fetch_zip_cards(spark, output_dir, "000000001").isEmpty()
    stale_card = pages.publish_zip_cards(spark, sample_dir, output_dir).tail(1)[0]
    card = (
        pages.publish_zip_cards(spark, built, output_dir)
        .filter("size(partners) = 3")
        .first()
    )
    assert pages.fetch_zip_cards(spark, output_dir, card.zip_code).collect() == [card]
    assert pages.fetch_zip_cards(spark, output_dir, stale_card.zip_code).isEmpty()


def test_failed_refresh_completes_on_retry(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    with inject_failure(merges, "merge_insecurity_delivery"), pytest.raises(Stopped):
        refresh.refresh_from_feeds(spark, awkward_dir, output_dir)
    status = refresh.refresh_from_feeds(spark, awkward_dir, output_dir)
    assert_same_rows(status, run_reference_sql("refresh_from_feeds", awkward_dir))
    n_partners = run_reference_sql("merge_partner_reports", awkward_dir).num_rows
    assert (
        spark.read.parquet(f"{output_dir}/pages/partner_analytics_page").count()
        == n_partners
    )
    assert len(list((tmp_path / "extracts").iterdir())) == 5


def test_queries_filter_by_county(spark, built):
    full_df = partners.county_partner_ranking(spark, built)
    filtered_df = partners.county_partner_ranking(spark, built, county="Quillmarsh")
    assert_same_rows(filtered_df, full_df.filter(F.col("county") == "Quillmarsh"))
    assert zips.county_zip_risk(spark, built, county="Nowhere").isEmpty()
    county_names = ["O'Dell-Ouse", "Shire 2"]
    expected = views.v_insecurity_trends(spark, built).filter(
        F.col("county_name").isin(county_names)
    )
    assert_same_rows(trends.focus_trends(spark, built, counties=county_names), expected)
    assert trends.focus_trends(spark, built, counties=[]).isEmpty()


def test_sql_accepts_named_parameters_and_year_override(spark, built):
    sql = """SELECT year, insecurity_rank > 0 FROM V_INSECURITY_RANKING
             JOIN county_insecurity USING (county_name)
             WHERE county_name = :county AND year = :year"""
    county = (
        built.insecurity.filter("year = 2021 AND county_name LIKE '%\"%'")
        .first()
        .county_name
    )
    for _ in range(2):
        result = views.sql_over_views(spark, built, sql, {"county": county}, year=2021)
        assert collect_tuples(result) == [(2021, True)]


def test_report_pack_output_matches_reference_sql(spark, awkward_dir, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/reports/county_ranking")
    summary = collect_tuples(
        refresh.analyst_report_pack(spark, awkward_dir, str(tmp_path))
    )
    assert [report_number for _, report_number, _ in summary] == list(range(1, 23))
    for report, _, row_count in summary:
        expected = run_reference_sql(report, awkward_dir)
        assert row_count == expected.num_rows
        assert_same_rows(spark.read.parquet(f"{tmp_path}/reports/{report}"), expected)


@pytest.mark.parametrize(
    "query",
    [counties.underserved_counties, zips.risk_hotspot_regions, zips.nearest_served_zip],
)
def test_checkpointed_results_survive_executor_loss(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result, run_reference_sql(query.__name__, awkward_dir))


def assert_refreshed(spark, summary, source_dir: str, output_dir: str) -> None:
    table_counts = {
        row["name"]: row["row_count"]
        for row in run_reference_sql("save_tables", source_dir).to_pylist()
    }
    step_counts = {
        "build_store": sum(table_counts.values()),
        "train_and_score_zips": table_counts["zip_areas"],
    }
    for page in refresh.DASHBOARD_PAGES:
        expected = run_reference_sql(page.__name__, source_dir)
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/pages/{page.__name__}"), expected
        )
        step_counts[page.__name__] = expected.num_rows
    assert collect_tuples(summary) == [
        (name, n, count) for n, (name, count) in enumerate(step_counts.items(), 1)
    ]
