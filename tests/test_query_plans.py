"""Tests that physical query plans scale to large datasets."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from pantrylens.plans import build, counties, partners, quality, trends, views, zips
from pantrylens.plans.catalog import Catalog
from pantrylens.plans.registry import all_queries
from pantrylens.sources.store import Store

READ_ONLY_MODULES = {
    module.__name__ for module in (counties, partners, quality, trends, views, zips)
}
QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in READ_ONLY_MODULES
}


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def stored(spark, sample_dir, tmp_path_factory) -> Catalog:
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    return build.store_tables(Catalog(spark, sample_dir), store)


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_shuffles(df) -> int:
    return explain_plan(df).count(" Exchange ")


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_forced_broadcast_row_udf_or_single_partition_bottleneck(
    spark, sample_dir, name
):
    plan = explain_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        "Aggregate(keys=[], functions=[partial_" in node
        for node in single_partition_inputs
    )


def test_filters_and_projections_are_pushed_down_to_source_files(spark, sample_dir):
    plan = explain_plan(zips.county_zip_risk(spark, sample_dir, "Shire"), "formatted")
    assert "EqualTo(county,Shire)" in plan and "latitude" not in plan
    plan = explain_plan(counties.snap_coverage_gap(spark, sample_dir), "formatted")
    assert plan.count("EqualTo(year,2023)") == 2 and "median_income" not in plan


def test_single_zip_queries_push_down_zip_and_county_filters(spark, stored):
    zip_row = stored.zips.dropna().first()
    for query in (zips.zip_vs_county, zips.nearby_partners, zips.zip_card_texts):
        plan = explain_plan(
            query(spark, stored, zip_code=zip_row.zip_code), "formatted"
        )
        scans = re.findall("PushedFilters: .*", plan)
        assert len(scans) == 2 and all(
            f"EqualTo(county,{zip_row.county})" in scan for scan in scans
        )
    plan = explain_plan(
        zips.risk_factor_breakdown(spark, stored, zip_row.zip_code), "formatted"
    )
    assert f"EqualTo(zip_code,{zip_row.zip_code})" in plan


def test_ordering_by_tier_does_not_explode_rows(spark, stored):
    assert "Generate" not in explain_plan(partners.partners_by_tier(spark, stored))


def test_store_query_prunes_year_partitions(spark, stored):
    plan = explain_plan(counties.county_snapshot(spark, stored), "formatted")
    assert len(re.findall(r"PartitionFilters: .*= 2023", plan)) == 3


def test_county_joins_reuse_deduplication_shuffle(spark, sample_dir):
    assert count_shuffles(counties.poverty_vs_insecurity(spark, sample_dir)) == 2


def test_quartiles_do_not_shuffle_zips(spark, stored):
    assert count_shuffles(views.v_zip_risk(spark, stored)) == 0


@pytest.mark.parametrize(
    "query",
    [
        trends.insecurity_rolling,
        trends.unemployment_spikes,
        trends.deseasonalize_unemployment,
        partners.county_partner_ranking,
    ],
)
def test_window_and_sort_share_one_shuffle(spark, stored, query):
    assert count_shuffles(query(spark, stored)) == 1


def test_top_partners_per_county_are_limited_before_shuffle(spark, stored):
    plan = explain_plan(zips.nearby_partners(spark, stored))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)
