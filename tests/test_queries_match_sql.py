"""Tests that each query with a SQL equivalent matches it and has the expected sort order."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pantrylens.plans.equivalent_sql import equivalent_sql, has_equivalent_sql
from pantrylens.plans.registry import all_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if has_equivalent_sql(name)
}

DESCENDING_SORT_KEYS = {
    "child_adult_gap": "child_adult_gap",
    "county_risk_index": "weighted_risk_index",
    "county_snapshot": "insecurity_rate",
    "county_zip_risk": "raw_risk_score",
    "food_desert_tiers": "food_desert_score",
    "income_bracket_summary": "avg_insecurity_rate",
    "meals_per_dollar_ranking": "meals_per_dollar",
    "org_type_summary": "avg_efficiency_score",
    "partner_leaderboard": "composite_efficiency_score",
    "recovery_status": "net_change",
    "regional_summary": "insecurity_rate",
    "snap_coverage_gap": "snap_gap",
    "unemployment_insecurity_ratio": "ue_to_insecurity_ratio",
    "volunteer_capacity": "meals_per_volunteer",
    "zip_risk_quartiles": "raw_risk_score",
}
ASCENDING_SORT_KEYS = {
    "cost_per_person": ["cost_per_person"],
    "county_partner_ranking": ["county", "efficiency_rank"],
    "county_ranking": ["insecurity_rank"],
    "grocery_access_tiers": ["grocery_stores_per_10k"],
    "insecurity_rolling": ["county_name", "year"],
    "insecurity_yoy": ["county_name", "year"],
    "partner_analytics_page": ["leaderboard_position"],
    "top_counties": ["top_position"],
    "unemployment_changes": ["county_name", "year", "month"],
    "unemployment_spikes": ["county_name", "year", "month"],
    "zip_list": ["zip_code"],
    "zip_lookup_page": ["zip_code"],
}


def assert_sort_order(name: str, result: pa.Table) -> None:
    if name in DESCENDING_SORT_KEYS:
        sort_keys = [(DESCENDING_SORT_KEYS[name], "descending")]
        null_placement = "at_end"
    elif name in ASCENDING_SORT_KEYS:
        sort_keys = [(column, "ascending") for column in ASCENDING_SORT_KEYS[name]]
        null_placement = "at_start"
    else:
        return
    stable_order = pc.sort_indices(
        result, sort_keys=sort_keys, null_placement=null_placement
    )
    assert stable_order.to_pylist() == list(range(result.num_rows))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    test_cases = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(case.callspec.params["name"] for case in test_cases)

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(results, folder, empty_dir, name):
    result = results[name].result()
    assert result.num_rows > 0 or folder == empty_dir
    assert_same_rows(result, run_sql(equivalent_sql(name), folder))
    assert_sort_order(name, result)
