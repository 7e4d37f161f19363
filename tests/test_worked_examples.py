"""Query tests with hand-calculated expected results. All counties and values are synthetic."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from pantrylens.functions.scores import RiskWeights
from pantrylens.plans import counties, quality, trends, zips
from pantrylens.sources import schemas
from tests.comparison import collect_tuples
from tests.deliveries import timestamp_at, write_source_file


@pytest.fixture
def given(tmp_path) -> Callable[..., None]:
    """Return a function that writes source rows, adding keyword arguments as constant columns."""

    def write_rows(table: schemas.Table, column_names: str, rows, **constants) -> None:
        records = [
            dict(zip(column_names.split(), row, strict=True)) | constants
            for row in rows
        ]
        write_source_file(tmp_path, table, records)

    return write_rows


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on the test's source files and collects the result."""
    return lambda query, **options: collect_tuples(
        query(spark, str(tmp_path), **options)
    )


# With these inputs, a risk score is a quarter of the unemployment rate.
NO_OTHER_RISK = {
    "poverty_rate": 0.0,
    "food_desert_score": 0.0,
    "snap_participation_rate": 100.0,
}


def test_food_desert_tiers_are_assigned_before_dropping_unmatched_counties(given, run):
    scores = [("A", 9.0), ("B", 8.0), ("C", 8.0), ("D", 2.0), ("E", None)]
    given(schemas.FOOD_ACCESS, "county_name food_desert_score", scores, year=2023)
    rates = [("C", 20.0), ("D", 10.0), ("E", None)]
    given(
        schemas.INSECURITY,
        "county_name insecurity_rate",
        rates,
        year=2023,
        population=10_000,
    )
    assert run(counties.food_desert_tiers) == [
        ("C", 8.0, 2, "Moderate", 20.0, 2.19),
        ("D", 2.0, 2, "Moderate", 10.0, 1.095),
        ("E", None, 3, "Good Access", None, None),
    ]


def test_unemployment_changes_use_row_based_lag_across_missing_month(given, run):
    monthly_rates = [
        (2022, month, float(month)) for month in range(1, 13) if month != 6
    ]
    monthly_rates += [(2023, 1, 20.0), (2023, 2, 20.5)]
    given(schemas.LABOR, "year month unemployment_rate", monthly_rates, county_name="A")
    actual = run(trends.unemployment_changes, counties=["A"])
    assert [actual[0], actual[5], *actual[-2:]] == [
        ("A", 2022, 1, 1.0, None, None),
        ("A", 2022, 7, 7.0, 2.0, None),
        ("A", 2023, 1, 20.0, 8.0, None),
        ("A", 2023, 2, 20.5, 0.5, 19.5),
    ]


def test_spike_rolling_average_excludes_rows_before_start_year(given, run):
    monthly_rates = [
        (2018, 12, 90.0),
        (2019, 1, 4.0),
        (2019, 2, 6.0),
        (2019, 3, None),
        (2019, 5, 14.0),
    ]
    given(schemas.LABOR, "year month unemployment_rate", monthly_rates, county_name="A")
    assert run(trends.unemployment_spikes) == [
        ("A", 2019, 1, 4.0, 4.0, 0.0),
        ("A", 2019, 2, 6.0, 5.0, 1.0),
        ("A", 2019, 3, None, 5.0, None),
        ("A", 2019, 5, 14.0, 10.0, 6.0),
    ]


def test_county_without_partners_has_zero_count_and_null_sum(given, run):
    rates = [("A", 10.0), ("B", 20.0), ("C", 30.0)]
    given(
        schemas.INSECURITY,
        "county_name insecurity_rate",
        rates,
        year=2023,
        population=10_000,
    )
    given(
        schemas.CENSUS,
        "county_name",
        "ABC",
        year=2023,
        poverty_rate=12.0,
        median_income=500,
    )
    given(schemas.FOOD_ACCESS, "county_name", "ABC", year=2023, food_desert_score=3.0)
    meals = [(1, 70), (2, None), (3, 5)]
    given(schemas.PARTNERS, "partner_id annual_meals_delivered", meals, county="A")
    assert run(counties.regional_summary, counties=["A", "B"]) == [
        ("B", 20.0, 2.19, 12.0, 500, 3.0, 0, None),
        ("A", 10.0, 1.095, 12.0, 500, 3.0, 3, 75),
    ]


def test_backtest_excludes_first_and_last_years_from_fit(given, run):
    rates = [(2019, 50.0), (2020, 10.0), (2021, 12.0), (2022, 13.0), (2023, 16.0)]
    given(schemas.INSECURITY, "year insecurity_rate", rates, county_name="A")
    given(
        schemas.INSECURITY, "year insecurity_rate", rates[1:], county_name="Too short"
    )
    assert run(trends.forecast_backtest) == [(2023, "Worsening", 1, 1.5, 3.0, None)]


def test_underserved_counties_rank_by_population_in_top_risk_quartile(given, run):
    zip_rows = [("1", "A", 90.0, 10), ("2", "B", 80.0, 30), ("3", "A", 70.0, 5)]
    zip_rows += [(str(zip_code), "C", 70.0, 1_000) for zip_code in range(4, 10)]
    given(
        schemas.ZIPS,
        "zip_code county unemployment_rate total_pop",
        zip_rows,
        **NO_OTHER_RISK,
    )
    default_metrics = {
        "annual_budget_usd": 1,
        "population_served": 0,
        "geographic_reach_score": 0.0,
    }
    partner_rows = [(1, "A", 13), (2, "A", 1), (3, "B", 1)]
    given(
        schemas.PARTNERS,
        "partner_id county annual_meals_delivered",
        partner_rows,
        **default_metrics,
    )
    assert run(counties.underserved_counties) == [
        ("B", 1, 30, 1, 0, True, 1),
        ("A", 2, 15, 2, 1, False, 2),
    ]


def test_detects_each_zip_directory_mismatch_type(given, run):
    zip_rows = [
        ("000000001", "A"),
        ("000000002", "A"),
        ("000000003", "A"),
        ("000000004", "A"),
    ]
    given(schemas.ZIPS, "zip_code county", zip_rows)
    directory_rows = [
        ("A", [{"zip": 1}, {"zip": 1}, {"zip": 4}]),
        ("B", [{"zip": n} for n in (2, 4, 5)]),
    ]
    given(schemas.ZIP_DIRECTORY, "county zips", directory_rows)
    assert sorted(run(quality.zip_directory_mismatches)) == [
        ("000000002", "other_county", "A", 1),
        ("000000003", "not_in_directory", "A", 0),
        ("000000004", "several_counties", "A", 2),
        ("000000005", "no_indicators", None, 1),
    ]


def test_risk_weights_change_county_ranking(given, run):
    census_rows = [("A", 10.0, 0.0), ("B", 0.0, 13.0)]
    column_names = "county_name poverty_rate unemployment_rate_annual"
    given(
        schemas.CENSUS,
        column_names,
        census_rows,
        year=2023,
        snap_participation_rate=100.0,
    )
    given(schemas.FOOD_ACCESS, "county_name", "AB", year=2023, food_desert_score=0.0)
    given(
        schemas.INSECURITY,
        "county_name insecurity_rate",
        [("A", 21.35), ("B", 9.0)],
        year=2023,
    )
    assert run(counties.county_risk_index) == [
        ("A", 3.5, 21.35, 1),
        ("B", 3.25, 9.0, 2),
    ]
    reweighted = run(counties.county_risk_index, weights=RiskWeights(poverty=0.1))
    assert reweighted == [("B", 3.25, 9.0, 1), ("A", 1.0, 21.35, 2)]
    assert sorted(run(counties.risk_weight_sensitivity)) == [
        ("A", 3.5, 1, 1, 2, 81),
        ("B", 3.25, 2, 1, 2, 81),
    ]
    assert sorted(run(counties.risk_weight_sensitivity, step=0.01))[0] == (
        "A",
        3.5,
        1,
        1,
        1,
        81,
    )
    assert run(counties.top_counties) == [
        (1, "A", 21.35, "high", "21.4%"),
        (2, "B", 9.0, "normal", "9.0%"),
    ]


def test_deseasonalize_removes_pure_seasonal_component(given, run):
    monthly_rates = [
        (2020 + n // 12, n % 12 + 1, 5.0 + (6 if n % 12 == 0 else 0)) for n in range(24)
    ]
    given(schemas.LABOR, "year month unemployment_rate", monthly_rates, county_name="A")
    given(
        schemas.LABOR,
        "year month unemployment_rate",
        monthly_rates[:-1],
        county_name="Too short",
    )
    actual = sorted(run(trends.deseasonalize_unemployment))
    assert actual[0] == ("A", 2020, 1, 11.0, None, 5.5, 5.5)
    assert actual[6] == ("A", 2020, 7, 5.0, 5.5, -0.5, 5.5)
    assert {row[-2:] for row in actual[24:]} == {(None, None)}


def test_early_warning_flags_risk_band_increase_from_latest_valid_month(given, run):
    zip_rows = [("1", "A", 116.0), ("2", "A", 100.0), ("3", None, 116.0)]
    given(schemas.ZIPS, "zip_code county unemployment_rate", zip_rows, **NO_OTHER_RISK)
    prior_year_rates = [(2, 1.0), (3, 5.0)]
    given(
        schemas.LABOR,
        "month unemployment_rate",
        prior_year_rates,
        county_name="A",
        year=2023,
    )
    releases = [
        (1, 3, 9.0, timestamp_at(1)),
        (2, 2, 50.0, timestamp_at(2)),
        (3, 4, 101.0, timestamp_at(3)),
    ]
    column_names = "release_id month unemployment_rate released_at"
    given(schemas.LABOR_RELEASES, column_names, releases, county_name="A", year=2024)
    assert sorted(run(zips.zip_risk_early_warning)) == [
        ("1", "A", 4.0, 29.0, 30.0, "Low", "Moderate", True),
        ("2", "A", 4.0, 25.0, 26.0, "Low", "Low", False),
        ("3", None, None, 29.0, None, "Low", "Low", False),
    ]
