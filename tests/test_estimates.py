"""Tests for regressions and quantile sketches against NumPy, worked examples and error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from pantrylens.operators import forecast, statistics, zips
from pantrylens.plans import counties
from pantrylens.plans import zips as zip_queries
from tests.comparison import run_sql, collect_tuples


def make_rate_series(frame, first_year: int, rates: list):
    rows = [("Shire", year, rate) for year, rate in enumerate(rates, first_year)]
    return frame(rows, "county_name string, year bigint, insecurity_rate double")


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        (
            [15, 18.3, 15.8, 14.4, 14.2],
            [(2023, 14.2, -1.37, 12.83, 11.46, "Improving")],
        ),
        ([9, 7, 4, 1], [(2022, 1.0, -3.0, 0.0, 0.0, "Improving")]),
        ([0, 10.1, 10.4, 10.7], [(2022, 10.7, 0.3, 11.0, 11.3, "Stable")]),
        ([1, 2, 3, None, 9, 6, None], [(2024, 6.0, 1.0, 7.0, 8.0, "Worsening")]),
        ([9, 7, 4], []),
    ],
)
def test_linear_forecast_matches_worked_examples(frame, rates, expected):
    result = forecast.linear_forecast(make_rate_series(frame, 2019, rates))
    assert collect_tuples(result.drop("county_name")) == expected


def test_linear_forecast_with_first_year_and_custom_horizon(frame):
    df = make_rate_series(frame, 2019, [15, 18.3, 15.8, 14.4, 14.2])
    result = forecast.linear_forecast(df, horizon=3, include_first_year=True)
    assert collect_tuples(result, "slope", "forecast_3") == [(-0.55, 12.55)]


@pytest.mark.parametrize("deliveries", ["sample_dir", "awkward_dir"])
def test_regression_coefficients_match_numpy_lstsq(spark, request, deliveries):
    source_dir = request.getfixturevalue(deliveries)
    observations = (
        run_sql(
            f"""SELECT DISTINCT county_name, year, insecurity_rate, 1 AS intercept,
                   {", ".join(statistics.RISK_INDEX_INPUTS)}
            FROM county_insecurity JOIN county_census USING (county_name, year)
            JOIN county_food_access USING (county_name, year)""",
            source_dir,
        )
        .to_pandas()
        .dropna()
    )
    terms = ["intercept", *statistics.RISK_INDEX_INPUTS]
    rates = observations.insecurity_rate
    weights, (rss,), *_ = np.linalg.lstsq(observations[terms].astype(float), rates)
    r2 = 1 - rss / len(rates) / np.var(rates)
    assert collect_tuples(counties.insecurity_driver_regression(spark, source_dir)) == [
        (term, pytest.approx(weight, rel=1e-9), len(rates), pytest.approx(r2, rel=1e-9))
        for term, weight in zip(terms, weights, strict=True)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 1.0, 5.0)],
        [(n / 10, 0.1, n % 3) for n in range(30)],
        [(n / 10, 0.7 - 0.3 * n, n % 3) for n in range(30)],
    ],
    ids=["empty", "too few", "constant input", "collinear inputs"],
)
def test_rank_deficient_fit_returns_nulls(frame, rows):
    fit = statistics.least_squares(
        frame(rows, "a double, b double, y double"), "y", ["a", "b"]
    )
    assert collect_tuples(fit) == [
        (term, None, len(rows), None) for term in ("intercept", "a", "b")
    ]


def test_constant_target_has_coefficients_but_null_r_squared(frame):
    df = frame([(n / 7, 0.1) for n in range(30)] + [(None, 5.0)], "a double, y double")
    assert collect_tuples(statistics.least_squares(df, "y", ["a"])) == [
        ("intercept", pytest.approx(0.1), 30, None),
        ("a", pytest.approx(0), 30, None),
    ]


@pytest.fixture
def many_scores(spark):
    """Return enough ZIPs to trigger sketch compression, a third of them with the same score."""
    return spark.range(60_000, numPartitions=3).selectExpr(
        "string(id) AS zip_code",
        "if(id % 2 = 0, 'big', nullif(string(id % 401), '0')) AS county",
        "CASE WHEN id % 3 = 0 THEN 61.5D WHEN id % 50 > 0 THEN pmod(hash(id), 9000) / 100 END "
        "AS raw_risk_score",
    )


def rank_bounds(sorted_values: list, value: float) -> tuple[int, int]:
    return bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)


def assert_quartiles_within_bound(quartiles, scores_df):
    rows = collect_tuples(quartiles)
    assert sorted(row[:2] for row in rows) == sorted(
        collect_tuples(scores_df, "zip_code", "raw_risk_score")
    )
    assert all((score is None) == (quartile is None) for _, score, quartile in rows)
    ranked = sorted(
        (-score, quartile) for _, score, quartile in rows if score is not None
    )
    sorted_scores, assignments = map(list, zip(*ranked, strict=True))
    assert assignments == sorted(assignments) and len(set(ranked)) == len(
        set(sorted_scores)
    )
    quartile_size = len(sorted_scores) / 4
    tolerance = len(sorted_scores) / 1_000 + 1
    for score, quartile in set(ranked):
        min_rank, max_rank = rank_bounds(sorted_scores, score)
        assert (
            max_rank >= (quartile - 1) * quartile_size - tolerance
            and min_rank <= quartile * quartile_size + tolerance
        )


def assert_percentiles_within_bound(percentiles, scores_df):
    scores_by_county = {}
    for county, score in sorted(
        collect_tuples(scores_df.select("county", "raw_risk_score").dropna())
    ):
        scores_by_county.setdefault(county, []).append(score)
    rows = collect_tuples(percentiles)
    assert sorted(row[0] for row in rows) == list(scores_by_county)
    for county, count, max_score, *estimates in rows:
        sorted_scores = scores_by_county[county]
        assert (count, max_score) == (
            len(sorted_scores),
            sorted_scores[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank, max_rank = rank_bounds(sorted_scores, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - count / 100 - 1
                <= quantile * count
                <= max_rank + count / 100 + 1
            )


def test_sketches_stay_within_error_bounds_on_large_input(many_scores):
    assert_quartiles_within_bound(zips.approx_zip_quartiles(many_scores), many_scores)
    assert_percentiles_within_bound(
        zips.approx_county_risk_percentiles(many_scores), many_scores
    )


def test_sketches_stay_within_error_bounds_on_edge_cases(spark, awkward_dir, empty_dir):
    scores_df = zip_queries.zip_risk_scores(spark, awkward_dir)
    assert_quartiles_within_bound(
        zip_queries.approx_zip_quartiles(spark, awkward_dir), scores_df
    )
    percentiles = zip_queries.approx_county_risk_percentiles(spark, awkward_dir)
    assert_percentiles_within_bound(percentiles, scores_df)
    assert zip_queries.approx_zip_quartiles(spark, empty_dir).isEmpty()
    assert zip_queries.approx_county_risk_percentiles(spark, empty_dir).isEmpty()
