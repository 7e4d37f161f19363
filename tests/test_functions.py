"""Tests for rounding, scores, labels and formatting against exact fractions and worked examples."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pantrylens.functions import exact, labels, scores, text
from pantrylens.operators import measures
from tests.comparison import collect_tuples

RISK_INPUT_SCHEMA = (
    "poverty_rate double, unemployment_rate double, food_desert_score double, "
    "snap_participation_rate double"
)
PARTNER_METRICS_SCHEMA = (
    "annual_meals_delivered bigint, annual_budget_usd bigint, population_served bigint, "
    "geographic_reach_score double"
)


def to_fraction(number: float) -> Fraction:
    return Fraction(str(number))


def reference_round(value: Fraction, places: int) -> float:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (units if value > 0 else -units) / 10**places


def column(df, expression) -> list:
    return [value for (value,) in collect_tuples(df.select(expression.alias("value")))]


@pytest.mark.parametrize(
    "weights", [scores.RISK_WEIGHTS, scores.RiskWeights(0.125, 0.5, 3, -0.07)]
)
def test_risk_score_matches_exact_reference(frame, weights):
    rng = random.Random(0)
    rows = [
        tuple(rng.randrange(-500, 10_500) / 100 for _ in range(4))
        for _ in range(20_000)
    ]
    expected = [
        reference_round(
            to_fraction(weights.poverty) * to_fraction(poverty)
            + to_fraction(weights.unemployment) * to_fraction(unemployment)
            + to_fraction(weights.food_desert) * to_fraction(food_desert)
            + to_fraction(weights.snap_gap) * (100 - to_fraction(snap)),
            2,
        )
        for poverty, unemployment, food_desert, snap in rows
    ]
    assert (
        column(frame(rows, RISK_INPUT_SCHEMA), scores.compute_risk_score(weights))
        == expected
    )


def test_efficiency_score_matches_exact_reference(frame):
    rng = random.Random(0)
    budgets = [1_000, 4_000, 80_000, 123_457, 3_000_000_019]
    rows = [
        (
            13 * rng.randrange(10**6),
            rng.choice(budgets),
            population,
            rng.randrange(101) / 100,
        )
        for population in rng.choices(range(10**5), k=20_000)
    ]
    expected = [
        reference_round(
            Fraction(4 * meals, 65 * budget)
            + Fraction(population, 50_000)
            + to_fraction(reach) * 3 / 10,
            4,
        )
        for meals, budget, population, reach in rows
    ]
    efficiency = scores.compute_efficiency_score(scores.EFFICIENCY_WEIGHTS)
    assert column(frame(rows, PARTNER_METRICS_SCHEMA), efficiency) == expected


def test_ratio_just_below_midpoint_rounds_down(frame):
    rows = [
        (2_001_000_000_000 + offset, 2_000_000_000_000) for offset in (-1, 0, 1)
    ] + [(-2001, 2000)]
    rounded = column(frame(rows, "a bigint, b bigint"), exact.round_ratio("a", "b", 3))
    assert rounded == [1.0, 1.001, 1.001, -1.001]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_values_do_not_raise_or_overflow_to_null(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    ratios = frame([(2**63 - 1, 1), (5, 0), (None, 2), (5, 2)], "a bigint, b bigint")
    assert column(ratios, exact.round_ratio("a", "b", 0)) == [2.0**63, None, None, 3.0]
    differences = frame(
        [(1e200, 0.005), (-0.001, 0.0), (1.005, 0.0)], "a double, b double"
    )
    rounded = column(differences, exact.round_difference("a", "b", 2))
    assert list(map(repr, rounded)) == ["1e+200", "0.0", "1.01"]
    assert column(differences, exact.decimal_sum("a")) == [1e200]


def test_midpoints_round_away_from_zero_around_decimal_limit(frame):
    values = [
        999999999999.125,
        1000000000000.125,
        -1000000000000.125,
        4000000000000.015,
    ]
    df = frame([(value, 0.0) for value in values], "a double, b double")
    expected = [reference_round(to_fraction(value), 2) for value in values]
    assert column(df, exact.round_difference("a", "b", 2)) == expected


@pytest.mark.parametrize("large", [9e11, 1e12, 1e25])
def test_decimal_sum_preserves_precision_with_large_values(frame, large):
    df = frame([(0.1,), (large,), (0.2,), (-large,)], "a double")
    assert column(df, exact.decimal_sum("a")) == [0.3]


def test_formats_numbers_exceeding_decimal_precision(frame):
    df = frame([(1e36,), (1e38,), (-1e38,), (None,)], "a double")
    formatted = column(df, text.NumberFormat(1, "%", thousands=True).text("a"))
    assert formatted == [f"{10**36:,}.0%", f"{10**38:,}.0%", f"-{10**38:,}.0%", None]


def test_mean_at_midpoint_rounds_up_on_large_input(frame):
    df = frame([(0.1,), (0.11,)] * 20_000, "rate double")
    assert column(df, exact.round_mean("rate", 2)) == [0.11]


def test_partner_measures_match_worked_examples(frame):
    rows = [
        (325, 100, 7_500, 0.5),
        (650, 100, 60_000, 0.9),
        (5, 0, 10, 0.5),
        (5, 2, None, 0.5),
    ]
    result = measures.with_partner_measures(frame(rows, PARTNER_METRICS_SCHEMA))
    assert collect_tuples(
        result, "meals_per_dollar", "composite_efficiency_score", "efficiency_tier"
    ) == [
        (3.25, 0.5, "Silver"),
        (6.5, 1.87, "Platinum"),
        (None, None, "Bronze"),
        (2.5, None, "Bronze"),
    ]


def test_insecurity_count_is_truncated_and_meal_gap_does_not_overflow(frame):
    rows = [(999, 10.0), (20_000_000, 10.0), (1_000, 10.0), (None, 10.0)]
    result = measures.with_insecurity_measures(
        frame(rows, "population int, insecurity_rate double")
    )
    assert collect_tuples(result, "insecurity_count", "meal_gap_millions") == [
        (99, 0.108),
        (2_000_000, 2190.0),
        (100, 0.11),
        (None, None),
    ]
    assert (
        column(measures.meal_gap(result, meals_per_day=1), F.col("meal_gap_millions"))[
            1
        ]
        == 730.0
    )


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (
            labels.RISK_BANDS,
            {0: "Low", 30: "Moderate", 50: "High", 70: "Critical", 101: "Critical"},
        ),
        (
            labels.RISK_BINS,
            {
                0: None,
                30: "Low",
                50: "Moderate",
                70: "High",
                100: "Critical",
                101: None,
            },
        ),
        (
            labels.EFFICIENCY_TIERS,
            {0.3: "Bronze", 0.5: "Silver", 0.7: "Gold", 0.7001: "Platinum"},
        ),
        (
            labels.SNAP_COVERAGE,
            {10.5: "Critical Gap", 10: "Moderate Gap", 5: "Adequate Coverage"},
        ),
        (
            labels.RECOVERY,
            {0: "Full Recovery", 2: "Partial Recovery", 16.01 - 14.01: "Not Recovered"},
        ),
        (labels.SEVERITY, {20.01: "high", 20: "elevated", 16: "normal"}),
        (
            labels.GROCERY_ACCESS,
            {
                1.49: "Critically Underserved",
                1.5: "Underserved",
                2.5: "Adequately Served",
            },
        ),
        (
            labels.INCOME_BRACKETS,
            dict(
                zip(
                    [39_999, 40_000, 55_000, 70_000],
                    labels.INCOME_BRACKETS.labels,
                    strict=True,
                )
            ),
        ),
    ],
)
def test_labels_for_boundary_and_missing_values(frame, scale, expected):
    df = frame([(value,) for value in [*expected, None, math.nan]], "value double")
    assert column(df, scale.label("value")) == [
        *expected.values(),
        *[scale.otherwise] * 2,
    ]


@pytest.mark.parametrize(
    ("form", "expected"),
    [
        (
            text.PERCENT,
            {
                14: "14.0%",
                0.25: "0.3%",
                1.15: "1.2%",
                -0.04: "0.0%",
                1e7: "10000000.0%",
            },
        ),
        (
            text.NumberFormat(1, signed=True),
            {0.04: "+0.0", -0.04: "-0.0", 1e-12: "0.0", -2.25: "-2.3"},
        ),
        (
            text.INTEGER_WITH_COMMAS,
            {1_234_566.5: "1,234,567", -1_000: "-1,000", 0: "0", None: None},
        ),
    ],
)
def test_number_formats(frame, form, expected):
    df = frame([(value,) for value in expected], "value double")
    assert column(df, form.text("value")) == list(expected.values())


def test_zip_codes_are_zero_padded_without_truncation(frame):
    df = frame([(501,), (0,), (12_345_678_901,), (None,)], "zip bigint")
    assert column(df, text.format_zip_code("zip")) == [
        "000000501",
        "000000000",
        "12345678901",
        None,
    ]
    assert column(df, text.format_zip_code("zip", digits=5))[0] == "00501"


def test_normalizes_county_names(frame):
    expected = {
        " ÎLE CAÑADA County ": "île cañada",
        "Lake County COUNTY": "lake county",
        "County": "county",
        "\tИВА County\n": "\tива county\n",
        "\U00010400 食": "\U00010428 食",
        None: None,
    }
    df = frame([(name,) for name in expected], "name string")
    assert column(df, text.normalize_county_name("name")) == list(expected.values())
