"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from pantrylens.cli import main
from pantrylens.functions.scores import RiskWeights
from pantrylens.plans import counties, measures
from pantrylens.plans.registry import all_queries
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_saves_tables_and_runs_parameterized_query(spark, sample_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    assert main(["run", "save_tables", "--sources", sample_dir, *output_args]) == 0
    options = [
        "--store",
        f"{tmp_path}/store",
        "--set",
        "year=2020",
        "--save",
        "parquet",
        *output_args,
    ]
    assert main(["run", "county_ranking", *options]) == 0
    saved = spark.read.parquet(f"{tmp_path}/results/county_ranking")
    assert_same_rows(saved, counties.county_ranking(spark, sample_dir, year=2020))


def test_json_parameter_overrides_individual_weights(spark, sample_dir, tmp_path):
    options = ["--sources", sample_dir, "--output", str(tmp_path), "--save", "parquet"]
    assert (
        main(["run", "risk_score", *options, "--set", 'weights={"poverty": 0.5}']) == 0
    )
    saved = spark.read.parquet(f"{tmp_path}/results/risk_score")
    assert_same_rows(
        saved, measures.risk_score(spark, sample_dir, RiskWeights(poverty=0.5))
    )


def test_missing_store_is_an_error_for_queries_but_not_pages(tmp_path, capsys):
    assert main(["run", "partner_kpis", "--store", str(tmp_path)]) == 1
    assert "Run the build first" in capsys.readouterr().err
    assert main(["run", "partner_analytics_page", "--store", str(tmp_path)]) == 0


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nonsense"], "no query named nonsense"),
        (["county_ranking", "--set", "month=3"], "has no parameter month"),
        (["county_ranking", "--set", "year=last"], "cannot read year=last"),
        (["county_ranking", "--save", "csv"], "--save needs --output"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert message in capsys.readouterr().err
