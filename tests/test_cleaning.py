"""Tests for source data cleaning. All counties and figures are synthetic."""

from __future__ import annotations

import pytest

from pantrylens.plans import build, cleaning, quality
from pantrylens.sources import schemas
from tests.comparison import assert_same_rows, collect_tuples
from tests.deliveries import write_source_file


def test_cleaning_reports_row_counts_changes_and_conflicts(spark, tmp_path):
    def make_county_records(*rows: tuple) -> list[dict]:
        columns = ("county_name", "year", "median_income")
        return [dict(zip(columns, row, strict=False)) for row in rows]

    census = make_county_records(
        ("Île", 2022, -1), ("Île", 2022, -1), ("Île", 2023), ("ÎLE", 2023, -7)
    )
    source_records = {
        schemas.CENSUS: census,
        schemas.FOOD_ACCESS: make_county_records(
            ("île ", 2023), ("Île County", 2023), ("Elsewhere", -5)
        ),
        schemas.ZIPS: [
            {"zip_code": "7", "county": "ÎLE", "latitude": 91.0},
            {"zip_code": "8"},
        ],
    }
    for table in schemas.CORE_TABLES:
        write_source_file(tmp_path, table, source_records.get(table, []))
    summary = collect_tuples(
        cleaning.clean_sources(spark, str(tmp_path), str(tmp_path))
    )
    assert [row for row in summary if row[1]] == [
        ("county_census", 4, 1, 1, 2, 0, 0, 1, 1),
        ("county_food_access", 3, 0, 1, 2, 1, 1, 2, 0),
        ("zip_areas", 2, 0, 0, 2, 1, 0, 1, 1),
    ]
    cleaned_dir = cleaning.cleaned_dir(str(tmp_path))
    assert sorted(collect_tuples(spark.read.parquet(f"{cleaned_dir}/changes/*"))) == [
        ("county_census", '{"county_name":"Île","year":2022}', "median_income", "-1"),
        (
            "county_food_access",
            '{"county_name":"Île","year":2023}',
            "county_name",
            "Île County",
        ),
        ("zip_areas", '{"zip_code":"7"}', "county", "ÎLE"),
        ("zip_areas", '{"zip_code":"7"}', "latitude", "91.0"),
    ]
    conflicts = spark.read.parquet(f"{cleaned_dir}/conflicts/county_census")
    assert collect_tuples(conflicts, "county_name", "median_income") == [("ÎLE", -7)]
    with pytest.raises(ValueError, match="its own sources"):
        cleaning.clean_sources(spark, f"file://{cleaned_dir}/", str(tmp_path))


def test_cleaning_is_idempotent_and_output_loads_into_store(
    spark, awkward_dir, tmp_path
):
    first_run = cleaning.clean_sources(spark, awkward_dir, str(tmp_path))
    cleaned_dir = cleaning.cleaned_dir(str(tmp_path))
    assert first_run.filter(
        "rows_in != repeated_rows + conflict_rows + rows_out"
    ).isEmpty()
    second_run = cleaning.clean_sources(spark, cleaned_dir)
    stable_columns = ["table_name", "rows_out", "unmatched_rows", "counties"]
    assert_same_rows(
        second_run.select(stable_columns), first_run.select(stable_columns)
    )
    assert second_run.filter(
        "rows_in != rows_out OR renamed_rows + blanked_values > 0"
    ).isEmpty()
    violations = quality.source_quality_report(spark, cleaned_dir).filter(
        "out_of_range > 0"
    )
    assert set(collect_tuples(violations, "column_name")) == {
        ("month",),
        ("zip_code",),
        ("partner_id",),
    }
    assert collect_tuples(build.save_tables(spark, cleaned_dir)) == collect_tuples(
        first_run, "table_name", "rows_out"
    )
