"""Tests that merges produce the same tables when a feed is batched, replayed or interrupted."""

from __future__ import annotations

import pytest

from pantrylens.plans import build, counties, merges, partners
from pantrylens.plans.catalog import Catalog
from pantrylens.plans.equivalent_sql import equivalent_sql
from pantrylens.sources import schemas
from pantrylens.sources.files import Journal
from pantrylens.sources.store import Store
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.deliveries import timestamp_at, make_edge_case_tables, write_source_file
from tests.failures import Stopped, inject_failure

MERGES = {
    "merge_labor_releases": (schemas.LABOR, schemas.LABOR_RELEASES),
    "merge_partner_reports": (schemas.PARTNERS, schemas.PARTNER_REPORTS),
    "merge_insecurity_delivery": (schemas.INSECURITY, schemas.INSECURITY_LINES),
}


def open_store(spark, output_dir) -> Store:
    return Store(spark, build.store_dir(str(output_dir)))


@pytest.mark.parametrize("name", MERGES)
def test_batched_merge_matches_sql_after_failure_and_replay(
    spark, awkward_dir, tmp_path, name
):
    (target, feed), merge, rows_by_table = (
        MERGES[name],
        getattr(merges, name),
        make_edge_case_tables(),
    )
    output_dir = str(tmp_path / "output")
    write_source_file(tmp_path / "0", target, rows_by_table[target])
    for batch_id in range(3):
        write_source_file(
            tmp_path / str(batch_id), feed, rows_by_table[feed][batch_id::3]
        )

    merge(spark, f"{tmp_path}/0", output_dir)
    with inject_failure(Journal, "append"), pytest.raises(Stopped):
        merge(spark, f"{tmp_path}/2", output_dir)
    for batch_id in (2, 1, 0):
        merged_df = merge(spark, f"{tmp_path}/{batch_id}", output_dir)
    assert_same_rows(merged_df, run_sql(equivalent_sql(name), awkward_dir))


def test_invalid_releases_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        merges.merge_labor_releases(spark, awkward_dir, str(tmp_path))
    invalid_sql = """SELECT DISTINCT * FROM labor_releases
                 WHERE (county_name IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
                        AND unemployment_rate BETWEEN 0 AND 100) IS NOT TRUE"""
    quarantined_df = open_store(spark, tmp_path).read(merges.REFUSED_RELEASES)
    assert_same_rows(quarantined_df, run_sql(invalid_sql, awkward_dir))


def test_csv_load_parses_valid_lines_and_quarantines_raw_invalid_lines(spark, tmp_path):
    # Synthetic lines: a header, a valid row, a malformed row and a row with an out-of-range rate.
    raw_lines = [
        "county_name,year",
        "Shire,2024,9,1.5,,,",
        'Shi"re,2024',
        "Shire,2024,9,101,,,",
    ]
    lines = [
        {"line_id": n, "file_name": "a.csv", "raw_line": text}
        for n, text in enumerate(raw_lines)
    ]
    write_source_file(tmp_path, schemas.INSECURITY_LINES, lines)
    merges.load_insecurity_csv(spark, str(tmp_path), str(tmp_path))

    store = open_store(spark, tmp_path)
    valid_df = store.read(merges.INSECURITY_DELIVERY)
    assert collect_tuples(valid_df) == [("Shire", 2024, 9, 1.5, None, None, None, 1)]
    assert sorted(collect_tuples(store.read(merges.REFUSED_LINES))) == [
        (2, "a.csv", raw_lines[2], "malformed"),
        (3, "a.csv", raw_lines[3], "invalid"),
    ]


def test_store_queries_return_merged_values(spark, tmp_path):
    row = {
        "county_name": "Shire",
        "year": 2023,
        "population": 1_000,
        "insecurity_rate": 10.0,
    }
    write_source_file(tmp_path, schemas.INSECURITY, [row])
    line = {"line_id": 1, "file_name": "a.csv", "raw_line": "Shire,2023,2000,50,,,"}
    write_source_file(tmp_path, schemas.INSECURITY_LINES, [line])
    merges.merge_insecurity_delivery(spark, str(tmp_path), str(tmp_path))
    ranking = counties.county_ranking(
        spark, Catalog(spark, store=open_store(spark, tmp_path))
    )
    assert collect_tuples(ranking) == [("Shire", 50.0, 1_000, 1.095, 1)]


def test_closed_partner_reopens_only_on_newer_report_and_keeps_org_type(
    spark, tmp_path
):
    def merge_report(report_id: int, hour: int, is_closed: bool) -> list[tuple]:
        row = {
            "report_id": report_id,
            "partner_id": 7,
            "reported_at": timestamp_at(hour),
            "is_closed": is_closed,
        }
        write_source_file(tmp_path / str(report_id), schemas.PARTNER_REPORTS, [row])
        merged_df = merges.merge_partner_reports(
            spark, f"{tmp_path}/{report_id}", str(tmp_path)
        )
        return collect_tuples(merged_df, "org_type", "report_id")

    write_source_file(
        tmp_path / "1", schemas.PARTNERS, [{"partner_id": 7, "org_type": "shelter"}]
    )
    assert merge_report(1, hour=5, is_closed=True) == []
    catalog = Catalog(spark, store=open_store(spark, tmp_path))
    assert partners.partner_leaderboard(spark, catalog).isEmpty()
    assert merge_report(2, hour=4, is_closed=False) == []
    assert merge_report(3, hour=5, is_closed=False) == [("shelter", 3)]


def test_single_report_rewrites_one_bucket_of_partners_table(spark, tmp_path):
    write_source_file(
        tmp_path,
        schemas.PARTNERS,
        [{"partner_id": partner_id} for partner_id in range(200)],
    )
    report = {"report_id": 1, "partner_id": 7, "reported_at": timestamp_at(1)}
    write_source_file(tmp_path, schemas.PARTNER_REPORTS, [report])
    catalog = build.ensure_stored_catalog(
        spark, str(tmp_path), str(tmp_path), [schemas.PARTNERS]
    )
    files_before = set(catalog.partners.inputFiles())
    merged_df = merges.merge_partner_reports(spark, str(tmp_path), str(tmp_path))
    assert merged_df.count() == 200
    assert (
        len({file.split("/")[-2] for file in files_before}) == schemas.PARTNERS.buckets
    )
    assert (
        len(
            {file.split("/")[-2] for file in files_before ^ set(merged_df.inputFiles())}
        )
        == 1
    )
