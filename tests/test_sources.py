"""Tests for source readers, file exports and store commits."""

from __future__ import annotations

import csv
import math
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pantrylens.plans import zips
from pantrylens.plans.catalog import Catalog
from pantrylens.sources.exports import export_csv
from pantrylens.sources.readers import MissingTableError, SchemaError, load_table
from pantrylens.sources.schemas import (
    FOCUS_COUNTIES,
    DOUBLE,
    STRING,
    LONG,
    ZIPS,
    Table,
    columns,
)
from pantrylens.sources.store import Store, Write
from tests.comparison import assert_same_rows, collect_tuples
from tests.deliveries import EDGE_CASE_STRINGS, write_source_file

RATES = Table(
    "rates",
    columns(place=STRING, year=LONG, rate=DOUBLE),
    key=("place", "year"),
    partition_by="year",
)
NOTES = Table("notes", columns(note=STRING), key=("note",))


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="zip_areas was not found"):
        load_table(spark, str(tmp_path), ZIPS)


def test_schema_error_lists_all_mismatches(spark, frame, tmp_path):
    frame([(1, 2.0)], "place bigint, rate double").write.parquet(
        f"{tmp_path}/rates.parquet"
    )
    with pytest.raises(
        SchemaError, match="place is bigint, not string; column year is missing"
    ):
        load_table(spark, str(tmp_path), RATES)


def test_load_table_matches_columns_by_name_upcasts_and_converts_nan_to_null(
    spark, frame, tmp_path
):
    source_df = frame(
        [(math.nan, "extra", 2023, "a")],
        "rate double, more string, year int, place string",
    )
    source_df.write.parquet(f"{tmp_path}/rates.parquet")
    assert_same_rows(
        load_table(spark, str(tmp_path), RATES),
        frame([("a", 2023, None)], RATES.schema),
    )


def test_csv_and_parquet_sources_produce_same_results(spark, sample_dir, tmp_path):
    export_csv(load_table(spark, sample_dir, ZIPS), str(tmp_path), "zip_areas.csv")
    csv_scores_df = zips.zip_risk_scores(
        spark, Catalog(spark, str(tmp_path), fmt="csv")
    )
    assert_same_rows(csv_scores_df, zips.zip_risk_scores(spark, sample_dir))


@pytest.mark.parametrize(
    "content", ["place,rate,year\na,1,2\n", "place,year,rate\na,soon,2\n"]
)
def test_csv_with_invalid_header_or_value_is_rejected(spark, tmp_path, content):
    (tmp_path / "rates.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="rates.csv"):
        load_table(spark, str(tmp_path), RATES, "csv").collect()


def test_source_fingerprint_changes_only_when_files_change(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    write_source_file(tmp_path, FOCUS_COUNTIES, [])
    initial_fingerprint = catalog.stamp(FOCUS_COUNTIES)
    assert catalog.stamp(FOCUS_COUNTIES) == initial_fingerprint
    write_source_file(tmp_path, FOCUS_COUNTIES, [])
    assert catalog.stamp(FOCUS_COUNTIES) != initial_fingerprint


def test_csv_export_round_trips_special_characters_in_spark_and_python(frame, tmp_path):
    alphabet = ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "a", "\ufeff"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(alphabet, repeat=length)
    ]
    texts += [*EDGE_CASE_STRINGS, None, "00501", "x" * 100_000]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    input_df = frame(rows, "first string, id bigint, last string").repartition(3)

    exported_df = export_csv(input_df, str(tmp_path), "texts")
    assert collect_tuples(exported_df.orderBy("id")) == [
        (a or None, n, b or None) for a, n, b in rows
    ]
    records = []
    for path in (tmp_path / "texts").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (r["first"], int(r["id"]), r["last"]) for r in csv.DictReader(csv_file)
            ]
    assert sorted(records) == sorted((a or "", n, b or "") for a, n, b in rows)


def test_export_overwrites_only_target_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    export_csv(spark.range(9), str(tmp_path), "numbers")
    assert collect_tuples(export_csv(spark.range(1), str(tmp_path), "numbers")) == [
        (0,)
    ]
    assert (tmp_path / "keep.txt").exists()


@pytest.fixture
def store(spark, frame, tmp_path) -> Store:
    seeded_store = Store(spark, str(tmp_path / "a store"))
    rates_df = frame([("a", 2022, 1.0), ("a", 2023, 2.0)], RATES.schema)
    seeded_store.commit(
        Write(RATES, rates_df), Write(NOTES, frame([("first",)], NOTES.schema))
    )
    return seeded_store


def test_reading_missing_table_raises_unless_missing_ok(spark, tmp_path):
    empty_store = Store(spark, str(tmp_path / "nowhere"))
    assert empty_store.read(RATES, missing_ok=True).schema == RATES.schema
    with pytest.raises(MissingTableError, match="Run the build first"):
        empty_store.read(RATES)
    assert not (tmp_path / "nowhere").exists()


def test_reader_has_snapshot_isolation(spark, store):
    reader = Store(spark, store.root)
    store.commit(Write(NOTES, store.read(NOTES).select(F.upper("note").alias("note"))))
    assert collect_tuples(reader.read(NOTES)) == [("first",)]
    assert collect_tuples(Store(spark, store.root).read(NOTES)) == [("FIRST",)]


def test_multi_table_commit_is_atomic_on_failure(spark, frame, store):
    failing_df = store.read(RATES).withColumn(
        "rate", F.raise_error("made-up failure").cast("double")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.commit(
            Write(NOTES, frame([("second",)], NOTES.schema)), Write(RATES, failing_df)
        )
    reopened_store = Store(spark, store.root)
    assert collect_tuples(reopened_store.read(NOTES)) == [("first",)]
    assert reopened_store.read(RATES).count() == 2


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_writer = Store(spark, store.root)
    store.commit(Write(NOTES, store.read(NOTES)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Write(NOTES, stale_writer.read(NOTES).limit(0)))
    assert Store(spark, store.root).read(NOTES).count() == 1


def test_only_affected_partitions_are_rewritten(frame, store):
    original_files = set(store.read(RATES).inputFiles())
    changes_df = frame([("b", 2023, 3.0), ("b", 2024, 4.0)], RATES.schema)
    current_df, years = store.read_touched(RATES, changes_df)
    store.commit(Write(RATES, current_df.union(changes_df), years))

    assert sorted(collect_tuples(store.read(RATES), "rate")) == [
        (1.0,),
        (2.0,),
        (3.0,),
        (4.0,),
    ]
    reused_files = original_files & set(store.read(RATES).inputFiles())
    assert {Path(file).parent.name for file in reused_files} == {"year=2022"}
    assert [Path(folder).name for folder in store.superseded_folders()] == ["year=2023"]


def test_out_of_range_years_share_one_partition_and_preserve_values(frame, store):
    years = [-(2**63), -1, 0, 1899, 1900, 2199, 2200, 2**63 - 1]
    for batch_years in (years[::2], years[1::2]):
        changes_df = frame([("b", year, 0.0) for year in batch_years], RATES.schema)
        current_df, partitions = store.read_touched(RATES, changes_df)
        assert len(partitions) == 2
        store.commit(Write(RATES, current_df.union(changes_df), partitions))
    assert sorted(year for _, year, _ in collect_tuples(store.read(RATES))) == sorted(
        [*years, 2022, 2023]
    )
    assert store.read(RATES).filter("year = 1899").count() == 1


def test_writer_expires_only_its_own_old_versions(spark, frame, store):
    writer = Store(spark, store.root, keep_versions=2)
    for note in "abcd":
        writer.commit(Write(NOTES, frame([(note,)], NOTES.schema)))
    on_disk_df = spark.read.parquet(f"{store.root}/notes")
    assert sorted(collect_tuples(on_disk_df, "note")) == [("c",), ("d",), ("first",)]


def test_commit_rejects_undeclared_partitions_and_allows_empty_overwrite(frame, store):
    with pytest.raises(ValueError, match="outside the partitions"):
        store.commit(Write(RATES, frame([("b", 2022, 3.0)], RATES.schema), [2023]))
    store.commit(Write(RATES, frame([], RATES.schema), [2023]))
    assert collect_tuples(store.read(RATES)) == [("a", 2022, 1.0)]
