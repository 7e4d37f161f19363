"""Streaming results match batch results across micro-batch boundaries, restarts and failures."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from pantrylens.model import evaluation
from pantrylens.model.forest import ForestSettings
from pantrylens.plans import model, streams
from pantrylens.plans.equivalent_sql import equivalent_sql
from pantrylens.sources import schemas
from pantrylens.sources.files import Journal
from pantrylens.sources.store import Store
from pantrylens.streaming import results, transforms
from tests.comparison import (
    assert_same_rows,
    largest_partition_share,
    run_sql,
    collect_tuples,
)
from tests.deliveries import timestamp_at, make_edge_case_tables, write_source_file
from tests.failures import inject_failure

UPDATE_STREAM_SOURCES = {
    "stream_county_risk_bands": schemas.ZIPS,
    "stream_yearly_unemployment": schemas.LABOR_RELEASES,
    "stream_partner_leaders": schemas.PARTNER_REPORTS,
}
STREAM_SOURCES = UPDATE_STREAM_SOURCES | {
    "stream_unemployment_alerts": schemas.LABOR_RELEASES
}


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_matches_batch_when_files_arrive_between_restarts(
    spark, awkward_dir, tmp_path, name
):
    source_table = STREAM_SOURCES[name]
    rows_by_table = make_edge_case_tables()
    job = getattr(streams, name)
    source_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_source_file(source_dir, schemas.LABOR, rows_by_table[schemas.LABOR])
    (tmp_path / "in" / f"{source_table.name}.parquet").mkdir()
    for chunk_ids in ([], [2, 0], [], [1, 2]):
        for chunk_id in chunk_ids:
            write_source_file(
                source_dir, source_table, rows_by_table[source_table][chunk_id::3]
            )
        result_df = job(spark, source_dir, output_dir, files_per_batch=1)
    assert_same_rows(result_df, run_sql(equivalent_sql(name), awkward_dir))


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
@pytest.mark.parametrize("name", UPDATE_STREAM_SOURCES)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, name, after
):
    job = getattr(streams, name)
    with inject_failure(Journal, "append", 2, after), pytest.raises(
        StreamingQueryException
    ):
        job(spark, awkward_dir, str(tmp_path), files_per_batch=2)
    resumed_df = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed_df, run_sql(equivalent_sql(name), awkward_dir))


def test_small_batches_do_not_rewrite_base_table_until_compaction(
    spark, frame, tmp_path
):
    table = results.COUNTY_RISK_BANDS
    store = Store(spark, str(tmp_path))
    expected = {}
    base_file_sets = set()
    for batch_id, counties in enumerate(
        [range(12), *([0, 9 + step] for step in range(8))]
    ):
        batch = {county: (str(county), "Low", batch_id, 0, 0) for county in counties}
        results.apply_totals(frame(batch.values(), table.schema), store, table)
        expected |= batch
        assert sorted(collect_tuples(results.read_result(store, table))) == sorted(
            expected.values()
        )
        base_file_sets.add(frozenset(store.read(table).inputFiles()))
    assert len(base_file_sets) == 2


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, sample_dir, tmp_path, chosen
):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(
            config_key, f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        )
    streams.stream_county_risk_bands(session, sample_dir, str(tmp_path))
    offset_log = (
        tmp_path / "streams/_progress/county_risk_bands/offsets/0"
    ).read_text()
    assert (chosen or "RocksDBStateStoreProvider") in offset_log
    assert "HDFSBacked" in session.conf.get(config_key)


def test_stream_static_join_balances_county_skew_arising_after_start(
    spark, frame, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    schema = "release_id bigint, county_name string, year bigint"
    partition_shares = []
    baselines_df = frame(
        [("Shire", 2024, 1)], "county_name string, year bigint, baseline bigint"
    )
    releases_df = spark.readStream.schema(schema).parquet(str(tmp_path))
    joined_df = transforms.with_baselines(releases_df, baselines_df)
    query = joined_df.writeStream.foreachBatch(
        lambda batch_df, _: partition_shares.append(largest_partition_share(batch_df))
    ).start()
    try:
        skewed_df = frame(
            [(release_id, "Shire", 2024) for release_id in range(5000)], schema
        )
        skewed_df.coalesce(1).write.parquet(str(tmp_path), mode="append")
        while not partition_shares:
            query.processAllAvailable()
    finally:
        query.stop()
    assert max(partition_shares) < 0.3


def test_small_report_batch_prunes_buckets(spark, frame, tmp_path, monkeypatch):
    def apply_batch(rows: list[tuple]) -> None:
        batch_df = frame(rows, results.PARTNER_STANDINGS.schema)
        results.apply_standings(batch_df, store, results.PARTNER_LEADERS)

    def spy_read(table, folders):
        buckets_read.extend(folder for folder in folders if "bucket=" in folder)
        return original_read(table, folders)

    store = Store(spark, str(tmp_path))
    buckets_read = []
    apply_batch(
        [
            (str(partner_id % 100), partner_id, "name", 1, 0.5)
            for partner_id in range(400)
        ]
    )
    apply_batch([("5", 5, "name", 2, 0.6)])
    original_read = store._read
    monkeypatch.setattr(store, "_read", spy_read)
    apply_batch([("2", 1, "name", 3, 0.9)])
    assert len(buckets_read) <= 3
    leaders_by_county = dict(
        collect_tuples(results.read_result(store, results.PARTNER_LEADERS))
    )
    assert [
        [row.partner_id for row in leaders_by_county[county]] for county in "12"
    ] == [
        [101, 201, 301],
        [1, 2, 102],
    ]


def test_next_ranked_partners_are_promoted_when_leaders_relocate_or_close(
    spark, tmp_path
):
    def process_reports(*reports: tuple) -> list[tuple]:
        default_metrics = {
            "annual_budget_usd": 1,
            "population_served": 0,
            "geographic_reach_score": 0.0,
        }
        rows = [
            default_metrics
            | {
                "report_id": 10 * hour + partner_id,
                "partner_id": partner_id,
                "reported_at": timestamp_at(hour),
            }
            | {
                "county": county,
                "is_closed": is_closed,
                "annual_meals_delivered": 10 - partner_id,
            }
            for partner_id, hour, county, is_closed in reports
        ]
        write_source_file(tmp_path, schemas.PARTNER_REPORTS, rows)
        leaders_df = streams.stream_partner_leaders(spark, str(tmp_path), str(tmp_path))
        return collect_tuples(
            leaders_df.orderBy("county", "partner_position"), "county", "partner_id"
        )

    assert process_reports(*((n, 5, "A", False) for n in range(1, 6))) == [
        ("A", 1),
        ("A", 2),
        ("A", 3),
    ]
    assert process_reports((1, 6, "B", None), (2, 6, "A", True)) == [
        ("A", 3),
        ("A", 4),
        ("A", 5),
        ("B", 1),
    ]
    assert process_reports((1, 7, "B", True), (2, 4, "A", False)) == [
        ("A", 3),
        ("A", 4),
        ("A", 5),
    ]


def test_streaming_predictions_match_batch_scores_from_saved_model(
    spark, awkward_dir, tmp_path
):
    source_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    rows = make_edge_case_tables()[schemas.ZIPS]
    settings = ForestSettings(trees=3)
    expected_df = model.score_zips(spark, awkward_dir, output_dir, settings)
    with inject_failure(evaluation, "train_risk_model"):
        for chunk_id in (0, 1, 0):
            write_source_file(source_dir, schemas.ZIPS, rows[chunk_id::2])
            streamed_df = streams.stream_zip_predictions(
                spark, source_dir, output_dir, settings=settings
            )
    columns = [
        "zip_code",
        "county",
        "raw_risk_score",
        "predicted_risk_score",
        "risk_label",
    ]
    assert_same_rows(streamed_df, expected_df.select(columns))
