"""Tests for lookup joins, upserts and tier history, including skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pantrylens.operators.history import partner_tier_history
from pantrylens.operators.keyed import join_lookup, upsert
from tests.comparison import assert_same_rows, largest_partition_share, collect_tuples

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, configure, how
):
    configure(LARGE_DATA_CONF)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1001 END AS key"
    )
    lookup_df = spark.range(1_600).selectExpr(
        "nullif(id div 2, 5) AS key", "id AS fact"
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", how).select("id", "key", "fact")
    )
    assert largest_partition_share(joined_df) < 0.25


def test_upsert_applies_only_newer_versions(frame):
    target = frame(
        [
            (1, None, "a", "own"),
            (2, 5, "b", "own"),
            (3, 5, "c", "own"),
            (4, None, "d", "own"),
        ],
        "id int, version int, value string, other string",
    )
    updates = frame(
        [(1, -3, None), (2, 4, "old"), (3, 6, "new"), (5, 0, "e")],
        "id int, version int, value string",
    )
    assert collect_tuples(
        upsert(target, updates, ["id"], ["version"]).orderBy("id")
    ) == [
        (1, -3, None, "own"),
        (2, 5, "b", "own"),
        (3, 6, "new", "own"),
        (4, None, "d", "own"),
        (5, 0, "e", None),
    ]


@pytest.mark.parametrize("run_length", [1, 7, 2_000, 14_000])
def test_tier_history_merges_runs_across_partitions_for_hot_key(
    spark, configure, run_length
):
    configure(LARGE_DATA_CONF)
    reports = spark.range(14_000).selectExpr(
        "id AS report_id",
        "1L + id div 14000 AS partner_id",
        "timestamp_seconds(id) AS reported_at",
        f"id div {run_length} % 2 = 1 AS is_closed",
        "0 AS annual_meals_delivered",
        "1 AS annual_budget_usd",
        "0 AS population_served",
        "0.5D AS geographic_reach_score",
    )
    history = partner_tier_history(reports)
    epoch_columns = [
        F.unix_seconds(name).alias(name) for name in ("valid_from", "valid_to")
    ]
    starts = list(range(0, 14_000, run_length))
    assert collect_tuples(
        history.select(*epoch_columns, "standing", "reports").orderBy("valid_from")
    ) == [
        (start, end, ["Bronze", "Closed"][run_index % 2], run_length)
        for run_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], None], strict=True)
        )
    ]
    if run_length == 1:
        assert largest_partition_share(history) < 0.4
