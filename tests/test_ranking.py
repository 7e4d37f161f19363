"""Distributed ranking matches Spark window functions and keeps partitions balanced under skew."""

from __future__ import annotations

import random
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pantrylens.operators.ranking import (
    Descending,
    part_number,
    ntile_end_positions,
    with_rank,
    with_row_number,
    with_tile,
)
from tests.comparison import assert_same_rows, largest_partition_share, collect_tuples
from tests.deliveries import EDGE_CASE_STRINGS, timestamp_at

SCHEMA = "id bigint, place string, score double, size bigint, seen timestamp"


def make_edge_case_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (
            row_id,
            rng.choice(
                [
                    "hot",
                    None,
                    rng.choice(EDGE_CASE_STRINGS),
                    f"cold {rng.randrange(99)}",
                ]
            ),
            rng.choice(
                [7.5, None, rng.choice([0.0, -0.0, 1e-300, 1e300]), rng.random()]
            ),
            rng.choice([None, -(2**63), 2**63 - 1, 2**63 - 2, rng.randrange(50)]),
            rng.choice([None, timestamp_at(rng.randrange(9) / 3_600_000_000)]),
        )
        for row_id in range(count)
    ]


def reference_window(order, within=()):
    sort_cols = [
        F.desc(key.column) if isinstance(key, Descending) else key for key in order
    ]
    return Window.partitionBy(*within).orderBy(*sort_cols)


@pytest.mark.parametrize(
    ("order", "within"),
    [
        ([Descending("score")], []),
        (["size"], []),
        (["seen", Descending("place"), "id"], []),
        ([Descending("score")], ["place"]),
        ([Descending("size"), "score"], ["seen", "place"]),
    ],
)
@pytest.mark.parametrize("count", [0, 1, 9, 3_000])
def test_with_rank_matches_window_rank_and_sorts_output(frame, count, order, within):
    df = frame(make_edge_case_rows(count), SCHEMA)
    ranked_df = with_rank(df, "rank", order, within)
    expected_df = df.withColumn(
        "rank", F.rank().over(reference_window(order, within)).cast("long")
    )
    assert_same_rows(ranked_df, expected_df)
    sort_cols = [*within, "rank"]
    assert collect_tuples(ranked_df, *sort_cols) == collect_tuples(
        expected_df.orderBy(sort_cols), *sort_cols
    )


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 4), (1, 4), (3, 4), (10, 4), (10, 1), (3_001, 7)]
)
def test_with_tile_matches_window_ntile(frame, count, tiles):
    df = frame(make_edge_case_rows(count), SCHEMA)
    order = [Descending("score"), "place", "seen", "id"]
    assert_same_rows(
        with_tile(df, "tile", order, tiles),
        df.withColumn(
            "tile", F.ntile(tiles).over(reference_window(order)).cast("long")
        ),
    )


@pytest.mark.parametrize("count", [0, 3, 3_000])
def test_with_row_number_matches_window_without_key_literals_in_plan(
    frame, configure, count
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = frame(make_edge_case_rows(count), SCHEMA)
    order = ["place", Descending("seen"), "id"]
    numbered_df = with_row_number(df, "number", order)
    expected_df = df.withColumn(
        "number", F.row_number().over(reference_window(order)).cast("long")
    )
    assert_same_rows(numbered_df, expected_df)
    assert "cold" not in numbered_df._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    "add", [with_rank, partial(with_tile, tiles=4)], ids=["rank", "tile"]
)
def test_shuffled_input_is_computed_once(spark, add):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = spark.range(500).mapInArrow(count_rows, "id bigint").distinct()
    assert len(add(df, "place", ["id"]).collect()) == row_counter.value == 500


def test_ntile_assigns_remainder_to_earlier_tiles():
    assert ntile_end_positions(10, 4) == [3, 6, 8, 10]
    assert ntile_end_positions(2, 4) == [1, 2, 2, 2]


def test_part_number_allows_empty_parts(spark):
    df = spark.range(5)
    part_col = part_number(df, ["id"], lambda count: [0, 2, 2, count])
    assert collect_tuples(df.select(part_col)) == [(2,), (2,), (4,), (4,), (4,)]


@pytest.mark.parametrize("within", [[], ["place"]])
def test_with_rank_balances_partitions_with_skewed_group_and_sort_keys(spark, within):
    skewed_df = spark.range(120_000).selectExpr(
        "id",
        "if(id % 4 = 0, id % 1000, -1) AS place",
        "if(id % 2 = 1, NULL, id % 9973) AS score",
    )
    ranked_df = with_rank(skewed_df, "rank", [Descending("score")], within)
    assert largest_partition_share(ranked_df) < 0.2
    expected_rank = F.rank().over(reference_window([Descending("score")], within))
    assert (
        ranked_df.withColumn("expected", expected_rank)
        .filter("rank != expected")
        .isEmpty()
    )


def test_with_rank_does_not_unpersist_caller_cache(spark):
    cached_df = spark.range(10).select("id").cache()
    with_rank(spark.range(10), "rank", ["id"])
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
