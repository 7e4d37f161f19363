"""Tests comparing connected regions and nearest neighbours with brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from pantrylens.operators import nearest, tile_search
from pantrylens.operators.regions import label_regions
from tests.comparison import collect_tuples
from tests.failures import inject_failure

EXTENT = 20
SPAN = range(-EXTENT, EXTENT + 1)


def flood_fill(cells: set) -> set[frozenset]:
    regions, unvisited = set(), set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for row, column in region:
            neighbours = {
                (row + 1, column),
                (row - 1, column),
                (row, column + 1),
                (row, column - 1),
            }
            region += neighbours & unvisited
            unvisited -= neighbours
        regions.add(frozenset(region))
    return regions


def random_cells(density: float) -> set:
    rng = random.Random(3)
    return {(row, column) for row in SPAN for column in SPAN if rng.random() < density}


GRIDS = {
    "scattered": random_cells(0.58),
    "snake": {
        (r, c) for r in SPAN for c in SPAN if r % 2 == 0 or c == EXTENT * (2 - r % 4)
    },
    "corners only": {(r, c) for r in SPAN for c in SPAN if (r + c) % 2},
    "opposite edges": {(r, c) for r in SPAN for c in (-EXTENT, EXTENT)},
}


@pytest.mark.parametrize(("block_side", "growth"), [(3, 3), (16, 64)])
@pytest.mark.parametrize("grid", GRIDS)
def test_regions_match_flood_fill(frame, grid, block_side, growth):
    cells = frame(GRIDS[grid], "cell_row bigint, cell_col bigint")
    cells_by_region = {}
    for row, column, region in collect_tuples(
        label_regions(cells, EXTENT, block_side, growth)
    ):
        cells_by_region.setdefault(region, set()).add((row, column))
    assert set(map(frozenset, cells_by_region.values())) == flood_fill(GRIDS[grid])


def random_points_near(
    latitude: float, longitude: float, spread: float, count: int
) -> list[tuple]:
    rng = random.Random(count)
    return [
        (
            min(latitude + rng.uniform(-spread, spread), 90),
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def nearest_by_haversine(origins: list, targets: list, radius_km: float) -> list[tuple]:
    latitudes, longitudes = np.radians(targets).T
    matches = []
    for origin_id, (latitude, longitude) in enumerate(np.radians(origins)):
        lon_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        haversine = np.minimum(np.sin((latitudes - latitude) / 2) ** 2 + lon_term, 1)
        distances = np.round(2 * 6371 * np.arcsin(np.sqrt(haversine)), 3)
        if distances.min() <= radius_km:
            matches.append((origin_id, distances.argmin(), distances.min()))
    return matches


LAYOUTS = {
    "thinly spread": (
        random_points_near(30, -55, 0.9, 300),
        random_points_near(30, -55, 0.8, 90),
        10,
    ),
    "date line": (
        random_points_near(-16, 180, 0.2, 200),
        random_points_near(-16, -179.9, 0.1, 150),
        10,
    ),
    "pole": (
        [(89.97, 7.0 * n) for n in range(-25, 25)],
        [(90, n) for n in range(-180, 180)],
        10,
    ),
    "two crowds": (
        random_points_near(30, -55, 0.001, 400),
        random_points_near(30.05, -55, 0.001, 1_500),
        10,
    ),
    "one crowded spot": (
        random_points_near(30, -55, 0.1, 200),
        random_points_near(30, -55, 1e-7, 900),
        10,
    ),
    "ids falling with distance": (
        random_points_near(30, -55, 0.0001, 300),
        sorted(random_points_near(30.05, -55, 0.0001, 800), reverse=True),
        10,
    ),
    "mingled and repeated": (
        random_points_near(30, -55, 2e-5, 20) * 20,
        random_points_near(30, -55, 2e-5, 400) * 2,
        10,
    ),
    "whole globe": (
        random_points_near(0, 0, 89, 100),
        random_points_near(0, 180, 20, 60),
        25_000,
    ),
}


def search(frame, origins: list, targets: list, *args) -> list[tuple]:
    def make_points_df(id_col, points):
        rows = [(point_id, *point) for point_id, point in enumerate(points)]
        return frame(rows[::-1], f"{id_col} bigint, latitude double, longitude double")

    matches = nearest.nearest_within(
        make_points_df("origin", origins), make_points_df("target", targets), *args
    )
    return sorted(collect_tuples(matches))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_targets_match_brute_force(frame, monkeypatch, layout):
    monkeypatch.setattr(nearest, "_PORTION_CANDIDATES", 500)
    assert search(frame, *LAYOUTS[layout], 1) == nearest_by_haversine(*LAYOUTS[layout])


@pytest.mark.parametrize("count", [5_000, 20_000])
def test_search_scales_linearly_for_two_dense_clusters(frame, monkeypatch, count):
    def track_output_rows(name: str) -> None:
        original_func = getattr(nearest, name)

        def wrapper(*args):
            df = original_func(*args)
            row_counts[name] += df.count()
            return df

        monkeypatch.setattr(nearest, name, wrapper)

    row_counts = Counter()
    for name in ("_inherited", "_compared", "checkpoint"):
        track_output_rows(name)
    origins = random_points_near(30, -55, 0.001, count)
    targets = random_points_near(30.05, -55, 0.001, count + 1)
    matches = search(frame, origins, targets, 10)
    assert matches[:300] == nearest_by_haversine(origins[:300], targets, 10)
    assert row_counts["_inherited"] + row_counts["_compared"] <= 15 * count
    assert row_counts["checkpoint"] <= count


def test_targets_are_not_replicated_before_joining_origins(frame, monkeypatch):
    def record_candidate_count(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_func(candidates, *args)

    original_func = nearest._inherited
    candidate_counts = []
    monkeypatch.setattr(nearest, "_inherited", record_candidate_count)
    origins = random_points_near(30, -55, 2, 200)
    targets = random_points_near(30, -55, 3, 2_000)
    assert search(frame, origins, targets, 10) == nearest_by_haversine(
        origins, targets, 10
    )
    assert sum(candidate_counts) <= len(targets)


def test_candidates_are_bounded_and_yield_one_row_per_origin(frame, monkeypatch):
    def record_comparison_counts(searches, candidate_lists):
        df = original_func(searches, candidate_lists)
        candidates = candidate_lists.selectExpr("*", "inline(listed)")
        pairs = searches.join(candidates, nearest._CUBE)
        row_counts.update(
            rows=df.count(), pairs=pairs.count(), candidates=candidates.count()
        )
        return df

    original_func = nearest._compared
    row_counts = Counter()
    count = 20_000
    monkeypatch.setattr(nearest, "_compared", record_comparison_counts)
    origins = random_points_near(30, -55, 0.001, count)
    targets = random_points_near(30.05, -55, 0.001, count + 1)
    matches = [match for match in search(frame, origins, targets, 10) if match[0] < 300]
    assert matches == nearest_by_haversine(origins[:300], targets, 10)
    assert (
        row_counts["rows"] <= count
        and row_counts["rows"] < row_counts["pairs"] <= 15 * count
    )
    assert row_counts["candidates"] <= count


def test_sparse_points_are_shuffled_once_without_checkpointing(frame, monkeypatch):
    def record_shuffle_stats(origins_df, targets_df, *args):
        df = original_func(origins_df, targets_df, *args)
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_stats.update(
            origins=origins_df.count(),
            targets=targets_df.count(),
            shuffles=plan.count("Exchange "),
        )
        return df

    origins = random_points_near(30, -55, 2, 2_000)
    targets = random_points_near(30, -55, 2, 20_000)
    with inject_failure(nearest, "checkpoint"), inject_failure(
        nearest, "counted_checkpoint"
    ):
        assert search(frame, origins, targets, 10) == nearest_by_haversine(
            origins, targets, 10
        )
    original_func = nearest._tile_matches
    shuffle_stats = {}
    monkeypatch.setattr(nearest, "_tile_matches", record_shuffle_stats)
    search(frame, origins, targets, 10)
    assert (shuffle_stats["targets"], shuffle_stats["shuffles"]) == (len(targets), 2)
    assert shuffle_stats["origins"] < 2 * len(origins)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_tile_only_search_matches_brute_force(frame, monkeypatch, layout):
    monkeypatch.setattr(tile_search, "_PAIRS_AT_ONCE", 50)
    with inject_failure(nearest, "_crowd_matches"):
        assert search(frame, *LAYOUTS[layout]) == nearest_by_haversine(*LAYOUTS[layout])


@pytest.mark.parametrize(
    "layout", ["thinly spread", "date line", "pole", "one crowded spot", "whole globe"]
)
def test_oversized_tiles_are_split_without_losing_matches(frame, monkeypatch, layout):
    monkeypatch.setattr(nearest, "_TILE_POINTS", 110)
    with patch.object(nearest, "_inherited", wraps=nearest._inherited) as split_spy:
        assert search(frame, *LAYOUTS[layout], 1) == nearest_by_haversine(
            *LAYOUTS[layout]
        )
    assert 0 < split_spy.call_args_list[0].args[0].count() <= len(LAYOUTS[layout][1])


def test_tile_search_breaks_ties_by_smallest_composite_id(frame):
    coordinate_schema = "latitude double, longitude double"
    target_ids = [("b", "A"), ("é", "A"), ("a", "B"), ("a", None), ("ab", "A")]
    origins = frame(
        [("o", 30.0, 5.0), ("unplaced", None, 5.0)],
        f"origin string, {coordinate_schema}",
    )
    targets = frame(
        [
            (target_id, 30.01 + index * 1e-9, 5.0)
            for index, target_id in enumerate(target_ids)
        ],
        f"target struct<code: string, name: string>, {coordinate_schema}",
    )
    matches = nearest.nearest_within(origins, targets, 10)
    assert collect_tuples(matches.select("origin", "target.*", "distance_km")) == [
        ("o", "a", None, 1.112)
    ]
