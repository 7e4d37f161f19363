"""Exact nearest-neighbour search on the globe that stays near-linear under spatial skew.

Space is partitioned into large tiles. Each target is assigned to its own tile and each origin is
replicated to all tiles within the search radius, so a single shuffle resolves all non-skewed tiles.

Comparing every origin with all nearby targets is quadratic in dense areas. In skewed tiles, the
origins in each grid cube share a list of candidate targets, and a candidate is pruned if another
dominates it, i.e. is a better match everywhere in the origins' bounding box. A cube with few
origins or few candidates is searched by brute force. Any other cube is subdivided, and its children
prune the list they inherit, for as many iterations as the densest area requires.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.functions.exact import as_column
from pantrylens.functions.geo import cartesian_km, great_circle_km
from pantrylens.operators.keyed import join_lookup
from pantrylens.operators.tile_search import AXES, METRE_KM, find_nearest_in_tile
from pantrylens.runtime import checkpoint, counted_checkpoint

SPARSE_CUBE_POINTS = 16

# Tile width as a multiple of the search radius. At this size most origins need only their own tile.
_TILE_REACHES = 16
# About 30,000 tiles of this size cover the globe, so the tile list is small for any input.
_SMALLEST_TILE_KM = 160.0
_TILES_PER_AXIS = 128
# A tile with more points than this is too large for a single task.
_TILE_POINTS = 500_000
_CUBE = [f"cube_{axis}" for axis in AXES]
# A cube is subdivided into 2**_SPLIT_BITS children along each axis.
_SPLIT_BITS = 2
# Origins within a micrometre of each other are not split any further.
_SMALLEST_SIDE_KM = 1e-9
# Longer candidate lists are split into chunks that are pruned by separate tasks.
_PORTION_CANDIDATES = 20_000
# Each candidate is compared with the smallest-id candidate ranked at least this many rows nearer.
_RIVAL_LEADS = (1, 8, 64)


def nearest_within(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    sparse_threshold: int = SPARSE_CUBE_POINTS,
) -> DataFrame:
    """Return ``origin``, nearest ``target`` and ``distance_km`` for origins with a target in range.

    The inputs need a ``latitude``, a ``longitude`` and a sortable id column named ``origin`` or
    ``target``. Great-circle distances are rounded to the metre, and ties are broken by smallest id.
    """
    radius = radius_km + METRE_KM
    side = max(_TILE_REACHES * radius, _SMALLEST_TILE_KM)
    origins = _assign_tiles(
        origins, "origin", _cubes_within_radius(side, radius, corners=("", ""))
    )
    targets = _assign_tiles(targets, "target", _cube_indices(side))
    num_points, skewed_tiles = _measure_tile_skew(
        origins, targets, radius, sparse_threshold
    )
    is_skewed = F.col("tile").isin(skewed_tiles)
    tasks = max(
        origins.sparkSession.sparkContext.defaultParallelism, num_points // _TILE_POINTS
    )
    matches = _tile_matches(
        origins.filter(~is_skewed), targets.filter(~is_skewed), radius, tasks
    )
    if skewed_tiles:
        skewed_origins = origins.filter(is_skewed).drop("tile").distinct()
        skewed_matches = _crowd_matches(
            skewed_origins, targets.filter(is_skewed), radius, sparse_threshold
        )
        matches = matches.union(skewed_matches)
    return (
        matches.groupBy("origin")
        .agg(F.min("match").alias("match"))
        .select("origin", "match.target", "match.distance_km")
        .filter(F.col("distance_km") <= radius_km)
    )


def _assign_tiles(points: DataFrame, name: str, tiles: dict[str, Column]) -> DataFrame:
    """Return one row per point and tile, with the ``tile`` id, id column ``name`` and position."""
    coord_cols = ["latitude", "longitude"]
    points = points.dropna(subset=coord_cols).withColumns(cartesian_km())
    for axis, tile_index in tiles.items():
        points = points.withColumn(axis, tile_index)
    tile_id = reduce(
        lambda acc, axis: acc * _TILES_PER_AXIS + F.col(axis), tiles, F.lit(0)
    )
    return points.select(tile_id.alias("tile"), name, *coord_cols)


def _measure_tile_skew(
    origins: DataFrame, targets: DataFrame, radius: float, sparse_threshold: int
) -> tuple[int, list[int]]:
    """Return the total point count across all tiles and the ids of the skewed tiles.

    In all other tiles, the point count and the number of origins in range of a target are bounded.
    """
    origin_cubes = origins.withColumns(cartesian_km()).withColumns(
        _cube_indices(2 * radius / 2**_SPLIT_BITS)
    )
    max_origins_per_cube = F.max(
        F.when(F.col("cube_x").isNotNull(), F.col("count")).otherwise(0)
    )
    tile_stats = (
        origin_cubes.select("tile", *_CUBE)
        .unionByName(targets.select("tile"), allowMissingColumns=True)
        .groupBy("tile", *_CUBE)
        .count()
        .groupBy("tile")
        .agg(F.sum("count"), max_origins_per_cube > 8**_SPLIT_BITS * sparse_threshold)
        .collect()
    )
    skewed_tiles = [
        tile for tile, size, is_dense in tile_stats if is_dense or size > _TILE_POINTS
    ]
    return sum(size for _, size, _ in tile_stats), skewed_tiles


def _tile_matches(
    origins: DataFrame, targets: DataFrame, radius: float, tasks: int
) -> DataFrame:
    """Find each origin's best ``match`` in each of its tiles."""

    def group_by_tile(points: DataFrame, name: str) -> GroupedData:
        # Convert after repartitioning, to shuffle two coordinates instead of three.
        partitioned = points.repartition(tasks, "tile").withColumns(cartesian_km())
        return partitioned.select("tile", name, *AXES).groupBy("tile")

    output_schema = StructType([origins.schema["origin"]]).add("distance_km", "double")
    output_schema.add(targets.schema["target"])
    return (
        group_by_tile(origins, "origin")
        .cogroup(group_by_tile(targets, "target"))
        .applyInArrow(
            lambda left, right: find_nearest_in_tile(left, right, radius), output_schema
        )
        .select("origin", F.struct("distance_km", "target").alias("match"))
    )


def _crowd_matches(
    origins: DataFrame, targets: DataFrame, radius: float, sparse_threshold: int
) -> DataFrame:
    """Return a few ``match`` rows per origin, including its best, at any point density."""
    # Cubes are as wide as the search diameter, so an origin's search sphere overlaps two per axis.
    side = 2 * radius
    target_cubes = targets.withColumns(cartesian_km()).withColumns(_cube_indices(side))
    candidates = target_cubes.select("target", F.struct(*AXES).alias("at"), *_CUBE)
    sources = _cubes_within_radius(side, radius)
    snapshot, snapshot_count = counted_checkpoint(
        origins.withColumns(cartesian_km()).select("origin", *AXES)
    )

    candidate_list = F.collect_list(F.struct("target", "at")).alias("listed")
    searches, match_dfs = snapshot, []
    while True:
        side /= 2**_SPLIT_BITS
        cube_cols = _cube_indices(side)
        inherited = _inherited(
            candidates, searches.withColumns(cube_cols), sources, radius
        )
        lists = checkpoint(
            _prune_dominated_candidates(inherited)
            .groupBy(*_CUBE, "portion", "origins")
            .agg(candidate_list)
        )
        candidates = lists.select(*_CUBE, F.inline("listed"))
        sources = {f"cube_{a}": F.shiftright(f"part_{a}", _SPLIT_BITS) for a in AXES}
        # A split replicates candidates to every child, so it helps only with many origins in each.
        is_sparse = (
            F.least("count", F.col("origins") / 4**_SPLIT_BITS) <= sparse_threshold
        )
        is_leaf = is_sparse | F.lit(side < _SMALLEST_SIDE_KM)
        cube_stats = lists.groupBy(*_CUBE, "origins").agg(
            F.sum(F.size("listed")).alias("count")
        )
        joined = join_lookup(
            snapshot.withColumns(cube_cols), cube_stats, _CUBE, "origin", "inner"
        )
        match_dfs.append(
            _compared(joined.filter(is_leaf), lists.select(*_CUBE, "listed"))
        )
        pending_count = cube_stats.filter(~is_leaf).agg(F.sum("origins")).first()[0]
        if not pending_count:
            break
        searches = joined.filter(~is_leaf).select(snapshot.columns)
        # Checkpoint pending origins only once their count has halved, to keep total writes linear.
        if 2 * pending_count <= snapshot_count:
            searches = snapshot = checkpoint(searches)
            snapshot_count = pending_count

    return reduce(DataFrame.union, match_dfs)


def _cube_indices(side: float) -> dict[str, Column]:
    return {f"cube_{a}": F.floor(F.col(a) / side) for a in AXES}


def _cubes_within_radius(
    side: float, radius: float, corners: tuple[str, str] = ("low_", "high_")
) -> dict[str, Column]:
    """Build per-axis columns that explode to every cube within ``radius`` of the bounding box.

    ``corners`` holds the prefixes of the box's columns. With empty prefixes, the box is a point.
    """
    bounds = {
        a: (F.col(corners[0] + a) - radius, F.col(corners[1] + a) + radius)
        for a in AXES
    }
    return {
        f"cube_{a}": F.explode(F.sequence(F.floor(low / side), F.floor(high / side)))
        for a, (low, high) in bounds.items()
    }


def _inherited(
    candidates: DataFrame,
    searches: DataFrame,
    sources: dict[str, Column],
    radius: float,
) -> DataFrame:
    """Assign each child cube the candidates from its ``sources`` cubes that may match its origins.

    The children's bounding boxes are the lookup side of the join, so a candidate is replicated only
    where it is needed.
    """
    corners = [
        agg_func(axis).alias(f"{name}_{axis}")
        for name, agg_func in {"low": F.min, "high": F.max}.items()
        for axis in AXES
    ]
    child_boxes = searches.groupBy(
        *(F.col(f"cube_{a}").alias(f"part_{a}") for a in AXES)
    ).agg(F.count("*").alias("origins"), *corners)

    def join_candidates(boxes: DataFrame) -> DataFrame:
        for cube_col, source in sources.items():
            boxes = boxes.withColumn(cube_col, source)
        candidate_points = candidates.select("target", "at", *_CUBE)
        return join_lookup(candidate_points, boxes, _CUBE, "target", "inner")

    # Each candidate gives an upper bound on the nearest distance; the tightest prunes most others.
    position = F.col("at")
    boxes_with_limits = (
        join_candidates(child_boxes)
        .groupBy(child_boxes.columns)
        .agg(
            F.least(
                F.min(_max_distance_to_box(position)) + METRE_KM, F.lit(radius)
            ).alias("limit"),
            F.ceil(F.count("target") / _PORTION_CANDIDATES).alias("portions"),
        )
    )
    return (
        join_candidates(boxes_with_limits)
        .withColumns({f"cube_{a}": F.col(f"part_{a}") for a in AXES})
        .filter(_min_distance_to_box(position) <= F.col("limit"))
    )


def _prune_dominated_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that may be the nearest target for some origin in their cube.

    Each is compared with the candidate nearest to the centre of the bounding box, with a few nearer
    candidates that have small ids, and with the best match guaranteed for all origins in the box.

    ``least`` and ``most`` bound a candidate's distance from any origin in the box. Both are
    Euclidean distances, which sort in the same order as great-circle distances. They are computed
    after the shuffle because they compress poorly.
    """
    position = F.col("at")
    candidate = F.struct("target", "at")
    centre_distance = _euclidean_norm(
        F.col(f"low_{a}") + F.col(f"high_{a}") - 2 * position[a] for a in AXES
    )
    by_distance = Window.partitionBy(*_CUBE, "portion").orderBy("from_centre", "target")
    full_frame = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pivots = {"nearest": F.first(candidate).over(full_frame)}
    for offset in _RIVAL_LEADS:
        preceding_frame = by_distance.rowsBetween(Window.unboundedPreceding, -offset)
        pivots[f"rival_{offset}"] = F.min(candidate).over(preceding_frame)
    best_case, worst_case = (
        F.struct(_rounded_km(d).alias("km"), "target") for d in ("least", "most")
    )
    chunk_id = F.pmod(F.xxhash64("target"), F.col("portions"))
    return (
        candidates.withColumn("portion", chunk_id)
        .repartition(*_CUBE, "portion")
        .withColumns(
            {
                "least": _min_distance_to_box(position),
                "most": _max_distance_to_box(position),
                "from_centre": centre_distance,
            }
        )
        .withColumns({**pivots, "assured": F.min(worst_case).over(full_frame)})
        .filter(
            (best_case <= F.col("assured"))
            & ~reduce(or_, map(_is_dominated_by, pivots))
        )
        .select(*_CUBE, "portion", "origins", "target", "at")
    )


def _is_dominated_by(name: str) -> Column:
    """Return whether the candidate in column ``name`` is a better match everywhere in the box.

    The difference of the squared distances is linear in the origin, so its minimum is at a corner.
    """
    other, margin = F.col(name), F.lit(0.0)
    for axis in AXES:
        coord, other_coord = F.col("at")[axis], other["at"][axis]
        bounds = (F.col(f"{prefix}_{axis}") for prefix in ("low", "high"))
        margin += F.least(
            *((other_coord - coord) * ((b - coord) + (b - other_coord)) for b in bounds)
        )
    wins_tiebreak = (margin >= 0) & (other["target"] < F.col("target"))
    return other.isNotNull() & (wins_tiebreak | (margin > 2 * F.col("most") * METRE_KM))


def _compared(searches: DataFrame, lists: DataFrame) -> DataFrame:
    """Find each origin's best ``match`` in each chunk of its cube's candidates by brute force.

    Each chunk is searched as one array, since a row per pair would have to be sorted on disk.
    """

    def build_match(candidate: Column) -> Column:
        chord = _euclidean_norm(candidate["at"][axis] - F.col(axis) for axis in AXES)
        target = candidate["target"].alias("target")
        return F.struct(_rounded_km(chord).alias("distance_km"), target)

    joined = join_lookup(searches, lists, _CUBE, spread_by="origin", how="inner")
    return joined.select(
        "origin", F.array_min(F.transform("listed", build_match)).alias("match")
    )


def _min_distance_to_box(point: Column) -> Column:
    return _euclidean_norm(
        F.greatest(*offsets, F.lit(0.0)) for offsets in _box_offsets(point)
    )


def _max_distance_to_box(point: Column) -> Column:
    return _euclidean_norm(F.least(*offsets) for offsets in _box_offsets(point))


def _box_offsets(point: Column) -> list[tuple[Column, Column]]:
    return [(F.col(f"low_{a}") - point[a], point[a] - F.col(f"high_{a}")) for a in AXES]


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return F.sqrt(sum(offset * offset for offset in offsets))


def _rounded_km(chord: Column | str) -> Column:
    return F.rint(great_circle_km(as_column(chord)) * 1000) / 1000
