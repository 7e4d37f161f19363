"""Executor-side nearest-neighbour search that ``nearest_within`` runs on each non-dense tile."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from pantrylens.functions.geo import EARTH_RADIUS_KM

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AXES = ("x", "y", "z")
# Distances are rounded to the metre, so targets whose distances differ by up to this may tie.
METRE_KM = 0.001001

_PAIRS_AT_ONCE = 16_384


def find_nearest_in_tile(
    origins: pa.Table, targets: pa.Table, radius: float
) -> pa.Table:
    """Return ``origin``, ``distance_km`` and the nearest ``target`` for matches within ``radius``.

    Origins are bisected until there are few enough pairs to brute-force, pruning targets that
    cannot be nearest to each half. The result may also include matches beyond the radius.
    """
    target_ids = targets["target"].combine_chunks()
    targets = targets.take(pc.array_sort_indices(target_ids, null_placement="at_start"))
    origin_xyz, target_xyz = (
        np.array([t[a].to_numpy() for a in AXES]) for t in (origins, targets)
    )
    distances = np.full(len(origins), np.inf)
    nearest = np.zeros(len(origins), np.intp)
    # Targets stay sorted by ID, so ties resolve to the lowest ID.
    stack = [
        (
            np.arange(len(origins)),
            np.flatnonzero(~pd.DataFrame(target_xyz.T).duplicated()),
        )
    ]
    while stack:
        batch, candidates = stack.pop()
        if not len(batch) or not len(candidates):
            continue
        batch_xyz = origin_xyz.take(batch, axis=1)
        candidate_xyz = target_xyz.take(candidates, axis=1)
        if len(batch) == 1 or len(batch) * len(candidates) <= _PAIRS_AT_ONCE:
            pair_km = _chord_to_rounded_km(
                _euclidean_norm(candidate_xyz[:, None] - batch_xyz[:, :, None])
            )
            distances[batch], nearest[batch] = (
                pair_km.min(axis=1),
                candidates[pair_km.argmin(axis=1)],
            )
        else:
            for half in np.array_split(
                batch_xyz[np.ptp(batch_xyz, axis=1).argmax()].argsort(), 2
            ):
                mask = _candidate_target_mask(
                    batch_xyz.take(half, axis=1), candidate_xyz, radius
                )
                stack.append((batch[half], candidates[mask]))
    matched = np.flatnonzero(np.isfinite(distances))
    columns = [
        origins["origin"].take(matched),
        distances[matched],
        targets["target"].take(nearest[matched]),
    ]
    return pa.table(columns, ["origin", "distance_km", "target"])


def _candidate_target_mask(
    origins: np.ndarray, targets: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask of the targets that could be nearest to a point in the origins' bounding box.

    A target is pruned if its minimum distance to the box exceeds either ``radius`` or another
    target's maximum distance to the box plus the rounding tolerance.
    """
    offsets = (
        origins.min(axis=1)[:, None] - targets,
        targets - origins.max(axis=1)[:, None],
    )
    upper_bound = min(_euclidean_norm(np.minimum(*offsets)).min() + METRE_KM, radius)
    return _euclidean_norm(np.maximum(np.maximum(*offsets), 0)) <= upper_bound


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt((offsets * offsets).sum(axis=0))


def _chord_to_rounded_km(chords: np.ndarray) -> np.ndarray:
    diameter = 2 * EARTH_RADIUS_KM
    return np.rint(np.arcsin(np.minimum(chords / diameter, 1)) * diameter * 1000) / 1000
