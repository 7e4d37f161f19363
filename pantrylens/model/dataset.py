"""Build the random forest training set and its exact holdout and cross-validation splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.operators.ranking import with_tile
from pantrylens.runtime import checkpoint, requires_shuffle

# Model input columns, in feature vector order.
FEATURES = (
    "poverty_rate",
    "unemployment_rate",
    "food_desert_score",
    "snap_participation_rate",
    "median_income",
    "total_pop",
)
LABEL = "risk_score"
SEED = 42
TEST_SHARE = 0.2

# Hashes are uniformly distributed, so their leading bits define buckets of roughly equal size.
_RANGE_BITS = 14


@dataclass(frozen=True)
class Target:
    """A prediction task: the ``label``, ``features`` and unique ``key`` columns of its examples."""

    label: str
    features: tuple[str, ...]
    key: tuple[str, ...]
    example: str


ZIP_RISK_TARGET = Target(LABEL, FEATURES, ("zip_code",), "ZIP with all six features")


def has_features(target: Target = ZIP_RISK_TARGET) -> Column:
    """Return whether all of a row's features are non-null. Missing values are not imputed."""
    return reduce(and_, (F.col(name).isNotNull() for name in target.features))


def draw(key_col: str = "zip_code", seed: int = SEED) -> Column:
    """Return a seeded hash of ``key_col``. Rows with the lowest hashes form the holdout set."""
    return F.xxhash64(F.lit(seed), key_col)


def build_training_set(zips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ZIPs with complete, unscaled features, using the formula risk score as the label.

    ``keep`` lists additional columns to include.
    """
    return zips.filter(has_features()).select(
        "zip_code", "county", *FEATURES, F.col("raw_risk_score").alias(LABEL), *keep
    )


def holdout_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(test_share * n)`` of the n ZIPs with all features.

    The ZIP codes with the lowest seeded hashes are selected, so the split is independent of row
    order and partitioning. ``randomSplit`` guarantees neither that nor exact sizes.
    """
    return with_test_flag(df, "zip_code", has_features(), test_share, seed)


def with_test_flag(
    df: DataFrame,
    key_col: str,
    eligible: Column,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Flag ``test_share`` of ``eligible`` rows, rounded up, as ``is_test`` by ``key_col`` hash."""
    keys_df = df.filter(eligible).select(key_col)
    keys_df = checkpoint(keys_df) if requires_shuffle(keys_df) else keys_df
    sort_key = F.struct(draw(key_col, seed).alias("draw"), F.col(key_col).alias("key"))
    is_sampled = _is_in_lowest_fraction(keys_df, sort_key, Fraction(str(test_share)))
    return df.withColumn("is_test", eligible & is_sampled)


def with_folds(examples: DataFrame, folds: int) -> DataFrame:
    """Add a 1-based ``fold`` from contiguous county and ZIP ranges, to keep counties together."""
    return with_tile(examples, "fold", ["county", "zip_code"], folds)


def _is_in_lowest_fraction(
    keys_df: DataFrame, sort_key: Column, fraction: Fraction
) -> Column:
    """Return whether ``sort_key`` is in the lowest ``fraction``, sorting only the cutoff bucket."""
    bucket = F.shiftright(sort_key["draw"], 64 - _RANGE_BITS)
    bucket_sizes = sorted(keys_df.groupBy(bucket).count().collect())
    remaining = math.ceil(fraction * sum(size for _, size in bucket_sizes))
    if remaining <= 0:
        return F.lit(False)
    for bucket_id, size in bucket_sizes:
        if remaining <= size:
            rank = F.row_number().over(Window.partitionBy(bucket).orderBy(sort_key))
            ranked_df = keys_df.filter(bucket == bucket_id).select(
                sort_key, rank.alias("place")
            )
            cutoff, _ = ranked_df.filter(F.col("place") == remaining).first()
            return sort_key <= F.struct(
                F.lit(cutoff.draw).alias("draw"), F.lit(cutoff.key).alias("key")
            )
        remaining -= size
    raise ValueError("The share to hold out cannot exceed 1.")
