"""Skew-tolerant per-key operations: deduplication, top-N, lookup joins and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pantrylens.runtime import shuffle_partitions

# Any key beyond the top 100 has under 1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 100
_SALTS_PER_PARTITION = 16
# Hot keys are estimated from a 1/16 sample: the rows whose 32-bit hash is at least this value.
_SAMPLE_HASH_THRESHOLD = 2**31 - 2**28


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, assuming rows with the same key are exact duplicates.

    Duplicates are dropped map-side, before the shuffle. String columns are added to the grouping
    key, which does not change the result but lets Spark use hash instead of sort aggregation.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.dropDuplicates(
        [*keys, *(name for name in string_cols if name not in keys)]
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows.
    """
    return (
        df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(F.col(rank_col) <= count)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, comparing ``version_cols`` in the order given."""
    latest_first = [F.desc(name) for name in version_cols]
    return top_per_key(df, keys, latest_first, 1, "_position").drop("_position")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    fixed_salts: int | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` with few rows per key, salting skewed keys.

    Hot keys are detected eagerly, at call time. Their rows are salted by a hash of the id column
    ``spread_by``, with a salt count proportional to the key's size, and only their lookup rows are
    replicated. Spark's size check decides whether to broadcast the lookup.
    A stream cannot be sampled for hot keys, so it uses ``fixed_salts`` salts for every key.
    """
    num_salts = (
        F.lit(fixed_salts)
        if fixed_salts
        else _estimate_salt_counts(df, keys, spread_by)
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    lookup_cols = [name for name in lookup.columns if name not in keys]
    return salted.join(replicated_lookup, [*keys, "_salt"], how).select(
        *df.columns, *lookup_cols
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` (at most one row per key) into ``target``, keeping the target's columns.

    An update overwrites every column it provides, including with nulls, unless the existing row has
    the same or a higher version in ``version_cols``. Updates are therefore idempotent and
    order-independent. An existing row with a null version is treated as the oldest.
    """
    update_cols = [
        name for name in updates.columns if name in target.columns and name not in keys
    ]
    update_structs = updates.select(*keys, F.struct(*update_cols).alias("_update"))
    update = F.col("_update")
    is_newer = F.struct(*(update[c].alias(c) for c in version_cols)) > F.struct(
        *version_cols
    )
    return target.join(update_structs, list(keys), "full").select(
        *(
            (
                F.when(is_newer, update[name]).otherwise(F.col(name)).alias(name)
                if name in update_cols
                else name
            )
            for name in target.columns
        )
    )


def _estimate_salt_counts(df: DataFrame, keys: Sequence[str], id_col: str) -> Column:
    """Estimate the number of salts per key. This affects partition balance only, never results.

    Unlike ``sample``, a filter on the id's hash can be pushed down below the deduplication shuffle.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys)
    )
    sample = df.filter(F.hash(id_col) >= _SAMPLE_HASH_THRESHOLD).select(
        key_hash.alias("digest")
    )
    counts = dict(
        sample.rollup("digest").count().orderBy(F.desc("count")).head(_MAX_HOT_KEYS + 1)
    )
    rows_per_salt = counts.pop(None, 1) / (
        _SALTS_PER_PARTITION * shuffle_partitions(df)
    )
    salt_counts = {
        digest: int(count / rows_per_salt) for digest, count in counts.items()
    }
    salt_counts = {
        digest: num_salts for digest, num_salts in salt_counts.items() if num_salts > 1
    }
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.coalesce(salt_count_map.cast("map<bigint,int>")[key_hash], F.lit(1))
