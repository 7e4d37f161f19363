"""Exact top-k maximum inner product search over vectors bucketed by norm.

Vectors are grouped into bands of similar norm, and bands are split into shards of bounded size.
Each query first searches one shard of the highest-norm vectors to get a score threshold. Bands
whose maximum norm is too small to reach that threshold are then pruned. Queries are batched into
blocks, and a task pairs one block with one shard, so neither side has to fit in memory.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pantrylens.llm.cluster import ship_code, store
from pantrylens.llm.norm_buckets import Vectors, search_shard
from pantrylens.operators.keyed import top_per_key
from pantrylens.runtime import shuffle_partitions, summary_frame

# Norms in one band differ by at most this factor, so 64-bit components give under 500 bands.
_BAND_RATIO = 1.125
_TOLERANCE = 1e-9
_MIN_SHARD_ROWS = 256
_BAND_SCHEMA = "band long, size long, longest double, shards long"
_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda value: F.floor(scale * value)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = 2**21
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` of each query's top ``k``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a
    null in either are dropped, and vectors with fewer dimensions are zero-padded. A query never
    matches its own id, and ties go to the smaller id. Queries are deduplicated, but candidates are
    not. Scores saturate at the 64-bit limits. Each query block and each candidate shard holds at
    most about ``block_cells`` components.
    """
    spark = candidates.sparkSession
    ship_code(spark)
    row_id = F.monotonically_increasing_id()
    band = F.floor(F.log(_BAND_RATIO, F.col("length") + 1))
    stored_queries = store(
        _prepare_vectors(queries).distinct().withColumn("query", row_id)
    )
    stored_candidates = store(
        _prepare_vectors(candidates).withColumns({"band": band, "number": row_id})
    )
    if not (stored_queries.count and stored_candidates.count):
        return _rank_hits(summary_frame(spark, [], _HIT_SCHEMA), k)
    max_dim = max(
        side.rows.agg(F.max(F.size("vector"))).first()[0]
        for side in (stored_queries, stored_candidates)
    )
    block_rows = max(1, block_cells // max(max_dim, 1))
    n_blocks = -(-stored_queries.count // block_rows)
    rows_per_partition = max(
        _MIN_SHARD_ROWS, stored_candidates.count // shuffle_partitions(candidates)
    )
    bands = _collect_band_stats(
        stored_candidates.rows, min(block_rows, rows_per_partition)
    )
    shards = stored_candidates.rows.join(
        F.broadcast(summary_frame(spark, bands, _BAND_SCHEMA)), "band"
    ).withColumn("shard", F.pmod(F.xxhash64("number"), F.col("shards")))
    seed_band = max(bands, key=lambda band: (band.size > k, band.band))
    probes = (
        _with_score_thresholds(stored_queries.rows, shards, seed_band, n_blocks, k)
        .withColumn(
            "band", F.explode(F.lit([band.band for band in bands]).cast("array<long>"))
        )
        .join(F.broadcast(summary_frame(spark, bands, _BAND_SCHEMA)), "band")
        .filter(F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col("floor"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    return _rank_hits(_search_shards(probes, shards, n_blocks, k), k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Select ``id``, ``vector`` and its L2 norm (``length``), dropping rows with nulls."""
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.select(
        F.col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        F.sqrt(squared_norm).alias("length"),
    ).dropna()


def _collect_band_stats(vectors: DataFrame, shard_rows: int) -> list[Row]:
    """Collect each band's row count (``size``), max norm (``longest``) and number of ``shards``."""
    size = F.count("*").alias("size")
    max_norm = F.max("length").alias("longest")
    n_shards = F.ceil(F.count("*") / shard_rows).alias("shards")
    return vectors.groupBy("band").agg(size, max_norm, n_shards).collect()


def _with_score_thresholds(
    queries: DataFrame, shards: DataFrame, seed_band: Row, n_blocks: int, k: int
) -> DataFrame:
    """Add a ``floor`` threshold: each query's k-th best score in one shard of ``seed_band``."""
    no_threshold = F.lit(float("-inf"))
    probes = queries.withColumns(
        {
            "band": F.lit(seed_band.band).cast("long"),
            "shard": F.pmod(F.xxhash64("id", "query"), seed_band.shards),
            "floor": no_threshold,
        }
    )
    seed_shards = shards.filter(F.col("band") == seed_band.band)
    hits = _search_shards(probes, seed_shards, -(-n_blocks // seed_band.shards), k)
    thresholds = hits.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    joined = queries.join(thresholds, "query", "left")
    return store(joined.withColumn("floor", F.coalesce("floor", no_threshold))).rows


def _search_shards(
    probes: DataFrame, shards: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Return the top ``k`` hits for each (query, shard) pair in ``probes``."""

    def search_block(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(queries) and len(shard)):
            return pa.table({})
        dims = (
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (queries, shard)
        )
        dim = max(1, *dims)
        thresholds = queries["floor"].to_numpy()
        hits = search_shard(
            Vectors.of(queries, dim), thresholds, Vectors.of(shard, dim), k
        )
        return pa.table(
            {
                "query": queries["query"].take(hits.query),
                "query_id": queries["id"].take(hits.query),
                "vec_id": hits.ids,
                "score": hits.scores,
            }
        )

    group_keys = ["band", "shard", "block"]
    block_ids = F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))
    left = probes.withColumn("block", F.pmod(F.xxhash64("query"), n_blocks))
    right = shards.withColumn("block", F.explode(block_ids))
    return (
        left.select(*group_keys, "query", "id", "vector", "floor")
        .groupBy(*group_keys)
        .cogroup(right.select(*group_keys, "id", "vector").groupBy(*group_keys))
        .applyInArrow(search_block, _HIT_SCHEMA)
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_per_key(
        hits, ["query"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_hits.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
