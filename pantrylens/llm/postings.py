"""Candidate pair generation using an inverted index join on signature coordinates.

Each text is indexed under every (coordinate, value) pair of its signature. Two signatures that
collide in ``t`` of ``n`` coordinates must share one of their ``n - t + 1`` shortest posting lists,
so only these prefix lists are merged (prefix filtering). Long lists are skipped, and their
collisions are counted from the signatures. Merging also skips pairs already in the same component,
which avoids an all-pairs comparison within large groups of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm import batches
from pantrylens.llm.cluster import MaterializedTable, bundled, store
from pantrylens.llm.minhash import SimilaritySettings, Sketches

# Long posting lists are split into blocks of about this many texts; one task pairs two blocks.
_BLOCK_TEXTS = 1024
_PAIRS_AT_ONCE = 2**14


def build_prefix_postings(
    texts: DataFrame, similarity: SimilaritySettings
) -> MaterializedTable:
    """Build prefix postings (``list``, ``node``, ``leader``), excluding singleton lists.

    A list's leader is the member with the most common signature values, which is characteristic
    of the original in a group of near duplicates.
    """
    postings = (
        texts.filter(F.col("n_shingles") > 0)
        .select("node", F.posexplode("signature").alias("coordinate", "value"))
        .select("node", F.xxhash64("coordinate", "value").alias("list"))
    )
    # There are several shared values per text, so always use a shuffle join rather than broadcast.
    shared_lists = store(
        postings.groupBy("list").count().filter(F.col("count") > 1)
    ).rows.hint("merge")
    # Values unique to a text occupy the start of its prefix and need no posting.
    prefix_length = F.size("lists") - similarity.min_collisions + 1
    prefixes = store(
        postings.join(shared_lists, "list")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "list"))).alias("lists"),
            F.sum(F.floor(16 * F.log2("count"))).alias("typical"),
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            "typical",
            F.explode(F.slice("lists.list", 1, prefix_length)).alias("list"),
        )
    ).rows
    leaders = (
        prefixes.groupBy("list")
        .agg(
            F.max(F.struct("typical", "node"))["node"].alias("leader"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > 1)
        .drop("size")
    )
    return store(prefixes.join(store(leaders).lookup, "list").drop("typical"))


def pair_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the most frequent leader ``b`` of its lists, excluding itself."""
    non_leaders = postings.filter(F.col("node") != F.col("leader"))
    return non_leaders.groupBy(F.col("node").alias("a")).agg(
        F.mode("leader", True).alias("b")
    )


def merge_posting_lists(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings, budget: int
) -> tuple[DataFrame, DataFrame]:
    """Find candidate pairs ``a``, ``b`` of ``members`` that share a ``list`` but not a ``root``.

    Each block is compared with the next ``budget`` blocks, keeping each text's top ``budget``
    candidates per block pair. The second result holds every ``list`` truncated by these limits.
    Those must be merged again with a larger budget, after the pairs have updated the components.
    """
    lists = store(_find_multi_component_lists(members))
    tiles = store(_assign_tiles(members.join(lists.lookup, "list"), budget))

    def generate_candidates(rows: pa.Table) -> pa.Table:
        return _generate_candidate_pairs(rows, similarity, budget)

    candidates = store(
        texts.select("node", "n_shingles", "marks", "parity")
        .join(tiles.lookup, "node")
        .transform(bundled, tiles.count, "list", "left", "right")
        .groupBy("bundle")
        .applyInArrow(
            generate_candidates, "list long, a long, b long, has_more boolean"
        )
    ).rows
    truncated_lists = candidates.filter("has_more").select("list")
    oversized_lists = lists.rows.filter(F.col("blocks") > budget + 1).select("list")
    pairs = candidates.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return pairs.distinct(), truncated_lists.unionByName(oversized_lists).distinct()


def _find_multi_component_lists(members: DataFrame) -> DataFrame:
    """Find lists spanning several components, with the largest (``main``) and the block counts."""
    other_count = F.col("size") - F.col("main.count")
    other_blocks = F.ceil(other_count / _BLOCK_TEXTS)
    return (
        members.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(
            F.sum("count").alias("size"), F.max(F.struct("count", "root")).alias("main")
        )
        .filter(other_count > 0)
        .select(
            "list",
            F.col("main.root").alias("main"),
            other_blocks.alias("other_blocks"),
            (other_blocks + F.ceil(F.col("main.count") / _BLOCK_TEXTS)).alias("blocks"),
        )
    )


def _assign_tiles(members: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each member to its tiles, which pair a ``left`` block with a later ``right`` one.

    The main component occupies the last blocks. These are never on the left, so they are never
    compared with each other.
    """
    other_blocks, blocks, block, paired_block = map(
        F.col, ("other_blocks", "blocks", "block", "met")
    )
    node_hash = F.xxhash64("node")
    main_block = other_blocks + F.pmod(node_hash, blocks - other_blocks)
    block_id = F.when(F.col("root") == F.col("main"), main_block).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    first = F.greatest(block - max_distance, F.lit(0))
    last = F.least(
        block + max_distance,
        F.when(block < other_blocks, blocks).otherwise(other_blocks) - 1,
    )
    return (
        members.withColumn("block", block_id)
        .withColumn("met", F.explode(F.when(first <= last, F.sequence(first, last))))
        .filter(paired_block != block)
        .select(
            "list",
            "node",
            "root",
            "block",
            F.least(block, paired_block).alias("left"),
            F.greatest(block, paired_block).alias("right"),
        )
    )


def _generate_candidate_pairs(
    rows: pa.Table, similarity: SimilaritySettings, limit: int
) -> pa.Table:
    """Generate the top candidate pairs from complete tiles.

    A tile of adjacent blocks also generates the pairs within its left block.
    """
    sort_columns = ["list", "left", "right", "block", "root", "node"]
    rows = rows.sort_by([(name, "ascending") for name in sort_columns])
    lists, lefts, rights, blocks, roots, nodes = (
        rows[name].to_numpy() for name in sort_columns
    )
    tile_end = _run_ends(lists, lefts, rights)
    block_end = _run_ends(tile_end, blocks)
    first_candidate = np.where(
        rights == lefts + 1, _run_ends(block_end, roots), block_end
    )
    n_candidates = np.where(blocks == lefts, tile_end - first_candidate, 0)
    sketches = Sketches(rows, similarity)
    pair_tables = []
    for batch in batches.chunk_slices(n_candidates, _PAIRS_AT_ONCE):
        a = batches.run_indices(n_candidates[batch]) + batch.start
        b = batches.concat_ranges(first_candidate[batch], n_candidates[batch])
        is_cross_component = roots[a] != roots[b]
        a, b = sketches.plausible(a[is_cross_component], b[is_cross_component])
        ranks = batches.positions_in_runs(a)
        a = a[ranks <= limit]
        b = b[ranks <= limit]
        has_more = ranks[ranks <= limit] == limit
        columns = {"list": lists[a], "a": nodes[a], "b": nodes[b], "has_more": has_more}
        pair_tables.append(pa.table(columns))
    return pa.concat_tables(pair_tables)


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal ``keys``."""
    is_boundary = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(keys[0]))
    return np.repeat(ends, np.diff(ends, prepend=0))
