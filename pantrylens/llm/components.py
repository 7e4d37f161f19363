"""Incremental connected components, implemented with Spark joins.

The union-find forest is a table that maps each non-root ``node`` to its ``root``. Each iteration
attaches roots to their smallest neighbour and applies path compression, which at least halves the
number of unfinished components every two iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.llm.cluster import MaterializedTable, store
from pantrylens.runtime import summary_frame


def empty_forest(spark: SparkSession) -> MaterializedTable:
    """Return an empty forest, in which every node is its own component."""
    return MaterializedTable(
        summary_frame(spark, [], "node long, root long"), count=0, size=0
    )


def add_edges(forest: MaterializedTable, edges: DataFrame) -> MaterializedTable:
    """Merge edges (``a``, ``b``) into ``forest``. Each component's root is its smallest node."""
    remaining_edges = _contract_edges(edges, forest)
    while remaining_edges.count:
        neighbours = remaining_edges.rows.groupBy(F.col("b").alias("node"))
        parents = _compress_paths(store(neighbours.agg(F.min("a").alias("root"))))
        if forest.count:
            forest = store(
                with_root(forest.rows, parents, of="root").unionByName(parents.rows)
            )
        else:
            forest = parents
        remaining_edges = _contract_edges(remaining_edges.rows, parents)
    return forest


def with_root(
    df: DataFrame, forest: MaterializedTable, of: str = "node", output_col: str = "root"
) -> DataFrame:
    """Look up the root of each node in column ``of`` and add it as ``output_col``."""
    roots = forest.lookup.select(
        F.col("node").alias("_node"), F.col("root").alias("_root")
    )
    joined = df.join(roots, F.col(of) == F.col("_node"), "left")
    return joined.withColumn(output_col, F.coalesce("_root", of)).drop("_node", "_root")


def _contract_edges(edges: DataFrame, forest: MaterializedTable) -> MaterializedTable:
    root_edges = with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")
    ordered = root_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return store(ordered.filter(F.col("a") != F.col("b")).distinct())


def _compress_paths(forest: MaterializedTable) -> MaterializedTable:
    """Point each node at its root by pointer jumping, which doubles the hops covered per pass."""
    while not forest.rows.join(
        forest.lookup.select(F.col("node").alias("root")), "root"
    ).isEmpty():
        forest = store(with_root(forest.rows, forest, of="root"))
    return forest
