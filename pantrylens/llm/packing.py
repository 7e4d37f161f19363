"""Bin packing of document pieces into as few fixed-size training sequences as possible.

Only a bounded number of counts is collected to the driver. A plan built from the length histogram
maps the n-th piece of each length to a slot, and Spark numbers the pieces and assigns the slots.
The corpus is therefore packed globally, regardless of its partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.llm.cluster import store
from pantrylens.llm.packing_plan import Layout, plan_layouts
from pantrylens.runtime import summary_frame

# Approximate number of salt groups used to number pieces, allocated to lengths by their frequency.
# Together with the capacity, this bounds every table that is collected or broadcast here.
_GROUPS = 2**15
_SLOT_SCHEMA = "length long, low long, high long, first_sequence long, uses long, first_offset long"


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to every row of ``pieces``.

    Rows need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Duplicate rows and rows with null ids each get their own slot. Pieces of equal
    length are distributed by a hash of their ids. Existing ``sequence_id`` and ``offset`` columns
    are replaced.
    """
    spark = pieces.sparkSession
    materialized = store(pieces.drop("sequence_id", "offset")).rows
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    total = sum(histogram.values())
    salt_counts = [
        (length, -(-count * _GROUPS // total)) for length, count in histogram.items()
    ]
    salted = (
        materialized.select("length", F.struct("*").alias("row"))
        .join(
            F.broadcast(summary_frame(spark, salt_counts, "length long, groups long")),
            "length",
        )
        .withColumn(
            "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("groups"))
        )
    )
    slots = summary_frame(
        spark, _iter_slots(plan_layouts(histogram, capacity)), _SLOT_SCHEMA
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    piece_idx = F.col("before") + F.col("place")
    slot_idx = piece_idx - F.col("low")
    return (
        salted.withColumn("place", F.row_number().over(group_window) - 1)
        .join(F.broadcast(_slots_per_group(salted, slots)), ["length", "salt"])
        .where((piece_idx >= F.col("low")) & (piece_idx < F.col("high")))
        .select(
            "row.*",
            (F.col("first_sequence") + F.call_function("div", slot_idx, "uses")).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + slot_idx % F.col("uses") * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, binary ``ids`` and ``pieces``.

    The offsets in ``pieces`` mark where attention must be reset. Sequences are not padded.
    """
    piece = F.struct("offset", "doc_id", "piece", "length", "ids")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), metadata.alias("pieces")
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one slot range per layout and length, covering piece indices ``[low, high)``."""
    assigned_counts, first_sequence = Counter(), 0
    for pieces, n_sequences in layouts:
        offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            low = assigned_counts[length]
            assigned_counts[length] += per_sequence * n_sequences
            yield length, low, assigned_counts[
                length
            ], first_sequence, per_sequence, offset
            offset += per_sequence * length
        first_sequence += n_sequences


def _slots_per_group(salted: DataFrame, slots: DataFrame) -> DataFrame:
    """Join each salt group to the slot ranges it overlaps.

    ``before`` is the number of pieces of the same length in preceding groups.
    """
    sizes = (
        salted.groupBy("length", "salt")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("salt")
    )
    sizes["before"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    group_start = F.col("before")
    return (
        salted.sparkSession.createDataFrame(
            pa.Table.from_pandas(sizes, preserve_index=False)
        )
        .join(F.broadcast(slots), "length")
        .where(
            (F.col("low") < group_start + F.col("count"))
            & (group_start < F.col("high"))
        )
        .drop("count")
    )
