"""Turning logged conversations into training texts, with built-in functions only.

Chat logs often hold one snapshot of a conversation per request, each a prefix of the next. Rolling
hashes over the turns name every prefix, an anti-join keeps the conversations that are no prefix of
a longer one, and only those are rendered.

Turns are ordered by ``turn``, with nulls first and ties by role and text; only that order counts,
not the numbers. Repeated rows count once. A null role is ``unknown``, a null text is empty, and a
row without ``conv_id`` belongs to no conversation. Further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pantrylens.llm.cluster import store
from pantrylens.llm.columns import or_empty

#: A conversation is hashed and rendered in parts of this many turn numbers, however long it is.
TURNS_PER_PART = 1024

# Two independent 64-bit hashes make up each fingerprint.
_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``separator``, its text, ``closing`` and ``trailer``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    trailer: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``render_chats`` for just the ``maximal_conversations``."""
    id_bytes = F.octet_length(F.col("conv_id").cast("string"))
    kept = store(
        maximal_conversations(turns, turns_per_part).select("conv_id"), id_bytes
    )
    rows = turns.select("conv_id", "turn", "role", "text")
    return render_chats(
        rows.join(kept.lookup, "conv_id", "left_semi"), template, turns_per_part
    )


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """``conv_id`` and ``n_copies`` of the conversations that no longer one starts with.

    Of identical conversations, that with the smallest id stands for all.
    """
    steps = store(_rolling_hashes(_parts(turns, turns_per_part))).rows
    whole = steps.groupBy("conv_id").agg(
        *(F.bit_xor(half).alias(half) for half in _HALVES)
    )
    distinct = whole.groupBy(*_HALVES).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefixes = steps.select(
        *(F.col(f"{half}_before").alias(half) for half in _HALVES)
    ).distinct()
    return distinct.join(prefixes, list(_HALVES), "left_anti").drop(*_HALVES)


def render_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns``, ``text``, ``loss_spans`` and ``has_markers`` per part.

    Turn numbers below ``turns_per_part`` make part 0, so most conversations are one row, and the
    parts of a longer one add up to it in order. ``loss_spans`` cover the text and closing marker of
    each trained turn, in code points with an exclusive ``end``. ``has_markers`` warns that a role
    or text itself holds a marker of the template, and so could pass for a turn.
    """
    part = F.col("turns")

    def header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.separator)
        )

    def rendered(turn: Column) -> Column:
        return F.concat(
            header(turn), turn["text"], F.lit(template.closing + template.trailer)
        )

    def forges(turn: Column) -> Column:
        said = F.concat(turn["role"], turn["text"])
        return said.contains(template.opening) | said.contains(template.closing)

    def advance(so_far: Column, turn: Column) -> Column:
        start = so_far["length"] + F.length(header(turn))
        end = start + F.length(turn["text"]) + len(template.closing)
        grown = F.array_append(
            so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"].isin(*template.trained_roles), grown).otherwise(
            so_far["spans"]
        )
        return F.struct(
            (end + len(template.trailer)).alias("length"), spans.alias("spans")
        )

    nothing = F.struct(F.lit(0), F.array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return _parts(turns, turns_per_part).select(
        "conv_id",
        "part",
        F.size(part).cast("long").alias("n_turns"),
        F.array_join(F.transform(part, rendered), "").alias("text"),
        F.aggregate(part, nothing, advance)["spans"].alias("loss_spans"),
        F.exists(part, forges).alias("has_markers"),
    )


def _parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """The distinct ``turns`` of each ``conv_id`` and ``part``, in order."""
    number = F.col("turn").cast("long")
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    turn = F.struct(
        number.alias("turn"), role.alias("role"), or_empty(F.col("text")).alias("text")
    )
    part = F.call_function("div", F.greatest(number, F.lit(0)), F.lit(turns_per_part))
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id", part.alias("part"))
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    )


def _rolling_hashes(parts: DataFrame) -> DataFrame:
    """Per turn, a fingerprint of its place and content, and the XOR of all those before it.

    Only one row of totals per part is ever brought together for a whole conversation.
    """
    key = ["conv_id", "part"]
    all_before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = all_before.partitionBy("conv_id").orderBy("part")
    earlier_turns = all_before.partitionBy(*key).orderBy("index")

    def xor_of(half: str, earlier: WindowSpec) -> Column:
        return F.coalesce(F.bit_xor(half).over(earlier), F.lit(0))

    contents = {
        half: F.xxhash64(F.lit(half), "turn.role", "turn.text") for half in _HALVES
    }
    turns = parts.select(*key, F.posexplode("turns").alias("index", "turn"))
    hashed = store(turns.withColumns(contents).drop("turn")).rows
    first = F.coalesce(F.sum("count").over(earlier_parts), F.lit(0)).alias("first")
    placed = hashed.join(
        hashed.groupBy(*key).count().select(*key, first), key
    ).withColumns(
        {half: F.xxhash64(F.col("first") + F.col("index"), half) for half in _HALVES}
    )
    carried = (
        placed.groupBy(*key)
        .agg(*(F.bit_xor(half).alias(half) for half in _HALVES))
        .select(
            *key,
            *(xor_of(half, earlier_parts).alias(f"{half}_before") for half in _HALVES),
        )
    )
    before = {
        f"{half}_before": F.col(f"{half}_before").bitwiseXOR(
            xor_of(half, earlier_turns)
        )
        for half in _HALVES
    }
    return (
        placed.join(carried, key)
        .withColumns(before)
        .select("conv_id", *_HALVES, *before)
    )
