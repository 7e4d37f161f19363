"""A log-structured index of sparse suffix arrays over a corpus ingested in batches.

Each new batch gets its own suffix array, which is joined to every existing level to find suffixes
with the same prefix (``head``). Two levels with the same batch count are merged, so there are at
most about ``log2(batches)`` levels, and a suffix is rewritten at most that many times (Bentley
and Saxe, 1980). Each level is a Parquet table bucketed and sorted by prefix. Scans and merges are
therefore bucketed sort-merge joins; only the new batch is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.llm.cluster import releasing_shuffles, ship_code
from pantrylens.llm.columns import ROW_KEY, row_key
from pantrylens.llm.suffix_arrays import SuffixSampling
from pantrylens.runtime import resolve_output_folder, shuffle_partitions
from pantrylens.sources.files import Journal

#: Texts of any length are processed in overlapping segments of this many windows.
SEGMENT_BYTES = 2**16

_LOCATION_COLUMNS = ("key", "start", "windows", "lead")
_LOCATION_SCHEMA = f"key {ROW_KEY}, start long, windows int, lead int"
_SUFFIX_SCHEMA = f"head binary, twin int, matched boolean, {_LOCATION_SCHEMA}"
# ``twin`` salts hot prefixes to avoid skew; salt 0 represents the prefix in scans and merges.
_SORT_KEYS = ("head", "twin")


def split_into_segments(documents: DataFrame, window: int) -> DataFrame:
    """Split texts into segments (``key``, byte ``offset``, ``content``) covering each window once."""
    size = F.octet_length("content").cast("long")
    offset = F.col("offset")
    offsets = F.when(
        size >= window, F.sequence(F.lit(0), size - window, F.lit(SEGMENT_BYTES))
    )
    content = documents["text"].cast("string").cast("binary")
    segment = F.substring(
        "content", (offset + 1).cast("int"), SEGMENT_BYTES + window - 1
    )
    return (
        documents.select(row_key(documents).alias("key"), content.alias("content"))
        .withColumn("offset", F.explode(offsets))
        .select("key", "offset", segment.alias("content"))
    )


class SuffixIndex:
    """An incremental suffix index, opened or created in ``folder`` (default: the shared folder).

    Finds repeats of at least ``min_bytes``, storing offsets into the texts rather than the texts
    themselves. A batch is committed when its journal entry is published, so an interrupted ``add``
    is safe to retry. Levels superseded by a merge are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_bytes: int = 200,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = resolve_output_folder(spark, folder)
        self._journal = Journal(spark, f"{self._folder}/journal")
        self._state = self._journal.latest or {
            "min_bytes": min_bytes,
            "buckets": buckets or shuffle_partitions(spark.range(0)),
            "levels": [],
            "matches": [],
        }
        if self._state["min_bytes"] != min_bytes:
            raise ValueError(
                f"The index is for repeats of {self._state['min_bytes']} bytes."
            )
        self.sampling = SuffixSampling(min_bytes)

    @property
    def level_sizes(self) -> list[int]:
        """Number of batches in each level, oldest level first."""
        return [level["batches"] for level in self._state["levels"]]

    @property
    def matches(self) -> DataFrame:
        """All suffixes that share a prefix, with their ``group`` key. May contain duplicates."""
        paths = [f"{self._folder}/{name}" for name in self._state["matches"]]
        return self._spark.read.schema(f"group long, {_LOCATION_SCHEMA}").parquet(
            *paths
        )

    def add(self, documents: DataFrame) -> None:
        """Index a batch and record its matches, both within the batch and with all earlier ones.

        Level merges are deferred until the next batch is added, which avoids a final unused merge.
        """
        levels = self._merged_levels()
        new_level = self._write_level(self._suffixes(documents), batches=1)
        suffixes = self._read_level(new_level)
        match_dfs = [suffixes.filter("matched").select("head", *_LOCATION_COLUMNS)]
        match_dfs += [
            _merge_scan(suffixes, self._read_level(level)) for level in levels
        ]
        name = f"matches-{uuid.uuid4().hex}"
        matches = reduce(DataFrame.unionByName, match_dfs)
        matches.select(
            F.xxhash64("head").alias("group"), *_LOCATION_COLUMNS
        ).write.parquet(f"{self._folder}/{name}", compression="zstd")
        match_dirs = [*self._state["matches"], name]
        state = {**self._state, "levels": [*levels, new_level], "matches": match_dirs}
        self._journal.append(state)
        self._state = state

    def _merged_levels(self) -> list[dict]:
        levels = list(self._state["levels"])
        while len(levels) > 1 and levels[-1]["batches"] == levels[-2]["batches"]:
            newer, older = levels.pop(), levels.pop()
            merged = _merge_levels(self._read_level(older), self._read_level(newer))
            levels.append(self._write_level(merged, 2 * older["batches"]))
        return levels

    def _suffixes(self, documents: DataFrame) -> DataFrame:
        """Sample a batch's suffixes, flagging one representative per prefix in ``leads``."""
        ship_code(self._spark)
        # Salts are assigned in row order, so sort to keep task retries deterministic.
        segments = split_into_segments(
            documents, self.sampling.window
        ).sortWithinPartitions("key", "offset")
        sampled = segments.mapInArrow(self.sampling.anchors, _SUFFIX_SCHEMA)
        window_spec = Window.partitionBy(*_SORT_KEYS).orderBy("twin")
        has_prev, has_next = (
            fn("twin").over(window_spec).isNotNull() for fn in (F.lag, F.lead)
        )
        matched = F.col("matched") | has_prev | has_next
        is_representative = (F.col("twin") == 0) & ~has_prev
        bucketed = sampled.repartition(self._state["buckets"], *_SORT_KEYS)
        return bucketed.withColumns({"matched": matched, "leads": is_representative})

    def _write_level(self, array: DataFrame, batches: int) -> dict:
        name = f"level-{uuid.uuid4().hex}"
        writer = array.write.bucketBy(self._state["buckets"], *_SORT_KEYS).sortBy(
            *_SORT_KEYS
        )
        with self._table_name() as table, releasing_shuffles(self._spark):
            writer.saveAsTable(
                table, "parquet", path=f"{self._folder}/{name}", compression="zstd"
            )
        return {"name": name, "batches": batches}

    def _read_level(self, level: dict) -> DataFrame:
        sort_cols = ", ".join(_SORT_KEYS)
        path = f"{self._folder}/{level['name']}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_SUFFIX_SCHEMA}, leads boolean) USING parquet"
                f" CLUSTERED BY ({sort_cols}) SORTED BY ({sort_cols}) INTO {self._state['buckets']} BUCKETS"
                f" LOCATION '{path}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark stores bucketing metadata only in the catalog.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_scan(array: DataFrame, level: DataFrame) -> DataFrame:
    """Return the previously unmatched representatives of prefixes present in both arrays."""
    joined = _sort_merge_join(array, level, "inner").select(
        "head", F.inline(F.array("left", "right"))
    )
    return joined.filter(~F.col("matched")).drop("matched")


def _merge_levels(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two levels, keeping one suffix per prefix. The rest are already recorded as matches."""
    suffix = F.coalesce("left", "right")
    in_both = F.isnotnull("left") & F.isnotnull("right")
    return _sort_merge_join(older, newer, "full").select(
        *_SORT_KEYS,
        (in_both | suffix["matched"]).alias("matched"),
        *(suffix[name].alias(name) for name in _LOCATION_COLUMNS),
        F.lit(True).alias("leads"),
    )


def _sort_merge_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    def select_representatives(suffixes: DataFrame, name: str) -> DataFrame:
        return suffixes.filter("leads").select(
            *_SORT_KEYS, F.struct("matched", *_LOCATION_COLUMNS).alias(name)
        )

    return select_representatives(left, "left").join(
        select_representatives(right, "right").hint("merge"), list(_SORT_KEYS), how
    )
