"""Allow or block URLs using host and path rules stored in a sorted digest array.

Spark sorts the rules by their 64-bit xxHash and writes them to Arrow files. Each node downloads
the files once and memory-maps them, so its workers share one copy and load only the pages they
access. Each URL's candidate keys are looked up by vectorised binary search, and every hit is
verified against the stored string, so hash collisions cannot affect the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm import batches
from pantrylens.llm.cluster import publish, ship_code, store
from pantrylens.llm.columns import ascii_lower, or_empty, url_host, url_path

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class RuleIndex:
    """The digest array's files, plus the distinct host label counts and path lengths of its rules."""

    files: tuple[str, ...]
    label_counts: tuple[int, ...]
    path_lengths: tuple[int, ...]

    def keys(self, host: Column, path: Column) -> Column:
        """Build all candidate lookup keys (host suffix plus path prefix), longest host first."""

        def filter_sizes(sizes: tuple[int, ...], limit: Column) -> Column:
            descending = F.lit(sorted(sizes, reverse=True)).cast("array<int>")
            return F.filter(descending, lambda size: size <= limit)

        def build_domain_keys(n_labels: Column) -> Column:
            domain = F.call_function("substring_index", host, F.lit("."), -n_labels)
            lengths = filter_sizes(self.path_lengths, F.length(path))
            return F.transform(
                lengths, lambda length: F.concat(domain, F.left(path, length))
            )

        return F.flatten(
            F.transform(
                filter_sizes(self.label_counts, _labels(host)), build_domain_keys
            )
        )

    def longest_match(
        self, keys: pa.ListArray, digests: pa.ListArray
    ) -> pa.StructArray:
        """Return each key list's longest matching rule (the first on ties) and whether it blocks."""
        flat_keys = keys.flatten()
        key_digests = digests.flatten().to_numpy()
        is_rule = np.zeros(len(flat_keys), bool)
        is_blocked = np.zeros(len(flat_keys), bool)
        for name in self.files:
            with pa.memory_map(SparkFiles.get(name)) as source:
                rules = pa.ipc.open_file(source).get_batch(0)
                rule_digests = rules["digest"].to_numpy()
                starts = np.searchsorted(rule_digests, key_digests)
                counts = np.searchsorted(rule_digests, key_digests, "right") - starts
                key_indices, hits = batches.run_indices(counts), rules.take(
                    batches.concat_ranges(starts, counts)
                )
                is_match = np.asarray(
                    pc.equal(hits["rule"], flat_keys.take(key_indices))
                )
                is_rule[key_indices[is_match]] = True
                is_blocked[key_indices[is_match]] = np.asarray(hits["blocks"])[is_match]
        matches = np.flatnonzero(is_rule)
        row_indices = batches.run_indices(keys.value_lengths().to_numpy())[matches]
        order = np.lexsort(
            (-pc.utf8_length(flat_keys.take(matches)).to_numpy(), row_indices)
        )
        longest = order[batches.positions_in_runs(row_indices[order]) == 0]
        best_match = np.full(len(keys), -1)
        best_match[row_indices[longest]] = matches[longest]
        take_indices = pa.array(best_match, mask=best_match < 0)
        columns = [
            flat_keys.take(take_indices),
            pa.array(is_blocked).take(take_indices),
        ]
        return pa.StructArray.from_arrays(columns, ["rule", "blocks"])


def build_rule_index(
    rules: DataFrame, file_bytes: int = 64 * 2**20, max_bytes: int = 16 * 2**30
) -> RuleIndex:
    """Index (``host``, ``path``, ``verdict``) rules for the lifetime of the Spark application.

    A null or empty path matches the whole host; other paths get a leading slash if it is missing.
    Rules with no host or a verdict other than ``allow`` or ``block`` are ignored, and ``block``
    takes precedence when rules conflict. Files of about ``file_bytes`` are published one at a
    time. Every node stores them on disk, so exceeding ``max_bytes`` raises ``ValueError``.
    """
    spark = rules.sparkSession
    ship_code(spark)
    host = ascii_lower(or_empty(F.col("host")))
    path = F.regexp_replace(or_empty(F.col("path")), "^(?=[^/])", "/")
    deduped = store(
        rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            F.concat(host, path).alias("rule"),
            _labels(host).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks")),
        F.octet_length("rule"),
    )
    if deduped.size > max_bytes:
        raise ValueError(
            f"The rules take {deduped.size} bytes; {max_bytes} are allowed."
        )
    segments = (
        deduped.rows.select(_digest(F.col("rule")).alias("digest"), "rule", "blocks")
        .repartitionByRange(deduped.size // file_bytes + 1, "digest")
        .sortWithinPartitions("digest")
        .mapInArrow(_serialize_partition, "content binary")
    )
    files = []
    for segment in segments.toLocalIterator():
        file_path = publish(spark, bytes(segment.content), ".arrow")
        spark.sparkContext.addFile(file_path)
        files.append(file_path.rpartition("/")[2])
    sizes = deduped.rows.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    return RuleIndex(tuple(files), *map(tuple, sizes))


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule wins, with ties going to the longer host. If none matches, ``rule`` is null and the verdict
    is ``default``. The same applies to URLs that are null or lack ``://``, whose host and path are
    empty. Existing columns with these names are overwritten. Does not deduplicate or shuffle.
    """

    def longest_match(keys: pa.Array, digests: pa.Array) -> pa.Array:
        return index.longest_match(keys, digests)

    parsed = pages.withColumns(
        {"host": url_host(pages["url"]), "path": url_path(pages["url"])}
    )
    keyed = parsed.withColumn("rule", index.keys(F.col("host"), F.col("path")))
    match_udf = F.arrow_udf(longest_match, "rule string, blocks boolean")
    matched = keyed.withColumn("rule", match_udf("rule", F.transform("rule", _digest)))
    is_blocked = F.col("rule.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return matched.withColumns({"rule": F.col("rule.rule"), "verdict": verdict})


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(key: Column) -> Column:
    return F.xxhash64(key)


def _serialize_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a sorted partition as an uncompressed, single-batch Arrow IPC file."""
    if rule_batches := list(parts):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, rule_batches[0].schema) as writer:
            writer.write_batch(pa.concat_batches(rule_batches))
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})
