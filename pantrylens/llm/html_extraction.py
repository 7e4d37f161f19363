"""Extract the main text of web pages by removing each site's template.

Each block element's subtree is hashed, Spark counts the pages per host that contain each hash, and
frequent subtrees are removed before the text is extracted. Pages are deduplicated before counting,
so an article that is crawled many times is not mistaken for part of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.cluster import MaterializedTable, ship_code, store
from pantrylens.llm.columns import or_empty, url_host
from pantrylens.llm.html_page import Page

# Sentinel added to every page's subtree hashes, so the same aggregation counts pages per host.
_ANY_PAGE = 0


def detect_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    frequent_share: float = 0.1,
    pervasive_share: float = 0.9,
) -> MaterializedTable:
    """Return the ``frequent`` subtree hashes and their ``pervasive`` subset for each ``host``.

    A subtree is frequent if it appears on at least ``frequent_share`` of the host's distinct pages
    and on at least ``min_pages``. A pervasive one needs ``pervasive_share`` and ``2 * min_pages``.
    The shares cap each host's list at a fixed multiple of its average number of elements per page.
    """

    def hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = (Page(html.as_py()) for html in batch["html"])
            hashes = [
                (page.fingerprint(), [_ANY_PAGE, *page.subtrees()]) for page in parsed
            ]
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "page": pa.array(
                        [fingerprint for fingerprint, _ in hashes], pa.int64()
                    ),
                    "subtrees": pa.array(
                        [subtrees for _, subtrees in hashes], pa.list_(pa.int64())
                    ),
                }
            )

    ship_code(pages.sparkSession)
    subtree = F.col("subtree")
    count = F.col("count")
    total = F.col("total")
    counts = store(
        pages.select(
            url_host(pages["url"]).alias("host"), or_empty(pages["html"]).alias("html")
        )
        .filter(F.col("host") != "")
        .mapInArrow(hash_pages, "host string, page long, subtrees array<long>")
        .filter(F.size("subtrees") > 1)
        .groupBy("host", "page")
        .agg(F.min(F.sort_array("subtrees")).alias("subtrees"))
        .select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .filter(count >= min_pages)
    ).rows
    totals = counts.filter(subtree == _ANY_PAGE).select("host", count.alias("total"))
    is_pervasive = (count >= pervasive_share * total) & (count >= 2 * min_pages)
    templates = (
        counts.join(store(totals, F.octet_length("host")).lookup, "host")
        .filter((subtree != _ANY_PAGE) & (count >= frequent_share * total))
        .withColumn("is_pervasive", is_pervasive)
    )
    per_host = (
        store(templates)
        .rows.groupBy("host")
        .agg(
            F.collect_list(subtree).alias("frequent"),
            F.collect_list(F.when(F.col("is_pervasive"), subtree)).alias("pervasive"),
        )
    )
    return store(per_host, F.octet_length("host") + 16 * F.size("frequent"))


def extract_main_text(
    pages: DataFrame, templates: MaterializedTable | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row.

    Templates are detected from ``pages`` by default. Character references are decoded, whitespace
    within a block is collapsed to one space, and blocks are joined with newlines. Null or empty
    ``html`` yields an empty string. A page whose ``url`` has no host has no template, so only
    boilerplate identified by its markup is removed. Duplicate rows and null ids are processed like
    any other row, and extra columns are ignored.
    """

    def extract_batch(
        htmls: pa.Array, frequent: pa.Array, pervasive: pa.Array
    ) -> pa.Array:
        texts = [
            Page(html.as_py()).main_text(
                *(set(hashes.as_py() or ()) for hashes in template)
            )
            for html, *template in zip(htmls, frequent, pervasive, strict=True)
        ]
        return pa.array(texts, pa.string())

    ship_code(pages.sparkSession)
    lookup = (templates or detect_site_templates(pages)).lookup
    text = F.arrow_udf(extract_batch, "string")(
        or_empty(F.col("html")), "frequent", "pervasive"
    )
    return (
        pages.select("page_id", "url", "html", url_host(pages["url"]).alias("host"))
        .join(lookup, "host", "left")
        .select("page_id", "url", text.alias("text"))
    )
