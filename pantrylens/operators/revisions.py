"""Upsert revision feeds into the core tables.

Each revised row stores the release, report or line it came from as its version. An older record
therefore never overwrites a newer one, so applying a feed is idempotent and its batches can be
applied in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.operators.keyed import latest_per_key, upsert
from pantrylens.operators.measures import (
    with_insecurity_measures,
    with_partner_measures,
)

RELEASE_KEY = ("county_name", "year", "month")
RELEASE_VERSION = ("released_at", "release_id")
REPORT_VERSION = ("reported_at", "report_id")


def is_valid_release() -> Column:
    """Return whether a release has a county, a year, a valid month and a rate from 0 to 100."""
    is_valid = (
        F.col("county_name").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").between(1, 12)
        & F.col("unemployment_rate").between(0, 100)
    )
    return F.ifnull(is_valid, F.lit(False))


def is_open() -> Column:
    """Return whether a partner is open. A null ``is_closed`` counts as open."""
    return ~F.col("is_closed").eqNullSafe(True)


def apply_labor_releases(labor: DataFrame, releases: DataFrame) -> DataFrame:
    """Upsert the latest valid release for each county and month into ``labor``.

    ``labor`` has ``release_id``, ``released_at`` and ``origin`` columns, null until first merged.
    ``origin`` records whether an original row was ``kept`` or ``updated``, or a new row was
    ``inserted`` by a release.
    """
    is_unrevised = F.col("release_id").isNull()
    target_df = labor.withColumn(
        "original", is_unrevised | (F.col("origin") == "updated")
    )
    latest_df = latest_per_key(
        releases.filter(is_valid_release()), RELEASE_KEY, RELEASE_VERSION
    )
    origin = (
        F.when(is_unrevised, "kept")
        .when(F.col("original"), "updated")
        .otherwise("inserted")
    )
    merged_df = upsert(target_df, latest_df, RELEASE_KEY, RELEASE_VERSION)
    return merged_df.withColumn("origin", origin).drop("original")


def apply_partner_reports(partners: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert each partner's latest report, then recompute the scores of all partners.

    ``partners`` has ``report_id``, ``reported_at`` and ``is_closed`` columns, null until first
    merged. Closed partners are kept as tombstones so that a late-arriving older report cannot
    reopen them.
    """
    latest_df = latest_per_key(reports, ["partner_id"], REPORT_VERSION)
    return with_partner_measures(
        upsert(partners, latest_df, ["partner_id"], REPORT_VERSION)
    )


def apply_insecurity_lines(insecurity: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Upsert the latest valid line for each county and year into ``insecurity``.

    ``insecurity`` has a ``line_id`` column, null until first merged.
    """
    merge_key = ("county_name", "year")
    latest_df = latest_per_key(valid_lines, merge_key, ["line_id"])
    return with_insecurity_measures(
        upsert(insecurity, latest_df, merge_key, ["line_id"])
    )
