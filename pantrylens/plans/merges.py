"""Jobs that merge revision feeds into the store, making them visible to subsequent queries.

A missing target table is first initialised from its source data. The updated table and its
quarantined records are committed atomically, and only the affected partitions (years or partner
buckets) are rewritten. Jobs are idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators import revisions
from pantrylens.operators.views import with_yearly_change
from pantrylens.plans.build import store_missing_tables, resolve_store
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.runtime import cached, checkpoint
from pantrylens.sources import csv_lines, schemas
from pantrylens.sources.schemas import (
    BOOLEAN,
    TIMESTAMP,
    STORED_TABLES,
    STRING,
    LONG,
    Table,
)
from pantrylens.sources.store import Store, Write

# Stored core tables, extended with audit columns identifying the revision that last set each row.
REVISED_LABOR = STORED_TABLES[schemas.LABOR].with_columns(
    release_id=LONG, released_at=TIMESTAMP, origin=STRING
)
REVISED_INSECURITY = STORED_TABLES[schemas.INSECURITY].with_columns(line_id=LONG)
REVISED_PARTNERS = STORED_TABLES[schemas.PARTNERS].with_columns(
    report_id=LONG, reported_at=TIMESTAMP, is_closed=BOOLEAN
)

CLOSED_PARTNERS = replace(REVISED_PARTNERS, name="closed_partners")
REFUSED_RELEASES = replace(schemas.LABOR_RELEASES, name="refused_labor_releases")
REFUSED_LINES = replace(
    schemas.INSECURITY_LINES.with_columns(status=STRING),
    name="refused_insecurity_lines",
)
INSECURITY_DELIVERY = Table(
    "insecurity_delivery",
    schemas.INSECURITY.with_columns(line_id=LONG).schema,
    key=("line_id",),
)


def load_insecurity_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store valid CSV lines as a typed table, quarantine rejects and return each line's status."""
    catalog = Catalog.of(spark, source)
    store = resolve_store(catalog, output_dir)
    lines = checkpoint(
        csv_lines.parse_insecurity_lines(catalog.delivered(schemas.INSECURITY_LINES))
    )
    valid_df = lines.filter(F.col("status") == csv_lines.OK)
    store.commit(
        Write(INSECURITY_DELIVERY, valid_df), _build_line_quarantine_write(store, lines)
    )
    return lines.drop("file_name", "raw_line")


def merge_insecurity_delivery(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised years from CSV and return the table with year-over-year changes."""
    catalog = Catalog.of(spark, source)
    store = store_missing_tables(catalog, output_dir, [schemas.INSECURITY]).store
    lines = csv_lines.parse_insecurity_lines(
        catalog.delivered(schemas.INSECURITY_LINES)
    )
    with cached(lines):
        valid_df = lines.filter(F.col("status") == csv_lines.OK)
        current_df, years = store.read_touched(REVISED_INSECURITY, valid_df)
        merged_df = revisions.apply_insecurity_lines(current_df, valid_df)
        store.commit(
            Write(REVISED_INSECURITY, merged_df, years),
            _build_line_quarantine_write(store, lines),
        )
    return with_yearly_change(store.read(REVISED_INSECURITY)).select(
        *schemas.INSECURITY.schema.names, "yoy_change", "line_id"
    )


def merge_labor_releases(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert monthly unemployment releases and return the stored time series."""
    catalog = Catalog.of(spark, source)
    store = store_missing_tables(catalog, output_dir, [schemas.LABOR]).store
    releases = catalog.delivered(schemas.LABOR_RELEASES)
    is_valid = revisions.is_valid_release()
    current_df, years = store.read_touched(REVISED_LABOR, releases.filter(is_valid))
    store.commit(
        Write(
            REVISED_LABOR, revisions.apply_labor_releases(current_df, releases), years
        ),
        _build_quarantine_write(store, REFUSED_RELEASES, releases.filter(~is_valid)),
    )
    return store.read(REVISED_LABOR).drop("released_at").fillna("kept", ["origin"])


def merge_partner_reports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert or close partners from their latest reports; return the rescored active partners."""
    catalog = Catalog.of(spark, source)
    store = store_missing_tables(catalog, output_dir, [schemas.PARTNERS]).store
    reports = catalog.delivered(schemas.PARTNER_REPORTS)
    active_df, buckets = store.read_touched(REVISED_PARTNERS, reports)
    closed_df, _ = store.read_touched(CLOSED_PARTNERS, reports)
    # A rebuild since the last merge may have re-added a closed partner to the active table.
    current_df = active_df.unionByName(
        closed_df.join(active_df, "partner_id", "left_anti")
    )
    with cached(revisions.apply_partner_reports(current_df, reports)) as merged_df:
        store.commit(
            Write(REVISED_PARTNERS, merged_df.filter(revisions.is_open()), buckets),
            Write(CLOSED_PARTNERS, merged_df.filter(~revisions.is_open()), buckets),
        )
    return store.read(REVISED_PARTNERS).drop(
        "year_established", "volunteers", "meals_per_dollar", "reported_at", "is_closed"
    )


def _build_quarantine_write(
    store: Store, table: Table, rejected_df: DataFrame
) -> Write:
    """Build a write that adds rejected records to the quarantine table and deduplicates it."""
    existing_df = store.read(table, missing_ok=True)
    return Write(
        table, existing_df.union(rejected_df.select(existing_df.columns)).distinct()
    )


def _build_line_quarantine_write(store: Store, lines: DataFrame) -> Write:
    rejected_df = lines.filter(
        F.col("status").isin(csv_lines.MALFORMED, csv_lines.INVALID)
    )
    return _build_quarantine_write(store, REFUSED_LINES, rejected_df)
