"""Result tables maintained by the streaming jobs.

Each micro-batch contains the *new values* of its updated keys and is committed to the store
atomically. Replaying a batch after a failure is therefore idempotent.

Rewriting a large table for every small batch would cause heavy write amplification. Changes instead
accumulate in a small overlay table that is merged on read and periodically compacted into the base.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pantrylens.operators.keyed import join_lookup
from pantrylens.operators.partners import county_leaders
from pantrylens.runtime import cached
from pantrylens.sources.schemas import DOUBLE, STRING, LONG, Table, columns
from pantrylens.sources.store import Store, Write

COUNTY_RISK_BANDS = Table(
    "county_risk_bands",
    columns(
        county=STRING,
        risk_band=STRING,
        zip_count=LONG,
        unscored_zips=LONG,
        population=LONG,
    ),
    key=("county", "risk_band"),
)
YEARLY_UNEMPLOYMENT = Table(
    "yearly_unemployment",
    columns(
        county_name=STRING,
        year=LONG,
        months=LONG,
        avg_unemployment_rate=DOUBLE,
        latest_month=LONG,
        latest_rate=DOUBLE,
    ),
    key=("county_name", "year"),
)

_STANDING_COLUMNS = {
    "partner_id": LONG,
    "partner_name": STRING,
    "report_id": LONG,
    "composite_efficiency_score": DOUBLE,
}
_LEADER_SCHEMA = columns(partner_position=LONG, **_STANDING_COLUMNS)
# Batches look up previous county by partner and partners by county, so each lookup has a table.
PARTNER_COUNTIES = Table(
    "partner_counties",
    columns(partner_id=LONG, county=STRING),
    key=("partner_id",),
    partition_by="partner_id",
    buckets=16,
)
PARTNER_STANDINGS = replace(
    PARTNER_COUNTIES,
    name="partner_standings",
    schema=columns(county=STRING, **_STANDING_COLUMNS),
    partition_by="county",
)
# One row per county, so removing a county's last partner is a regular upsert rather than a delete.
PARTNER_LEADERS = Table(
    "partner_leaders",
    columns(county=STRING, leaders=ArrayType(_LEADER_SCHEMA)),
    key=("county",),
)


def read_result(store: Store, table: Table) -> DataFrame:
    """Read a result table merged with its overlay. The result is empty before the first batch."""
    base_df, overlay_df = (
        store.read(t, missing_ok=True) for t in (table, _recent_changes_table(table))
    )
    return _upsert_rows(base_df, overlay_df, table)


def apply_totals(batch: DataFrame, store: Store, table: Table) -> None:
    """Upsert the batch into ``table``."""
    store.commit(*_build_upsert_writes(store, table, batch, batch.count()))


def apply_standings(batch: DataFrame, store: Store, leaders_table: Table) -> None:
    """Upsert partner standings and re-rank those partners' previous and current counties.

    All standings are retained, since any partner may become a leader when another moves or closes.
    Reads are pruned to the buckets of the batch's partners and their counties.
    """
    county_updates_df = batch.select(PARTNER_COUNTIES.schema.names)
    batch_size = batch.count()
    partner_counties_df = _read_matching_buckets(
        store, PARTNER_COUNTIES, county_updates_df
    )
    previous_df = partner_counties_df.join(county_updates_df, "partner_id", "left_semi")
    with cached(
        previous_df.unionByName(county_updates_df).select("county").dropna().distinct()
    ) as affected_df:
        existing_df = _read_matching_buckets(store, PARTNER_STANDINGS, affected_df)
        standings_df = _upsert_rows(existing_df, batch, PARTNER_STANDINGS)
        candidates_df = join_lookup(
            standings_df, affected_df, ["county"], spread_by="partner_id", how="inner"
        )
        sorted_leaders = F.sort_array(F.collect_list(F.struct(*_LEADER_SCHEMA.names)))
        leaders_df = (
            county_leaders(candidates_df)
            .groupBy("county")
            .agg(sorted_leaders.alias("leaders"))
        )
        store.commit(
            *_build_upsert_writes(
                store, PARTNER_COUNTIES, county_updates_df, batch_size
            ),
            *_build_upsert_writes(store, PARTNER_STANDINGS, batch, batch_size),
            *_build_upsert_writes(
                store,
                leaders_table,
                affected_df.join(leaders_df, "county", "left"),
                batch_size,
            ),
        )


def _read_matching_buckets(store: Store, table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the base table's buckets that match ``keys_df``, merged with the entire overlay."""
    base_df, _ = store.read_touched(table, keys_df)
    return _upsert_rows(
        base_df, store.read(_recent_changes_table(table), missing_ok=True), table
    )


def _build_upsert_writes(
    store: Store, table: Table, changes_df: DataFrame, batch_size: int
) -> list[Write]:
    """Build the writes that upsert ``changes_df``, compacting the overlay once it is large enough."""
    if not store.has(table):
        return [Write(table, changes_df)]
    overlay_df = store.read(_recent_changes_table(table), missing_ok=True)
    updated_overlay_df = _upsert_rows(overlay_df, changes_df, table)
    # Growing the overlay to its current size rewrites about overlay_size**2 / (2 * batch_size) rows.
    # Compaction pays off once that exceeds the one-time cost of rewriting the whole table.
    overlay_size = overlay_df.count() + batch_size
    if batch_size == 0 or overlay_size**2 < 2 * batch_size * store.row_count(table):
        return [Write(_recent_changes_table(table), updated_overlay_df)]
    compacted_df = _upsert_rows(store.read(table), updated_overlay_df, table)
    return [
        Write(table, compacted_df),
        Write(_recent_changes_table(table), overlay_df.limit(0)),
    ]


def _recent_changes_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}_recent", partition_by=None, buckets=None)


def _upsert_rows(
    existing_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    return existing_df.join(changes_df, list(table.key), "left_anti").unionByName(
        changes_df
    )
