"""Table definitions with explicit schemas. Schemas are never inferred from the data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, key and partitioning.

    Rows with the same ``key`` are duplicates; ``unique`` tables have no duplicates in the source.
    ``partition_by`` is the partition column of the stored table. It must be a year unless
    ``buckets`` is set, in which case any column can be hashed into that many buckets.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    unique: bool = False
    partition_by: str | None = None
    buckets: int | None = None

    def with_columns(self, **types: DataType) -> Table:
        """Return a copy of this table definition with the given columns appended."""
        return replace(
            self, schema=StructType(self.schema.fields + columns(**types).fields)
        )


CENSUS = Table(
    "county_census",
    columns(
        county_name=STRING,
        total_pop=LONG,
        poverty_rate=DOUBLE,
        child_poverty_rate=DOUBLE,
        median_income=LONG,
        snap_participation_rate=DOUBLE,
        households_with_children=LONG,
        single_parent_households_pct=DOUBLE,
        unemployment_rate_annual=DOUBLE,
        year=LONG,
    ),
    key=("county_name", "year"),
    partition_by="year",
)

FOOD_ACCESS = Table(
    "county_food_access",
    columns(
        county_name=STRING,
        food_desert_score=DOUBLE,
        grocery_stores_per_10k=DOUBLE,
        fast_food_ratio=DOUBLE,
        vehicle_access_pct=DOUBLE,
        low_income_low_access_pct=DOUBLE,
        snap_authorized_stores_per_10k=DOUBLE,
        year=LONG,
    ),
    key=("county_name", "year"),
    partition_by="year",
)

_LABOR_COLUMNS = {
    "county_name": STRING,
    "year": LONG,
    "month": LONG,
    "unemployment_rate": DOUBLE,
    "labor_force": LONG,
    "employed": LONG,
    "unemployed": LONG,
}

LABOR = Table(
    "county_labor",
    columns(**_LABOR_COLUMNS),
    key=("county_name", "year", "month"),
    partition_by="year",
)

INSECURITY = Table(
    "county_insecurity",
    columns(
        county_name=STRING,
        year=LONG,
        population=LONG,
        insecurity_rate=DOUBLE,
        child_insecurity_rate=DOUBLE,
        cost_per_meal=DOUBLE,
        snap_coverage_gap_pct=DOUBLE,
    ),
    key=("county_name", "year"),
    partition_by="year",
)

ZIPS = Table(
    "zip_areas",
    columns(
        zip_code=STRING,
        county=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        poverty_rate=DOUBLE,
        unemployment_rate=DOUBLE,
        food_desert_score=DOUBLE,
        snap_participation_rate=DOUBLE,
        median_income=LONG,
        total_pop=LONG,
    ),
    key=("zip_code",),
)

PARTNERS = Table(
    "partners",
    columns(
        partner_id=LONG,
        partner_name=STRING,
        county=STRING,
        org_type=STRING,
        annual_budget_usd=LONG,
        annual_meals_delivered=LONG,
        population_served=LONG,
        geographic_reach_score=DOUBLE,
        year_established=LONG,
        volunteers=LONG,
    ),
    key=("partner_id",),
    unique=True,
    partition_by="partner_id",
    buckets=16,
)

ZIP_DIRECTORY = Table(
    "zip_directory",
    columns(
        county=STRING,
        zips=ArrayType(columns(zip=LONG, latitude=DOUBLE, longitude=DOUBLE)),
    ),
)

PARTNER_ROSTER = Table(
    "partner_roster",
    columns(partner_name=STRING, county=STRING, org_type=STRING, listed_at=TIMESTAMP),
)

FOCUS_COUNTIES = Table(
    "focus_counties", columns(county_name=STRING, region_name=STRING)
)

LABOR_RELEASES = Table(
    "labor_releases",
    columns(
        release_id=LONG, **_LABOR_COLUMNS, released_at=TIMESTAMP, received_at=TIMESTAMP
    ),
    key=("release_id",),
)

PARTNER_REPORTS = Table(
    "partner_reports",
    columns(
        report_id=LONG,
        partner_id=LONG,
        reported_at=TIMESTAMP,
        is_closed=BOOLEAN,
        partner_name=STRING,
        county=STRING,
        annual_budget_usd=LONG,
        annual_meals_delivered=LONG,
        population_served=LONG,
        geographic_reach_score=DOUBLE,
    ),
    key=("report_id",),
)

INSECURITY_LINES = Table(
    "insecurity_lines",
    columns(line_id=LONG, file_name=STRING, raw_line=STRING),
    key=("line_id",),
    unique=True,
)

# Maps each of the six core tables to its stored definition, with any derived measures appended.
STORED_TABLES = {
    CENSUS: CENSUS,
    FOOD_ACCESS: FOOD_ACCESS,
    LABOR: LABOR,
    INSECURITY: INSECURITY.with_columns(
        insecurity_count=LONG, meal_gap_millions=DOUBLE
    ),
    ZIPS: ZIPS.with_columns(raw_risk_score=DOUBLE),
    PARTNERS: PARTNERS.with_columns(
        meals_per_dollar=DOUBLE,
        composite_efficiency_score=DOUBLE,
        efficiency_tier=STRING,
    ),
}
CORE_TABLES = tuple(STORED_TABLES)
SOURCE_TABLES = (
    *CORE_TABLES,
    ZIP_DIRECTORY,
    PARTNER_ROSTER,
    FOCUS_COUNTIES,
    LABOR_RELEASES,
    PARTNER_REPORTS,
    INSECURITY_LINES,
)
