"""Source data builders for tests. All names, values and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pantrylens.sources import schemas
from pantrylens.sources.schemas import DOUBLE, LONG, Table

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "grace", please',
    '"',
    '""',
    "two\nlines",
    "dos\r\nline",
    "old\rmac",
    "back\\slash\\",
    '\\"',
    "#hash",
    "null",
    "tab\there",
    "食堂",
    "～ wave",
    "\U0001f35e loaf",
]
COUNTIES = [
    "Quillmarsh",
    "QUILLMARSH",
    "Quillmarsh County",
    "Île Verte",
    "île verte ",
    "St. Anne, Borough of",
    "O'Dell-Ouse",
    *EDGE_CASE_STRINGS,
    *(f"Shire {number}" for number in range(14)),
]
UNLISTED_COUNTIES = [" ÎLE VERTE County ", "quillmarsh county county", "Elsewhere"]
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "county_name,year,population",
    '"county_name",2023,1,1,1,1,1',
    ",,,,,,",
    '"",2023,1,1,1,1,1',
    "NaN,2023,NaN,NaN,NaN,NaN,NaN",
    "Shire 1,NaN,1,1,1,1,1",
    '"Shire 2","2024","7","0","","NaN","-1.5"',
    '"a ""b"", c",2024,-5,100,-0.0,007.50,3',
    '"""",2024,1,1,1,1,1',
    '"two\nlines",2024,1,1,1,1,1',
    'Shire "3",2024,1,1,1,1,1',
    '"Shire 3"x,2024,1,1,1,1,1',
    '"Shire 3,2024,1,1,1,1,1',
    "Shire 3,2024,1,100.01,1,1,1",
    "Shire 3,2024,1,-0.01,1,1,1",
    "Shire 3,2024.0,1,1,1,1,1",
    "Shire 3,2024,1,1.,1,1,1",
    "Shire 3,2024,1,.5,1,1,1",
    "Shire 3,2024,+1,1,1,1,1",
    "Shire 3,2024,1,1e1,1,1,1",
    "Shire 3,2024,1,nan,1,1,1",
    "Shire 3,2024, 1,1,1,1,1",
    "Shire 3,2024,١٢,1,1,1,1",
    'Shire 3,2024,"1,000",1,1,1,1',
    "Shire 3,2024,1,1,1,1,1\n",
    "Shire 3,2024,1,1,1,1,1,",
    "Shire 3,2024,1,1,1,1",
    f"Shire 4,2024,{'9' * 18},100,1,1,1",
    f"Shire 4,2024,{'9' * 19},1,1,1,1",
    '"' + 'long ""note"" ' * 5_000 + '",2024,1,1,1,1,1',
    '"' + "unclosed, " * 5_000,
]
# Coordinates near the antimeridian, near a pole, at (0, 0) and at a typical location.
TOWN_COORDINATES = [
    (-16.5, 179.98),
    (-16.5, -179.98),
    (89.95, 10.0),
    (0.0, 0.0),
    (28.6, -51.3),
]


def timestamp_at(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` hours after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def write_source_file(source_dir: Path | str, table: Table, rows: list[dict]) -> None:
    """Write rows to a new Parquet file in the table's directory. Omitted columns are null."""
    table_dir = Path(source_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), file_path)


def make_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    """Generate edge-case rows for all twelve tables, enforcing only their key constraints."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_number(data_type):
        if data_type == DOUBLE:
            edge_cases = [
                0.0,
                1.5,
                2.5,
                10.0,
                12.0,
                14.01,
                16.01,
                20.0,
                1.005,
                100.0,
                100.5,
                -1.0,
            ]
            return rng.choice(
                [rng.choice(edge_cases), round(rng.uniform(0, 90), 2), 12.345]
            )
        edge_cases = [
            0,
            0,
            -1,
            1,
            2,
            8,
            40,
            15_000,
            40_000,
            55_000,
            70_000,
            5_000_000_000,
        ]
        return rng.choice([rng.choice(edge_cases), rng.randrange(20_000)])

    def make_row(table, **overrides):
        numeric_fields = (
            field for field in table.schema if field.dataType in (DOUBLE, LONG)
        )
        return {
            field.name: maybe_null(random_number(field.dataType))
            for field in numeric_fields
        } | overrides

    def random_county(choices=COUNTIES):
        return maybe_null(COUNTIES[0] if rng.random() < 1 / 3 else rng.choice(choices))

    def make_partner_fields():
        org_types = ["shelter", "Shelter ", "food_bank", ""]
        return {
            "partner_name": maybe_null(rng.choice(EDGE_CASE_STRINGS)),
            "county": random_county(COUNTIES[::3] + UNLISTED_COUNTIES),
            "org_type": maybe_null(rng.choice(org_types)),
            "geographic_reach_score": maybe_null(
                rng.choice([0.0, 0.125, 0.5, 0.83, 1.0, 55.0])
            ),
        }

    def make_county_year_rows(table, years, counties=COUNTIES):
        keys = product(counties, years)
        return [
            make_row(table, county_name=n, year=y)
            for n, y in keys
            if rng.random() < 0.88
        ]

    def make_zip_row(zip_code):
        latitude, longitude = rng.choice(TOWN_COORDINATES)
        offsets = [
            round(rng.uniform(-0.2, 0.2), rng.choice([0, 1, 3])) for _ in range(2)
        ]
        coordinates = {
            "latitude": maybe_null(latitude + offsets[0]),
            "longitude": maybe_null(longitude + offsets[1]),
        }
        return make_row(
            schemas.ZIPS, zip_code=zip_code, county=random_county(), **coordinates
        )

    def make_zip_entry():
        zip_code = rng.choice(
            [rng.randrange(700), rng.randrange(700), -4, 12_345_678_901]
        )
        return maybe_null(
            {
                "zip": maybe_null(zip_code),
                "latitude": maybe_null(28.5),
                "longitude": maybe_null(-51.0),
            }
        )

    band_boundary_rows = [
        make_zip_row(f"90000000{i}")
        | {
            "poverty_rate": 0.0,
            "food_desert_score": 0.0,
            "snap_participation_rate": 100.0,
        }
        | {"unemployment_rate": 4.0 * score}
        for i, score in enumerate([-1, 0, 30, 50, 70, 85, 100, 101])
    ]
    zip_codes = [f"{i:09d}" for i in range(600)] + [
        "",
        "501",
        "00000050x",
        "123456789\n",
    ]
    county_months = product(
        COUNTIES[:14] + UNLISTED_COUNTIES, range(2018, 2024), range(14)
    )
    tables = {
        schemas.CENSUS: make_county_year_rows(schemas.CENSUS, range(2021, 2025)),
        schemas.FOOD_ACCESS: make_county_year_rows(
            schemas.FOOD_ACCESS, range(2021, 2025)
        ),
        schemas.INSECURITY: make_county_year_rows(
            schemas.INSECURITY, range(2015, 2025), COUNTIES + UNLISTED_COUNTIES
        ),
        schemas.LABOR: [
            make_row(schemas.LABOR, county_name=name, year=year, month=month)
            for name, year, month in county_months
            if rng.random() < (0.85 if 1 <= month <= 12 else 0.1)
        ],
        schemas.ZIPS: [make_zip_row(zip_code) for zip_code in zip_codes]
        + band_boundary_rows,
        schemas.PARTNERS: [
            make_row(schemas.PARTNERS, partner_id=3 * i - 20, **make_partner_fields())
            for i in range(300)
        ],
        schemas.ZIP_DIRECTORY: [
            {
                "county": random_county(),
                "zips": maybe_null(
                    [make_zip_entry() for _ in range(rng.randrange(40))]
                ),
            }
            for _ in range(60)
        ],
        schemas.PARTNER_ROSTER: [
            make_partner_fields()
            | {
                "listed_at": timestamp_at(rng.randrange(3))
                + timedelta(microseconds=n % 2)
            }
            for n in range(200)
        ],
        schemas.FOCUS_COUNTIES: [
            {
                "county_name": name,
                "region_name": maybe_null(rng.choice(["North", "north", "South"])),
            }
            for name in rng.choices(COUNTIES, k=40)
        ]
        + [{"county_name": "Unheard of", "region_name": "Empty"}],
        schemas.LABOR_RELEASES: [
            make_row(
                schemas.LABOR_RELEASES,
                release_id=release_id,
                county_name=random_county(COUNTIES[:16]),
                year=maybe_null(rng.choice([2023, 2024])),
                month=maybe_null(rng.randrange(14)),
                released_at=timestamp_at(rng.randrange(4)),
                received_at=timestamp_at(rng.randrange(900)),
            )
            for release_id in range(-5, 600)
        ],
        schemas.PARTNER_REPORTS: [
            make_row(
                schemas.PARTNER_REPORTS,
                report_id=report_id,
                partner_id=1 if rng.random() < 1 / 3 else rng.randrange(-20, 100),
                reported_at=timestamp_at(rng.choice([0, rng.randrange(500)])),
                is_closed=maybe_null(rng.random() < 0.2),
                **make_partner_fields(),
            )
            for report_id in range(600)
        ],
        schemas.INSECURITY_LINES: [
            {"line_id": line_id, "file_name": "made-up.csv", "raw_line": line}
            for line_id, line in enumerate(
                EDGE_CASE_LINES * 2
                + [
                    f"Shire {n % 5},{2022 + n % 4},{n},{n % 9}.255,,3.5,20"
                    for n in range(60)
                ]
            )
        ],
    }
    for table, rows in tables.items():
        if not table.unique:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    return tables
