"""Test helpers for inspecting DataFrames and comparing them with each other or with SQL results."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and within floating-point tolerance."""
    left, right = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _columns(left) == _columns(right)
    assert left.num_rows == right.num_rows
    for got, wanted in zip(_sorted_rows(left), _sorted_rows(right), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving the DataFrame's order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    # Ignore timestamp units, time zones and list element names, which differ between engines.
    return [
        (f.name, re.sub(r"\[.*|(?<=list<)\w+", "", str(f.type))) for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = (
        field for field in table.schema if not pa.types.is_nested(field.type)
    )
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted
