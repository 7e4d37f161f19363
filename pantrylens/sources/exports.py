"""Export results as CSV, JSON or Parquet files for downstream tools.

Each export is written to its own subdirectory of the output directory. Rerunning an export
overwrites only that subdirectory. Every writer returns a DataFrame that reads back the exported
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Use RFC 4180 quoting without trimming so that strings round-trip unchanged. Nulls and empty
# strings are both written as an empty field, which reads back as null.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "emptyValue": "", "lineSep": "\n"}
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Multiline CSV files are not splittable, so keep them small to allow parallel reads.
_ROWS_PER_CSV_FILE = 1_000_000


def export_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV files, each with a header row."""
    path = f"{folder}/{name}"
    rows.write.options(maxRecordsPerFile=_ROWS_PER_CSV_FILE, **_CSV_WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )
    return rows.sparkSession.read.options(lineSep="\n", **CSV_READ_OPTIONS).csv(
        path, rows.schema
    )


def export_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write newline-delimited JSON, including null fields."""
    path = f"{folder}/{name}"
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.json(path, rows.schema, mode="FAILFAST")


def export_parquet(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write Parquet files. Sort order is preserved when the files are read in filename order."""
    path = f"{folder}/{name}"
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
