"""Batch and streaming readers that load source tables with their declared schemas.

Each table is located at ``<folder>/<name>.<format>``, either a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.sources.exports import CSV_READ_OPTIONS
from pantrylens.sources.files import Folder
from pantrylens.sources.schemas import DOUBLE, Table

_READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS}
FORMATS = tuple(_READ_OPTIONS)

# Parquet types that can be read losslessly as each declared type.
_READABLE_AS = {
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp": {"timestamp_ntz"},
}


class MissingTableError(FileNotFoundError):
    """A required table is missing from the source directory or the store."""


class SchemaError(ValueError):
    """A declared column is missing from a source table or has an incompatible type."""


def table_path(folder: str, table: Table, fmt: str = "parquet") -> str:
    """Return the source path of ``table``."""
    return f"{folder}/{table.name}.{fmt}"


def check_schema(table: Table, actual_schema: StructType) -> None:
    """Validate the declared columns, raising a ``SchemaError`` that lists every mismatch."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in table.schema:
        declared = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != declared and actual not in _READABLE_AS.get(declared, ()):
            errors.append(f"column {field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaError(f"{table.name} does not fit its schema: {'; '.join(errors)}.")


def load_table(
    spark: SparkSession, folder: str, table: Table, fmt: str = "parquet"
) -> DataFrame:
    """Load all source rows of ``table``, including duplicates, and replace NaN with null.

    Parquet schemas are validated eagerly, and undeclared columns are ignored. CSV headers and values
    are validated as they are read. A directory with no data files yields an empty DataFrame.
    """
    path = table_path(folder, table, fmt)
    source = Folder(spark, path)
    if not source.exists():
        raise MissingTableError(f"Source table {table.name} was not found at {path}.")
    if fmt == "parquet" and any(name[0] not in "._" for name in source.names()):
        source_df = spark.read.parquet(path)
        check_schema(table, source_df.schema)
        # Rereading with the declared schema repeats the file listing, so only do it to widen types.
        if all(
            source_df.schema[field.name].dataType == field.dataType
            for field in table.schema
        ):
            return _nan_to_null(source_df, table)
    return _nan_to_null(
        spark.read.load(path, fmt, table.schema, **_READ_OPTIONS[fmt]), table
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``table`` as a stream that processes each source file once."""
    load_table(spark, folder, table, fmt)
    reader = spark.readStream.options(**_READ_OPTIONS[fmt])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob also matches a single file.
    path_glob = f"{folder}/{{{table.name}.{fmt}}}"
    return _nan_to_null(reader.load(path_glob, fmt, table.schema), table)


def source_fingerprint(
    spark: SparkSession, folder: str, tables: Iterable[Table], fmt: str = "parquet"
) -> str:
    """Fingerprint the tables' file metadata to detect changes without reading file contents."""
    files_df = spark.read.load(
        [table_path(folder, table, fmt) for table in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def _nan_to_null(rows: DataFrame, table: Table) -> DataFrame:
    return rows.selectExpr(
        *(
            (
                f"nanvl({field.name}, NULL) AS {field.name}"
                if field.dataType == DOUBLE
                else field.name
            )
            for field in table.schema
        )
    )
