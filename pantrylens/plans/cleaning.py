"""Job that cleans raw source data before the build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators.cleaning import Cleaning
from pantrylens.operators.quality import census_name_lookup
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.runtime import (
    checkpoint,
    map_concurrently,
    resolve_output_folder,
    summary_frame,
)
from pantrylens.sources.exports import export_parquet
from pantrylens.sources.files import Folder
from pantrylens.sources.schemas import CENSUS, CORE_TABLES, STRING, LONG, Table, columns

_FIGURES = (
    "rows_in",
    "repeated_rows",
    "conflict_rows",
    "rows_out",
    "renamed_rows",
    "unmatched_rows",
    "counties",
    "blanked_values",
)


def cleaned_dir(output_dir: str) -> str:
    """Return the cleaned tables directory under ``output_dir``, which is itself a valid source."""
    return f"{output_dir}/cleaned"


def clean_sources(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, standardise county names and null out invalid values; return audit counts.

    Writes the six cleaned tables to ``cleaned``, quarantined rows to ``cleaned/conflicts`` and
    every modified value to ``cleaned/changes``. The source files are left unchanged.
    """
    catalog = Catalog.of(spark, source).with_store(None)
    target_dir = cleaned_dir(resolve_output_folder(spark, output_dir))
    name_lookup = checkpoint(census_name_lookup(catalog.prepared(CENSUS)))
    if Folder(spark, target_dir).uri == Folder(spark, catalog.source_dir).uri:
        raise ValueError(f"Cleaning into {target_dir} would overwrite its own sources.")

    def clean_table(table: Table) -> tuple:
        cleaning = Cleaning(table, catalog.delivered(table), name_lookup)
        export_parquet(cleaning.conflicts, f"{target_dir}/conflicts", table.name)
        export_parquet(cleaning.changes, f"{target_dir}/changes", table.name)
        cleaned_df = export_parquet(
            cleaning.cleaned, target_dir, f"{table.name}.parquet"
        )
        metrics = cleaning.account(cleaned_df)
        return table.name, *(metrics[name] for name in _FIGURES)

    schema = columns(table_name=STRING, **dict.fromkeys(_FIGURES, LONG))
    return summary_frame(
        spark, map_concurrently(spark, clean_table, CORE_TABLES), schema
    )
