"""Catalog that resolves a query's input tables from source files or a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from pantrylens.operators import measures
from pantrylens.operators.keyed import drop_exact_duplicates
from pantrylens.operators.selection import Counties
from pantrylens.sources import readers, schemas
from pantrylens.sources.files import Folder
from pantrylens.sources.schemas import STORED_TABLES, Table
from pantrylens.sources.store import Store

_MEASURES: dict[Table, Callable[[DataFrame], DataFrame]] = {
    schemas.INSECURITY: measures.with_insecurity_measures,
    schemas.ZIPS: measures.risk_score,
    schemas.PARTNERS: measures.with_partner_measures,
}


class Catalog:
    """Provides the raw source tables in ``source_dir`` and the six prepared core tables.

    If ``store`` is set, core tables are read from a single snapshot of it, and ``missing_ok``
    treats missing tables as empty. Otherwise they are prepared from the source data on the fly.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        store: Store | None = None,
        fmt: str = "parquet",
        missing_ok: bool = False,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.store = store
        self.fmt = fmt
        self._missing_ok = missing_ok

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Catalog:
        """Return ``source`` if it is a catalog, or create one from a store or Parquet directory."""
        if isinstance(source, Catalog):
            return source
        store = Store(spark, source)
        return cls(spark, store=store) if store.version else cls(spark, str(source))

    @classmethod
    def or_empty(cls, spark: SparkSession, source: Source) -> Catalog:
        """Like ``of``, but treat a directory without source tables as a store.

        Missing tables then read as empty, since a dashboard may start before the first build.
        """
        catalog = cls.of(spark, source)
        if catalog is source or any(map(catalog.is_delivered, schemas.CORE_TABLES)):
            return catalog
        return cls(spark, store=Store(spark, source), missing_ok=True)

    def with_store(self, store: Store | None) -> Catalog:
        """Return a catalog with the same source directory and the given store, if any."""
        return Catalog(self.spark, self.source_dir, store, self.fmt)

    def is_delivered(self, table: Table) -> bool:
        """Return whether the table exists in the source directory."""
        if self.source_dir is None:
            return False
        return Folder(
            self.spark, readers.table_path(self.source_dir, table, self.fmt)
        ).exists()

    def delivered(self, table: Table) -> DataFrame:
        """Read a raw source table, including duplicates."""
        return readers.load_table(self.spark, self._folder_for(table), table, self.fmt)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's source files as a streaming DataFrame."""
        source_dir = self._folder_for(table)
        return readers.stream_table(
            self.spark, source_dir, table, self.fmt, files_per_batch
        )

    def stamp(self, *tables: Table) -> str:
        """Return a fingerprint that changes whenever these tables' source files change."""
        return readers.source_fingerprint(
            self.spark, self._folder_for(tables[0]), tables, self.fmt
        )

    def prepared(
        self, table: Table, *columns: str, where: Column | None = None
    ) -> DataFrame:
        """Return a core table with one row per key and its derived measures.

        Spark cannot push filters on measures or pruning of string columns below the deduplication
        shuffle, so ``where`` and ``columns`` are applied first. Key columns are always included.
        """
        if self.store is None:
            df = self.delivered(table)
            df = _MEASURES[table](df) if table in _MEASURES else df
        else:
            df = self.store.read(STORED_TABLES[table], self._missing_ok)
        if where is not None:
            df = df.filter(where)
        if columns:
            df = df.select(*table.key, *columns)
        return (
            df if self.store or table.unique else drop_exact_duplicates(df, table.key)
        )

    @property
    def census(self) -> DataFrame:
        """Demographics per county and year."""
        return self.prepared(schemas.CENSUS)

    @property
    def food_access(self) -> DataFrame:
        """Food access per county and year."""
        return self.prepared(schemas.FOOD_ACCESS)

    @property
    def labor(self) -> DataFrame:
        """Unemployment per county and month."""
        return self.prepared(schemas.LABOR)

    @property
    def insecurity(self) -> DataFrame:
        """Food insecurity per county and year, with people affected and meal gap."""
        return self.prepared(schemas.INSECURITY)

    @property
    def zips(self) -> DataFrame:
        """Indicators per ZIP, with the risk score."""
        return self.prepared(schemas.ZIPS)

    @property
    def partners(self) -> DataFrame:
        """Partner organisations, with their efficiency measures."""
        return self.prepared(schemas.PARTNERS)

    @property
    def focus(self) -> DataFrame:
        """Raw source table of the counties covered by regional reports."""
        return self.delivered(schemas.FOCUS_COUNTIES)

    def chosen_counties(self, names: Sequence[str] | None) -> Counties:
        """Return the given county names, defaulting to the focus counties."""
        if names is not None:
            return names
        is_build_pending = self._missing_ok and self.store and not self.store.version
        return [] if is_build_pending else self.focus

    def _folder_for(self, table: Table) -> str:
        if self.source_dir is None:
            raise readers.MissingTableError(
                f"Reading {table.name} takes a folder of deliveries."
            )
        return self.source_dir


Source = str | Catalog
