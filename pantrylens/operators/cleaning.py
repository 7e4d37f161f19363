"""Clean a raw table so county join keys match and numeric values are within their valid ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pantrylens.functions.text import normalize_county_name
from pantrylens.operators.keyed import join_lookup
from pantrylens.operators.quality import county_column_name, is_in_range
from pantrylens.runtime import checkpoint
from pantrylens.sources.schemas import Table


class Cleaning:
    """Row-level cleaning results for one raw table, checkpointed once and shared by all outputs.

    Exact duplicates are dropped and county names are standardized to the census
    ``canonical_names``. If that causes a key conflict, the row whose name was unchanged is kept,
    falling back to the first by original name. Out-of-range numbers in non-key columns become null.
    """

    def __init__(
        self, table: Table, raw_df: DataFrame, canonical_names: DataFrame
    ) -> None:
        self._table = table
        self._county = county_column_name(raw_df)
        county = F.col(self._county)
        county_names = (
            raw_df.select(county)
            .distinct()
            .withColumn("normal", normalize_county_name(county))
        )
        joined_df = join_lookup(
            raw_df.groupBy(raw_df.columns).agg(F.count("*").alias("copies")),
            county_names.join(canonical_names, "normal").drop("normal"),
            [self._county],
            spread_by=table.key[-1],
        )
        is_retained = F.lit(True)
        if self._county in table.key:
            key_window = Window.partitionBy(
                *(self._repaired(name) for name in table.key)
            )
            is_retained = (
                F.row_number().over(
                    key_window.orderBy(self._is_changed(self._county), county)
                )
                == 1
            )
        self._rows = checkpoint(joined_df.withColumn("stays", is_retained))

    @property
    def cleaned(self) -> DataFrame:
        """The cleaned table, with the same schema as the input."""
        cleaned_columns = (
            self._repaired(name).alias(name) for name in self._table.schema.names
        )
        return self._rows.filter("stays").select(*cleaned_columns)

    @property
    def conflicts(self) -> DataFrame:
        """The rows dropped because of key conflicts, with their original values."""
        return self._rows.filter(~F.col("stays")).select(self._table.schema.names)

    @property
    def changes(self) -> DataFrame:
        """An audit log of renamed or nulled values as strings, with the cleaned row's key as JSON."""
        row_key = F.to_json(
            F.struct(*(self._repaired(name).alias(name) for name in self._table.key))
        )
        entries = [
            F.when(
                self._is_changed(name),
                F.struct(F.lit(name), F.col(name).cast("string")),
            ).cast("struct<column_name: string, old_value: string>")
            for name in self._table.schema.names
        ]
        return self._rows.filter("stays").select(
            F.lit(self._table.name).alias("table_name"),
            row_key.alias("row_key"),
            F.inline(F.array_compact(F.array(*entries))),
        )

    def account(self, written_df: DataFrame) -> dict[str, int]:
        """Return cleaning metrics that reconcile the raw input with the output in ``written_df``."""
        is_retained = F.col("stays")
        county = F.col(self._county)
        other_columns = (
            name for name in self._table.schema.names if name != self._county
        )
        metric_exprs = {
            "rows_in": F.zeroifnull(F.sum("copies")),
            "repeated_rows": F.zeroifnull(F.sum(F.col("copies") - 1)),
            "conflict_rows": F.count_if(~is_retained),
            "renamed_rows": F.count_if(is_retained & self._is_changed(self._county)),
            "unmatched_rows": F.count_if(
                is_retained & county.isNotNull() & F.isnull("suggested_name")
            ),
            "blanked_values": sum(
                F.count_if(is_retained & self._is_changed(name))
                for name in other_columns
            ),
        }
        metrics = dict(
            zip(
                metric_exprs,
                self._rows.agg(*metric_exprs.values()).first(),
                strict=True,
            )
        )
        rows_out, county_count = written_df.agg(
            F.count("*"), F.count_distinct(county)
        ).first()
        return metrics | {"rows_out": rows_out, "counties": county_count}

    def _repaired(self, name: str) -> Column:
        field = self._table.schema[name]
        if name == self._county:
            return F.coalesce("suggested_name", name)
        if isinstance(field.dataType, NumericType) and name not in self._table.key:
            return F.when(is_in_range(field), F.col(name))
        return F.col(name)

    def _is_changed(self, name: str) -> Column:
        return ~self._repaired(name).eqNullSafe(F.col(name))
