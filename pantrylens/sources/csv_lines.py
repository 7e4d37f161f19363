"""Strict parsing of raw CSV lines stored in a string column.

Spark's CSV reader tolerates stray quotes and accepts numbers such as ``1e3`` or ``+5``. Input that
revises published figures needs bad lines rejected individually, so each line is validated against
a regex built from the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pantrylens.sources.schemas import INSECURITY, DOUBLE, STRING, LONG

OK = "ok"
SKIPPED = "skipped"
MALFORMED = "malformed"
INVALID = "invalid"

# Possessive quantifiers never backtrack, so very long lines match in linear time and constant stack.
_TEXT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"(?:-?[0-9]{1,18}+|NaN)?"
_DECIMAL_PATTERN = r"(?:-?[0-9]{1,18}+(?:\.[0-9]++)?|NaN)?"
_FIELD_PATTERNS = {
    STRING: _TEXT_FIELD_PATTERN,
    LONG: f'(?:"{_INTEGER_PATTERN}"|{_INTEGER_PATTERN})',
    DOUBLE: f'(?:"{_DECIMAL_PATTERN}"|{_DECIMAL_PATTERN})',
}


def parse_lines(lines_df: DataFrame, schema: StructType, is_valid: Column) -> DataFrame:
    """Parse ``raw_line``, adding a ``status`` column and the typed columns of ``schema``.

    Blank lines and headers are ``skipped``. A line is ``malformed`` if it does not contain exactly
    the declared fields, and ``invalid`` if its values fail ``is_valid``. Parsed columns are null
    unless the line is ``ok``. Whitespace is preserved; empty fields and numeric ``NaN`` become null.
    """
    line = F.col("raw_line")
    pattern = ",".join(_FIELD_PATTERNS[field.dataType] for field in schema)
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_TEXT_FIELD_PATTERN}),"), 1
    )
    fields = F.col("_fields")
    status = (
        F.when(
            line.isNull() | (line == "") | line.startswith(f"{schema.names[0]},"),
            SKIPPED,
        )
        .when(fields.isNull(), MALFORMED)
        .when(is_valid, OK)
        .otherwise(INVALID)
    )
    return (
        lines_df.withColumn("_fields", F.when(line.rlike(rf"\A{pattern}\z"), tokens))
        .withColumns(
            {f.name: _cast_field(fields[i], f.dataType) for i, f in enumerate(schema)}
        )
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *(
                F.when(F.col("status") == OK, F.col(name)).alias(name)
                for name in schema.names
            ),
        )
    )


def parse_insecurity_lines(lines_df: DataFrame) -> DataFrame:
    """Parse county insecurity lines. County and year are required; the rate must be null or 0-100."""
    rate = F.col("insecurity_rate")
    has_key = F.col("county_name").isNotNull() & F.col("year").isNotNull()
    return parse_lines(
        lines_df, INSECURITY.schema, has_key & (rate.isNull() | rate.between(0, 100))
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.nullif(
            F.when(field.startswith('"'), unquoted).otherwise(field), F.lit("")
        )
    numeric_text = F.btrim(field, F.lit('"'))
    return F.when(~numeric_text.isin("", "NaN"), numeric_text.try_cast(data_type))
