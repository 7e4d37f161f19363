"""Number formatting for reports and normalization of codes and names. Nulls always propagate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions.exact import FLOAT_TOLERANCE, as_column

ZIP_DIGITS = 9


@dataclass(frozen=True)
class NumberFormat:
    """Fixed-point format with an optional suffix, thousands separators and leading sign."""

    places: int = 1
    suffix: str = ""
    thousands: bool = False
    signed: bool = False

    def text(self, value: Column | str) -> Column:
        """Format ``value`` as a string, rounding ties away from zero."""
        value = as_column(value)
        number = F.abs(value) if self.signed else value
        exact = number.try_cast(f"decimal(38,{self.places})")
        formatted = (
            F.format_number(exact, self.places)
            if self.thousands
            else exact.cast("string")
        )
        pattern = f"%{',' if self.thousands else ''}.{self.places}f"
        fallback = F.when(
            number.isNotNull(), F.format_string(pattern, number.cast("double"))
        )
        sign = format_sign(value) if self.signed else F.lit("")
        return F.concat(sign, F.coalesce(formatted, fallback), F.lit(self.suffix))


ONE_DECIMAL = NumberFormat(1)
TWO_DECIMALS = NumberFormat(2)
PERCENT = NumberFormat(1, "%")
INTEGER_WITH_COMMAS = NumberFormat(0, thousands=True)
YEARLY_MEALS = NumberFormat(0, " meals/yr", thousands=True)


def format_sign(change: Column | str) -> Column:
    """Return "+" for an increase, "-" for a decrease and an empty string for no change."""
    change = as_column(change)
    return (
        F.when(change > FLOAT_TOLERANCE, "+")
        .when(change < -FLOAT_TOLERANCE, "-")
        .when(change.isNotNull(), "")
    )


def format_zip_code(zip_code: Column | str, digits: int = ZIP_DIGITS) -> Column:
    """Left-pad a numeric ZIP code with zeros. Longer values are not truncated."""
    zip_str = as_column(zip_code).cast("string")
    return F.lpad(zip_str, F.greatest(F.length(zip_str), F.lit(digits)), "0")


def normalize_county_name(name: Column | str) -> Column:
    """Trim and lowercase a county name, then strip any " county" suffix."""
    return F.regexp_replace(F.lower(F.trim(name)), r" county\z", "")
