"""Build the ZIP summary cards shown on the lookup page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pantrylens.functions.scores import RISK_WEIGHTS, risk_factors
from pantrylens.functions.text import (
    ONE_DECIMAL,
    PERCENT,
    TWO_DECIMALS,
    YEARLY_MEALS,
    NumberFormat,
)
from pantrylens.operators.measures import risk_band
from pantrylens.operators.partners import county_leaders
from pantrylens.operators.zips import zip_vs_county
from pantrylens.sources.schemas import DOUBLE, STRING, LONG, Table, columns

# Maps each text column to its source column and number format.
_TEXT_FORMATS = {
    "score_text": ("raw_risk_score", NumberFormat(1, "/100")),
    "county_avg_text": ("county_avg", ONE_DECIMAL),
    "delta_text": ("delta", NumberFormat(1, signed=True)),
    "poverty_text": ("poverty_rate", PERCENT),
    "unemployment_text": ("unemployment_rate", PERCENT),
    "desert_text": ("food_desert_score", NumberFormat(1, "/10")),
    "snap_text": ("snap_participation_rate", PERCENT),
}
_CONTRIBUTION_COLUMNS = [
    f"{name}_contribution" for name in ("poverty", "unemployment", "desert", "snap")
]
_PARTNER_SCHEMA = columns(
    partner_id=LONG,
    partner_name=STRING,
    efficiency_tier=STRING,
    meals_text=STRING,
    score_text=STRING,
)

ZIP_CARDS = Table(
    "zip_cards",
    columns(
        **dict.fromkeys(["zip_code", "county", "risk_band", *_TEXT_FORMATS], STRING),
        **dict.fromkeys(_CONTRIBUTION_COLUMNS, DOUBLE),
        partners=ArrayType(_PARTNER_SCHEMA),
    ),
    key=("zip_code",),
)


def zip_card_texts(zips: DataFrame) -> DataFrame:
    """Return the formatted text columns for each ZIP's lookup card."""
    return zip_vs_county(zips).select("zip_code", *_format_text_columns())


def zip_cards(zips: DataFrame, partners: DataFrame) -> DataFrame:
    """Build each ZIP's full card: risk band, text columns, score contributions and top partners."""
    partner_struct = F.struct(
        "partner_id",
        "partner_name",
        "efficiency_tier",
        YEARLY_MEALS.text("annual_meals_delivered").alias("meals_text"),
        TWO_DECIMALS.text("composite_efficiency_score").alias("score_text"),
    )
    sorted_partners = F.sort_array(
        F.collect_list(F.struct("partner_position", partner_struct.alias("entry")))
    )
    top_partners = (
        county_leaders(partners)
        .groupBy("county")
        .agg(sorted_partners["entry"].alias("partners"))
    )
    factors = zip(
        risk_factors(RISK_WEIGHTS).values(), _CONTRIBUTION_COLUMNS, strict=True
    )
    return risk_band(zip_vs_county(zips, county_facts=top_partners)).select(
        "zip_code",
        "county",
        "risk_band",
        *_format_text_columns(),
        *(factor.alias(name) for factor, name in factors),
        F.coalesce("partners", F.array()).alias("partners"),
    )


def _format_text_columns() -> list[Column]:
    return [
        fmt.text(source_col).alias(name)
        for name, (source_col, fmt) in _TEXT_FORMATS.items()
    ]
