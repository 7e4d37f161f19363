"""Streaming transformations. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.exact import FLOATING, Arithmetic, decimal_sum, round_exact
from pantrylens.model.dataset import FEATURES
from pantrylens.model.forest import Forest, score_zips
from pantrylens.operators.keyed import join_lookup
from pantrylens.operators.labor import SPIKE_THRESHOLD
from pantrylens.operators.measures import efficiency_score, risk_band, risk_score
from pantrylens.operators.revisions import (
    RELEASE_VERSION,
    REPORT_VERSION,
    is_open,
    is_valid_release,
)


def deduplicate_within_batches(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without state or a shuffle.

    Streaming joins and deduplication have no map-side combine, so a heavily duplicated record
    would otherwise cause skew in a single task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(keep_first_per_key, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive."""
    return deduplicate_within_batches(stream_df, key).dropDuplicates([key])


def county_risk_bands(zips_df: DataFrame) -> DataFrame:
    """Compute running ZIP counts and population totals per county and risk band."""
    scored_df = risk_score(zips_df.filter(F.col("county").isNotNull()))
    deduplicated_df = deduplicate_stream(
        scored_df.select("zip_code", "county", "raw_risk_score", "total_pop"),
        "zip_code",
    )
    return (
        risk_band(deduplicated_df)
        .groupBy("county", "risk_band")
        .agg(
            F.count("*").alias("zip_count"),
            F.count_if(F.col("raw_risk_score").isNull()).alias("unscored_zips"),
            F.zeroifnull(F.sum("total_pop")).alias("population"),
        )
    )


def zip_predictions(zips_df: DataFrame, forest: Forest) -> DataFrame:
    """Compute the formula score, predicted score and label for each distinct ZIP."""
    deduplicated_df = deduplicate_stream(
        zips_df.select("zip_code", "county", *FEATURES), "zip_code"
    )
    return score_zips(forest, risk_score(deduplicated_df)).drop(*FEATURES)


def yearly_unemployment(releases_df: DataFrame) -> DataFrame:
    """Compute each county's yearly mean unemployment rate from the latest valid monthly releases.

    The state for each county and year has twelve fields, each holding one month's latest release.
    """
    release = F.struct(*RELEASE_VERSION, "month", "unemployment_rate")
    latest_by_month = [
        F.max(F.when(F.col("month") == month, release)) for month in range(1, 13)
    ]
    month_count = F.size("standing")
    latest = F.element_at("standing", -1)
    rate_sum = F.aggregate(
        "standing", F.lit(0.0), lambda acc, x: acc + x.unemployment_rate
    )
    return (
        releases_df.filter(is_valid_release())
        .groupBy("county_name", "year")
        .agg(F.array_compact(F.array(*latest_by_month)).alias("standing"))
        .select(
            "county_name",
            "year",
            month_count.cast("long").alias("months"),
            (rate_sum / month_count).alias("avg_unemployment_rate"),
            latest.month.alias("latest_month"),
            latest.unemployment_rate.alias("latest_rate"),
        )
    )


def unemployment_baselines(labor_df: DataFrame) -> DataFrame:
    """Compute the sum and count of prior-year unemployment rates for each county and ``year``."""
    rate = F.col("unemployment_rate")
    return (
        labor_df.filter(rate.isNotNull())
        .groupBy("county_name", (F.col("year") + 1).alias("year"))
        .agg(
            decimal_sum(rate).alias("baseline_total"),
            F.count("*").alias("baseline_months"),
        )
    )


def with_baselines(
    releases_df: DataFrame, baselines_df: DataFrame, num_salts: int = 32
) -> DataFrame:
    """Join releases to baselines, salting every key because any county may become a hot key."""
    return join_lookup(
        releases_df,
        baselines_df,
        ["county_name", "year"],
        "release_id",
        "inner",
        num_salts,
    )


def unemployment_alerts(
    releases_df: DataFrame, baselines_df: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Return distinct valid releases whose rate exceeds the baseline by more than ``threshold``.

    Stateful deduplication runs after the filter so that only alerts are kept in state.
    """

    def baseline_rate(ops: Arithmetic) -> Column:
        return F.try_divide(ops.real("baseline_total"), ops.whole("baseline_months"))

    release_cols = [
        "release_id",
        "county_name",
        "year",
        "month",
        "released_at",
        "unemployment_rate",
    ]
    valid_df = deduplicate_within_batches(
        releases_df.filter(is_valid_release()).select(release_cols), "release_id"
    )
    excess = round_exact(
        lambda ops: ops.real("unemployment_rate") - baseline_rate(ops), 6
    )
    return (
        with_baselines(valid_df, baselines_df)
        .select(
            *release_cols,
            baseline_rate(FLOATING).alias("baseline_rate"),
            excess.alias("excess"),
        )
        .filter(F.col("excess") > threshold)
        .dropDuplicates(["release_id"])
    )


def partner_standings(reports_df: DataFrame) -> DataFrame:
    """Return each partner's latest report and score. Closed partners get a null county (unranked)."""
    report = F.struct(
        *REPORT_VERSION,
        "partner_name",
        F.when(is_open(), F.col("county")).alias("county"),
        "composite_efficiency_score",
    )
    return (
        efficiency_score(reports_df)
        .groupBy("partner_id")
        .agg(F.max(report).alias("standing"))
        .select("partner_id", "standing.*")
        .drop("reported_at")
    )
