"""Structured Streaming jobs that read from the source directories.

By default, a job processes all files added since its last run with the same ``output_dir`` and
returns its result table. With a trigger ``interval`` such as "5 minutes", it keeps running
instead. ``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.model.forest import FOREST_SETTINGS, ForestSettings
from pantrylens.operators.labor import SPIKE_THRESHOLD
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.plans.model import load_or_fit_forest
from pantrylens.runtime import checkpoint, resolve_output_folder
from pantrylens.sources.schemas import LABOR_RELEASES, PARTNER_REPORTS, ZIPS
from pantrylens.streaming import results, runner, transforms


def streams_dir(output_dir: str) -> str:
    """Return the directory for streaming results and checkpoints."""
    return f"{output_dir}/streams"


def stream_county_risk_bands(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update ZIP counts and population by county and risk band as ZIP records arrive."""
    totals_df = transforms.county_risk_bands(
        Catalog.of(spark, source).stream(ZIPS, files_per_batch)
    )
    folder = streams_dir(resolve_output_folder(spark, output_dir))
    return runner.run_update_stream(
        totals_df, folder, results.COUNTY_RISK_BANDS, interval
    )


def stream_yearly_unemployment(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each county's yearly mean unemployment rate as releases and revisions arrive."""
    releases_df = Catalog.of(spark, source).stream(LABOR_RELEASES, files_per_batch)
    yearly_means_df = transforms.yearly_unemployment(releases_df)
    folder = streams_dir(resolve_output_folder(spark, output_dir))
    return runner.run_update_stream(
        yearly_means_df, folder, results.YEARLY_UNEMPLOYMENT, interval
    )


def stream_partner_leaders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each county's top three reporting partners, handling relocations and closures."""
    reports_df = Catalog.of(spark, source).stream(PARTNER_REPORTS, files_per_batch)
    rankings_df = transforms.partner_standings(reports_df)
    folder = streams_dir(resolve_output_folder(spark, output_dir))
    county_leaders_df = runner.run_update_stream(
        rankings_df, folder, results.PARTNER_LEADERS, interval, results.apply_standings
    )
    return county_leaders_df.select("county", F.inline("leaders"))


def stream_unemployment_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Alert when an incoming unemployment rate spikes above the county's prior-year baseline."""
    catalog = Catalog.of(spark, source)
    # Checkpoint the baselines to avoid re-aggregating the whole labor table in every micro-batch.
    baselines_df = checkpoint(transforms.unemployment_baselines(catalog.labor))
    releases_df = catalog.stream(LABOR_RELEASES, files_per_batch)
    alerts_df = transforms.unemployment_alerts(releases_df, baselines_df, threshold)
    folder = streams_dir(resolve_output_folder(spark, output_dir))
    return runner.run_append_stream(alerts_df, folder, "unemployment_alerts", interval)


def stream_zip_predictions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Score incoming ZIP records with the saved risk model.

    If the output directory has no model yet, one is fitted and saved before the stream starts.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    saved_model = load_or_fit_forest(spark, source, output_dir, settings)
    saved_model.check(settings)
    zips_df = Catalog.of(spark, source).stream(ZIPS, files_per_batch)
    predictions_df = transforms.zip_predictions(zips_df, saved_model.forest)
    return runner.run_append_stream(
        predictions_df, streams_dir(output_dir), "zip_predictions", interval
    )
