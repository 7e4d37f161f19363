"""History of partner efficiency tiers as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.operators.keyed import latest_per_key
from pantrylens.operators.measures import efficiency_score, efficiency_tier
from pantrylens.operators.ranking import with_range_id
from pantrylens.operators.revisions import is_open


def partner_tier_history(reports: DataFrame) -> DataFrame:
    """Return one row per run of a partner's consecutive reports with the same tier, or Closed.

    A period is valid from its first report to the first report of the next period; the last one is
    open-ended. Reports are deduplicated by partner and timestamp, keeping the highest
    ``report_id``, so ``reports`` may contain duplicates.

    To avoid sending all of a partner's reports to one task, reports are range-partitioned by
    partner and time, and runs are detected within each range. Only a partner's first and last run
    in a range can cross a range boundary, so only those are shuffled together for merging.
    """
    status = F.when(is_open(), F.col("efficiency_tier")).otherwise("Closed")
    scored = efficiency_tier(efficiency_score(reports)).withColumn("standing", status)
    deduped = latest_per_key(scored, ["partner_id", "reported_at"], ["report_id"])
    bucketed = with_range_id(
        deduped, "range", ["partner_id", "reported_at"], keys_from=reports
    )
    return _merge_runs_across_ranges(_runs_within_ranges(bucketed))


def _runs_within_ranges(reports: DataFrame) -> DataFrame:
    """Return runs numbered from 1 per partner and range. The last has a null ``valid_to``."""
    window = Window.partitionBy("partner_id", "range").orderBy("reported_at")
    changed = ~F.col("standing").eqNullSafe(F.lag("standing").over(window))
    return (
        reports.withColumns(
            {"changed": changed, "next_at": F.lead("reported_at").over(window)}
        )
        .withColumn("run", F.count_if("changed").over(window))
        .groupBy("partner_id", "range", "run", "standing")
        .agg(
            F.min("reported_at").alias("valid_from"),
            F.max_by("next_at", "reported_at").alias("valid_to"),
            F.count("*").alias("reports"),
        )
    )


def _merge_runs_across_ranges(runs: DataFrame) -> DataFrame:
    """Merge each range's first run into the previous run if both have the same ``standing``."""
    is_interior = (F.col("run") > 1) & F.col("valid_to").isNotNull()
    window = Window.partitionBy("partner_id", "inner_of").orderBy("valid_from")
    is_same_run = (F.col("run") == 1) & F.col("standing").eqNullSafe(
        F.lag("standing").over(window)
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        runs.withColumn("inner_of", F.when(is_interior, F.col("range")))
        .withColumns({"starts": ~is_same_run, "valid_to": valid_to})
        .withColumn("period", F.count_if("starts").over(window))
        .groupBy("partner_id", "inner_of", "period", "standing")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("reports").alias("reports"),
        )
        .select("partner_id", "valid_from", "valid_to", "standing", "reports")
    )
