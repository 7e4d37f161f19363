"""Threshold scales that map numeric metrics to labels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq, ge, gt, lt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions.exact import as_column


@dataclass(frozen=True)
class ThresholdScale:
    """Ordered thresholds, where the first match determines the label.

    Unmatched and missing values both default to ``otherwise``, so a county with no data can be
    labelled "Adequate Coverage", for example.
    """

    meets: Callable[[Column, float], Column]
    steps: tuple[tuple[float, str | None], ...]
    otherwise: str | None

    @property
    def labels(self) -> list[str]:
        """All non-null labels, in scale order."""
        labels = [label for _, label in self.steps] + [self.otherwise]
        return [label for label in labels if label is not None]

    def label(self, value: Column | str) -> Column:
        """Return the label for ``value``."""
        value = as_column(value)
        # Spark orders NaN above every number, so handle it before checking the thresholds.
        result = F.when(F.isnan(value), self.otherwise)
        for threshold, label in self.steps:
            result = result.when(self.meets(value, threshold), label)
        return result.otherwise(self.otherwise)

    def position(self, label: Column | str) -> Column:
        """Return the 1-based index of ``label`` in the scale, or 0 if it is not found."""
        return F.array_position(F.lit(self.labels), as_column(label))


# The three risk scales share four labels. Bands include their lower bound and bins their upper
# bound, so a score of 30 is band Moderate but bin Low. Bins return null outside (0, 100].
RISK_BANDS = ThresholdScale(
    ge, ((70, "Critical"), (50, "High"), (30, "Moderate")), "Low"
)
RISK_BINS = ThresholdScale(
    gt,
    ((100, None), (70, "Critical"), (50, "High"), (30, "Moderate"), (0, "Low")),
    None,
)
RISK_QUARTILES = ThresholdScale(
    eq, ((1, "Critical"), (2, "High"), (3, "Moderate")), "Low"
)

# Partner tiers, based on the rounded efficiency score.
EFFICIENCY_TIERS = ThresholdScale(
    gt, ((0.7, "Platinum"), (0.5, "Gold"), (0.3, "Silver")), "Bronze"
)

# County scales. Inputs, in order: poverty rate minus SNAP rate; insecurity rate change; insecurity
# rate; food desert tertile; grocery stores per 10,000 residents; median household income.
SNAP_COVERAGE = ThresholdScale(
    gt, ((10, "Critical Gap"), (5, "Moderate Gap")), "Adequate Coverage"
)
RECOVERY = ThresholdScale(
    gt, ((2, "Not Recovered"), (0, "Partial Recovery")), "Full Recovery"
)
SEVERITY = ThresholdScale(gt, ((20, "high"), (16, "elevated")), "normal")
DESERT_ACCESS = ThresholdScale(
    eq, ((1, "Severe Desert"), (2, "Moderate")), "Good Access"
)
GROCERY_ACCESS = ThresholdScale(
    lt, ((1.5, "Critically Underserved"), (2.5, "Underserved")), "Adequately Served"
)
INCOME_BRACKETS = ThresholdScale(
    lt,
    (
        (40_000, "Low Income (<$40K)"),
        (55_000, "Lower-Middle ($40K-$55K)"),
        (70_000, "Middle ($55K-$70K)"),
    ),
    "Upper-Middle ($70K+)",
)


def classify_trajectory(slope: Column | str, stable_threshold: float = 0.3) -> Column:
    """Classify the yearly change in an insecurity rate as Worsening, Improving or Stable."""
    slope = as_column(slope)
    return (
        F.when(slope > stable_threshold, "Worsening")
        .when(slope < -stable_threshold, "Improving")
        .otherwise("Stable")
    )
