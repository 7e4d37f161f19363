"""Persist a fitted forest along with metadata about its training data."""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.model.dataset import FEATURES, LABEL, draw, holdout_split
from pantrylens.model.forest import Forest, ForestSettings
from pantrylens.sources.files import Folder

_INPUT_FILE = "training_input.json"


class ModelMismatchWarning(UserWarning):
    """The current settings or ZIP data differ from those the saved forest was trained with."""


class ModelStore:
    """Stores a single forest in Spark ML's native format under the subfolder ``name``."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str = "risk_forest"
    ) -> None:
        self._folder = Folder(spark, f"{folder}/{name}")

    def save(self, forest: Forest, split_df: DataFrame | None = None) -> None:
        """Save the forest, overwriting any existing one, with metadata from ``split_df`` if given."""
        forest.write().overwrite().save(self._folder.path)
        if split_df is not None:
            holdout_threshold = F.max(F.when(F.col("is_test"), draw())).alias(
                "last_held_out_draw"
            )
            self._folder.publish_json(
                _INPUT_FILE,
                split_df.agg(_training_fingerprint(), holdout_threshold)
                .first()
                .asDict(),
            )

    def has_model(self) -> bool:
        """Return whether a fully written model exists."""
        return self._folder.has("data/_SUCCESS")

    def load(self) -> Forest | None:
        """Load the saved forest, or return None if there is none."""
        return Forest.load(self._folder.path) if self.has_model() else None

    def training_input(self) -> dict[str, Any]:
        """Return the saved training metadata, or an empty dict if there is none."""
        return (
            self._folder.read_json(_INPUT_FILE) if self._folder.has(_INPUT_FILE) else {}
        )


@dataclass(frozen=True)
class SavedForest:
    """A loaded risk forest and its training metadata."""

    forest: Forest
    training_input: dict[str, Any]

    @property
    def settings(self) -> ForestSettings:
        """The hyperparameters the forest was trained with."""
        param_names = ("numTrees", "maxDepth", "minInstancesPerNode", "seed")
        return ForestSettings(*map(self.forest.getOrDefault, param_names))

    def check(
        self, settings: ForestSettings, examples: DataFrame | None = None
    ) -> list[str]:
        """Warn about and return any mismatches with the training settings or examples."""
        mismatches = []
        if settings != self.settings:
            mismatches.append(f"The saved forest has {self.settings}, not {settings}.")
        fingerprint = self.training_input.get("stamp")
        if (
            examples is not None
            and examples.agg(_training_fingerprint()).first()[0] != fingerprint
        ):
            mismatches.append(
                "The saved forest is not known to come from these ZIP figures."
            )
        for mismatch in mismatches:
            warnings.warn(mismatch, ModelMismatchWarning, stacklevel=2)
        return mismatches

    def split(self, examples: DataFrame) -> DataFrame:
        """Add ``is_test`` using the saved holdout threshold to keep training ZIPs out of the test set."""
        if not self.training_input:
            return holdout_split(examples)
        return examples.withColumn(
            "is_test", draw() <= self.training_input["last_held_out_draw"]
        )


def _training_fingerprint() -> Column:
    """Aggregate the examples into a content fingerprint, independent of row order and file layout."""
    digest = F.bit_xor(F.xxhash64("zip_code", *FEATURES, LABEL))
    return F.concat_ws("-", F.count("*"), F.hex(digest)).alias("stamp")
