"""Result types for evaluating a model against a naive baseline on holdout data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationMetric:
    """A metric's model and baseline values. Both are ``None`` if the holdout set is empty."""

    measure: str
    cases: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Prediction:
    """A model's predictions and their evaluation metric."""

    rows: DataFrame
    quality: EvaluationMetric

    def reported(self) -> DataFrame:
        """Log the evaluation metric and return the predictions."""
        log.info("Held-out quality: %s", self.quality)
        return self.rows
