"""Training set and task definitions for boosted models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rarefind.models.binning import Binning
from rarefind.models.boosting.model import BoostingParams
from rarefind.models.trees import Tree
from rarefind.operators.balance import ClassCounts


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training data with ``row_id``, ``label`` and ``features``, which several models can share."""

    rows: DataFrame
    counts: ClassCounts
    binning: Binning

    @classmethod
    def of(cls, df: DataFrame) -> TrainingSet:
        counts = ClassCounts.of(df)
        if not counts.total:
            raise ValueError("Boosted trees cannot be fitted without rows.")
        return cls(df, counts, Binning.fit(df))


@dataclass(frozen=True, eq=False)
class BoostingTask:
    """The data and configuration for training one model.

    Attributes:
        weigh_classes: weight fraud rows so that both classes have the same total weight.
        n_features: use only the first ``n_features`` features.
        grown: trees from an earlier attempt, to resume training from.
    """

    data: TrainingSet
    params: BoostingParams
    seed: int
    weigh_classes: bool = True
    n_features: int | None = None
    grown: Sequence[Tree] = ()

    @property
    def fraud_weight(self) -> float:
        return self.data.counts.fraud_weight if self.weigh_classes else 1.0

    @property
    def total_weight(self) -> float:
        return (
            self.data.counts.negatives + self.fraud_weight * self.data.counts.positives
        )
