"""Settings shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from rarefind.explain.gain import TOP_FEATURES
from rarefind.models.boosting import BoostingParams
from rarefind.models.forest import ForestParams
from rarefind.models.isolation import N_TREES, validate_contamination

SEED = 42
TEST_SHARE = 0.2


@dataclass(frozen=True)
class Settings:
    """Configuration for data splitting, training and model explanation.

    Attributes:
        test_share: the fraction of rows held out for testing.
        seed: the random seed for the split, all sampling and all models.
        classifier: the classifier's hyperparameters; their type selects boosting or a forest.
        isolation_trees: the number of trees in the hybrid model's isolation forest.
        contamination: the fraction of training rows to flag as anomalies; by default, rows
            that score above 0.5 are flagged.
        approximate_neighbours: whether oversampling may use approximate nearest neighbour
            search, which stops at 90% recall.
        top_features: the number of features marked as top features in the importance table.
    """

    test_share: float = TEST_SHARE
    seed: int = SEED
    classifier: BoostingParams | ForestParams = BoostingParams()
    isolation_trees: int = N_TREES
    contamination: float | None = None
    approximate_neighbours: bool = False
    top_features: int = TOP_FEATURES

    def __post_init__(self) -> None:
        if self.contamination is not None:
            validate_contamination(self.contamination)

    @property
    def boosting(self) -> BoostingParams:
        """The classifier's hyperparameters, for jobs that only support boosted trees."""
        if not isinstance(self.classifier, BoostingParams):
            raise TypeError("This job needs boosted trees as its classifier.")
        return self.classifier


DEFAULT_SETTINGS = Settings()
