"""Distributed second-order gradient boosting for log-loss (Chen and Guestrin, 2016).

MLlib's boosting has no leaf regularization, minimum child weight or per-tree column sampling,
and it fits one model at a time. This trainer supports those settings, and trains any number of
models on any number of training sets in shared passes over the data.
"""

from rarefind.models.boosting.model import BoostedTrees, BoostingParams
from rarefind.models.boosting.tasks import BoostingTask, TrainingSet

__all__ = [
    "BoostedTrees",
    "BoostingParams",
    "BoostingTask",
    "TrainingSet",
]
