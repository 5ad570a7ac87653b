"""Class counts and class weights for imbalanced data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ClassCounts(NamedTuple):
    """Row counts for the negative (0) and positive (1) classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        """Count rows by ``label``."""
        label = F.col("label")
        return cls(*df.agg(F.count_if(label == 0), F.count_if(label == 1)).first())

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def minority_label(self) -> int:
        """The label with fewer rows, or 1 on a tie."""
        return int(self.positives <= self.negatives)

    @property
    def fraud_weight(self) -> float:
        """The positive class weight: the ratio of negatives to positives."""
        return self.negatives / max(self.positives, 1)

    def balanced_weight(self, label: Column) -> Column:
        """Return sample weights that sum to half the total row count within each class."""
        return F.lit([self.total / (2 * max(class_count, 1)) for class_count in self])[
            label
        ]

    def boosting_weight(self, label: Column) -> Column:
        """Return ``fraud_weight`` for positives and 1 for negatives."""
        return F.when(label == 1, self.fraud_weight).otherwise(1.0)
