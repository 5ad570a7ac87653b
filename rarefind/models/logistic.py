"""Linear baseline model: class-balanced, L2-regularised logistic regression."""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import methodcaller
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefind.functions.matrices import is_sparse, apply_to_features
from rarefind.operators.balance import ClassCounts
from rarefind.runtime import new_scratch_path, create_local_df
from rarefind.sources.sinks import read_classifier, write_classifier

MAX_ITERATIONS = 2000

_TOLERANCE = 1e-13

# Every iteration runs a Spark job, so small partitions are coalesced first to cut task overhead.
_MIN_ROWS_PER_TASK = 150_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True, eq=False)
class LogisticBaseline:
    """Minimises the weighted sum of log-losses plus half the sum of squared coefficients."""

    coefficients: list[float]
    intercept: float

    kind: ClassVar[str] = "logistic_regression"

    @classmethod
    def fit(cls, df: DataFrame) -> LogisticBaseline:
        """Fit on ``label`` and dense or sparse ``features``."""
        vectors_df = _materialize_vectors(df)
        class_counts = ClassCounts.of(vectors_df)
        if not min(class_counts):
            raise ValueError("Logistic regression needs training rows of both labels.")
        # MLlib divides the loss by the total weight, which here equals the row count.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / class_counts.total,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        weighted_df = vectors_df.withColumn(
            "weight", class_counts.balanced_weight(F.col("label"))
        )
        n_tasks = _choose_task_count(
            class_counts.total, df.sparkSession.sparkContext.defaultParallelism
        )
        model = estimator.fit(weighted_df.coalesce(n_tasks))
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability``, computed from ``features``."""
        dot_product = methodcaller("dot", np.array(self.coefficients))
        margin = apply_to_features(df.sparkSession, dot_product) + self.intercept
        return df.withColumn("predicted_probability", 1.0 / (1.0 + F.exp(-margin)))

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [(self.coefficients, self.intercept)]
        model_df = create_local_df(
            spark, rows, "coefficients array<double>, intercept double"
        )
        write_classifier(model_df, folder, self.kind)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticBaseline:
        return cls(*read_classifier(spark, folder, cls.kind).first())


def _choose_task_count(n_rows: int, n_cores: int) -> int:
    """Use at most one task per core, unless that would make the cached partitions too large.

    Every task reports to the driver on each iteration, and there can be thousands of iterations.
    """
    n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    return min(1 + math.ceil(n_rows / _MIN_ROWS_PER_TASK), n_waves * n_cores)


def _materialize_vectors(df: DataFrame) -> DataFrame:
    """Materialise the features as MLlib vectors in Parquet, so iterations don't redo preprocessing.

    Sparse features are written directly in MLlib's storage format for sparse vectors.
    """

    def insert_indicators_sql(array_sql: str, indicators_sql: str) -> str:
        head_range = "1, first_indicator"
        tail_range = f"first_indicator + 1, size({array_sql})"
        return f"concat(slice({array_sql}, {head_range}), {indicators_sql}, slice({array_sql}, {tail_range}))"

    if is_sparse(df):
        features_df = df.select("label", "features.*").selectExpr(
            "*",
            "array_remove(hot, -1) AS ones",
            "transform(numbers, (_, i) -> if(i < first_indicator, i, i + n_indicators)) AS slots",
        )
        vector_col = F.expr(
            "struct(0Y AS type, size(numbers) + n_indicators AS size, "
            f"{insert_indicators_sql('slots', 'ones')} AS indices, "
            f"{insert_indicators_sql('numbers', 'array_repeat(1D, size(ones))')} AS values)"
        )
    else:
        features_df = df
        vector_col = array_to_vector("features")
    path = new_scratch_path(df.sparkSession, "vectors")
    features_df.select(
        F.col("label").cast("int"), vector_col.alias("features")
    ).write.parquet(path)
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return df.sparkSession.read.schema(schema).parquet(path)
