"""Document quality filtering with two heuristic rules and a boosted-tree classifier."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.llm.documents import apply_text_udf, with_struct_fields
from rarefind.llm.monotone_trees import MonotoneTrees, TreeParams
from rarefind.llm.quality_statistics import (
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
)
from rarefind.operators.sampling import capped_sample
from rarefind.runtime import (
    materialize_and_broadcast_if_fits,
    materialize,
    union_by_name,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The score is non-increasing in features marked -1 and non-decreasing in features marked 1.
MONOTONE_CONSTRAINTS = {
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "digit_share": -1,
    "letter_share": 1,
}

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_QUALITY_SCHEMA = (
    "".join(f"{name} bigint, " for name in _REPORTED_COUNTS)
    + "base_failed boolean, kept boolean, quality_score double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 10_000,
    directions: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    params: TreeParams = TreeParams(),
) -> MonotoneTrees:
    """Train a classifier for ``labels.quality`` (1 for good, 0 for bad) on full-text statistics.

    At most ``docs_per_class`` labels are sampled per class, which bounds the feature matrix
    collected to the driver. Null labels and labels without a matching document are dropped; if an
    id matches several texts, only one is used. With no labels, the model always predicts 0.5.
    """
    if unknown := directions.keys() - FEATURES.keys():
        raise ValueError(f"There are no features named {sorted(unknown)}.")
    labeled = (
        labels.select("doc_id", (F.col("quality") > 0).alias("good"))
        .dropna()
        .distinct()
    )
    labeled = materialize(labeled.withColumn("row_id", F.col("doc_id")))
    class_dfs = labeled.filter("good"), labeled.filter("NOT good")
    sampled = materialize_and_broadcast_if_fits(
        union_by_name(capped_sample(df, docs_per_class, 0) for df in class_dfs)
    )
    features = apply_text_udf(docs.sparkSession, _extract_features, "array<double>")
    examples = (
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .select("doc_id", "good", features.alias("features"))
        .groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("good", "ascending")])
    )
    matrix = np.array(examples["features"].to_pylist(), float).reshape(
        -1, len(FEATURES)
    )
    signs = np.array([directions.get(name, 0) for name in FEATURES])
    return MonotoneTrees.fit(
        matrix, np.array(examples["good"].to_pylist(), float), signs, params
    )


def score_quality(
    docs: DataFrame, model: MonotoneTrees, min_score: float = 0.5
) -> DataFrame:
    """Add text statistics, a quality score and a ``kept`` flag to each document, without a shuffle.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words (including null and empty ones)
    or with more than half of their words in repeated trigrams. Any other text is kept if its
    ``quality_score``, the predicted probability that it is good, is at least ``min_score``.
    """
    score_fn = partial(_score_texts, model=model, min_score=min_score)
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, score_fn, _QUALITY_SCHEMA)
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    matrix = build_feature_matrix(compute_text_counts(texts))
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES))


def _score_texts(texts: pa.Array, model: MonotoneTrees, min_score: float) -> pa.Array:
    counts = compute_text_counts(texts)
    scores = model.probabilities(build_feature_matrix(counts))
    repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    failed = (counts["n_words"] < MIN_WORDS) | repetitive
    fields = {name: counts[name] for name in _REPORTED_COUNTS}
    fields.update(
        base_failed=failed, kept=~failed & (scores >= min_score), quality_score=scores
    )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
