"""Mix data sources with temperature sampling to fill a token budget.

A source's weight is its token share raised to an exponent between 0 and 1, then normalised. Its
documents are hashed into blocks. Each epoch reads the blocks in a new random order until the
source's budget is exhausted, so no document repeats before all of them have been used.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefind.functions.draws import seeded_random_int
from rarefind.llm.documents import (
    apply_text_udf,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from rarefind.llm.token_encoder import TokenEncoder
from rarefind.runtime import broadcast_if_fits
from rarefind.sources.workspace import Workspace

_BISECTION_STEPS = 50
_EPSILON = 1e-12


@dataclass(frozen=True)
class MixingParams:
    """Targets and limits for source mixing.

    ``target_entropy`` is a fraction of the entropy of uniform weights. The exponent is lowered just
    enough to reach it, but never so far that a source is read more than ``max_epochs`` times.
    ``token_budget`` is the output size in tokens and defaults to the input size.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    token_budget: int | None = None
    blocks_per_source: int = 4_096
    seed: int = 0


def word_count() -> Column:
    """Count whitespace-separated words in ``text`` as a cheap approximation of its token count."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")


def token_count(spark: SparkSession, tokenizer: str | os.PathLike) -> Column:
    """Count tokens in ``text``, excluding the EOS token, using a ``tokenizers`` JSON file."""
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    encoder = spark.sparkContext.broadcast(TokenEncoder(tokenizer_json))

    def count_tokens(texts: pa.Array) -> pa.Array:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _, offsets = encoder.value.encode(texts)
        return pa.array(np.diff(offsets))

    return apply_text_udf(spark, count_tokens, "bigint")


def mix_sources(
    docs: DataFrame, params: MixingParams = MixingParams(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``source_weight`` and ``progress``.

    ``progress`` runs from 0 to 1 over each source's budget, so reading rows in that order preserves
    the source weights throughout. Each source meets its budget to within half a block. ``tokens``
    is the token count per document; null or negative counts are treated as 0. Pass ``token_count``
    if a tokenizer is available, since the default, ``word_count``, undercounts text without spaces.

    Rows with a null ``source`` form a single source. Documents with no tokens are sampled with their
    block, sources with no tokens are dropped, and duplicate rows are sampled equally often.
    """
    rows = wrap_documents(
        docs,
        source=F.struct("source"),
        block=seeded_random_int(params.seed, "mixing block", "doc_id", "text")
        % params.blocks_per_source,
        tokens=F.greatest(word_count() if tokens is None else tokens, F.lit(0)),
    )
    with Workspace(docs.sparkSession, "mixture") as workspace:
        blocks = workspace.step(
            rows.groupBy("source", "block").agg(F.sum("tokens").alias("size"))
        )
        sources = (
            blocks.groupBy("source")
            .agg(F.sum("size").alias("tokens"))
            .filter("tokens > 0")
        )
        schedule = workspace.result(
            _assign_block_epochs(
                blocks, _with_token_budgets(sources, params), params.seed
            )
        )
    mixed = rows.join(broadcast_if_fits(schedule), ["source", "block"])
    return unwrap_documents(
        mixed, {name: F.col(name) for name in ("epoch", "source_weight", "progress")}
    )


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, params: MixingParams
) -> float:
    """Choose the sampling exponent, given ``n_sources[i]`` sources of ``sizes[i]`` tokens each.

    Lowering the exponent increases both the entropy and the smallest source's epoch count, so each
    limit is found by bisection. Raises ``ValueError`` if the budget exceeds ``max_epochs`` epochs
    of the whole input.
    """
    total_tokens = float(sizes @ n_sources)
    budget = total_tokens if params.token_budget is None else params.token_budget

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ n_sources)

    def meets_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy >= params.target_entropy * np.log(n_sources.sum()) - _EPSILON

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= params.max_epochs + _EPSILON

    if not is_within_max_epochs(1.0):
        raise ValueError(
            f"{params.max_epochs} epochs of {total_tokens:.0f} tokens cannot fill {budget}."
        )
    return max(
        _bisect_limit(meets_target_entropy, 0.0, 1.0),
        _bisect_limit(is_within_max_epochs, 1.0, 0.0),
    )


def _bisect_limit(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Bisect from ``start`` for the value closest to ``end`` that satisfies ``predicate``."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start


def _with_token_budgets(sources: DataFrame, params: MixingParams) -> DataFrame:
    """Add ``source_weight`` and ``budget`` columns, dropping sources with no budget.

    Only distinct source sizes are collected to the driver: fewer than sqrt(2 * total tokens) rows.
    """
    size_counts = sorted(sources.groupBy("tokens").count().collect())
    sizes, n_sources = np.array(size_counts, float).reshape(-1, 2).T
    exponent = choose_exponent(sizes, n_sources, params) if size_counts else 1.0
    budget = (
        float(sizes @ n_sources) if params.token_budget is None else params.token_budget
    )
    weight = F.try_divide(
        F.pow("tokens", exponent), F.lit(float(sizes**exponent @ n_sources))
    )
    return sources.withColumns(
        {"source_weight": weight, "budget": F.round(weight * budget).cast("bigint")}
    ).filter("budget > 0")


def _assign_block_epochs(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Assign each block to every epoch in which its midpoint falls within the source's budget."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("budget") / F.col("tokens")).cast("int") - 1
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        seeded_random_int(seed, "block order", "source", "epoch", "block"), "block"
    )
    midpoint_offset = (
        F.col("epoch") * F.col("tokens")
        + F.sum("size").over(epoch_window)
        - F.col("size") / 2
    )
    return (
        blocks.join(sources, "source")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("progress", midpoint_offset / F.col("budget"))
        .filter("progress <= 1")
        .select("source", "block", "epoch", "source_weight", "progress")
    )
