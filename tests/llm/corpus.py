"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rarefind.llm.documents import SCHEMAS
from rarefind.runtime import create_local_df

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "tren",
    "su",
    "bé",
    "ox",
    "wa",
    "qui",
    "dor",
    "ñe",
    "ph",
)


def words(count: int, seed: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    """Generate random synthetic words. Different seeds almost never share a 5-gram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(
    n_words: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(words(n_words, seed, syllables))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    langs: Iterable[str | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    rows = zip(
        range(len(texts)) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [len(text or "") for text in texts],
        strict=True,
    )
    return create_local_df(spark, rows, SCHEMAS["documents"])


def collect_sorted_by_doc_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()
