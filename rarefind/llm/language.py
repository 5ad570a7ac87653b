"""Identify languages with unigram models over the subword pieces of a fixed public vocabulary.

Each language is modelled as a probability distribution over pieces. A word's likelihood is summed
over all segmentations, since any single tokenisation would favour the languages the vocabulary was
trained on. Words are lower-cased runs of letters.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefind.functions.draws import uniform
from rarefind.llm.arrays import slice_by_size
from rarefind.llm.documents import (
    apply_text_udf,
    unwrap_documents,
    with_struct_fields,
    wrap_documents,
)
from rarefind.llm.piece_lattice import Lattice, read_pieces
from rarefind.llm.text import LETTER, TextBatch
from rarefind.operators.joins import lookup_join
from rarefind.runtime import materialize, distribute_package, get_shuffle_partitions

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
SMOOTHING = 0.01

# Words are deduplicated per chunk before scoring, so chunks can be larger than their lattices.
_CHUNK_BYTES = 4 * 2**20
_LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models; ``log_probabilities`` has shape (pieces, languages)."""

    languages: tuple[str, ...]
    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the (texts, languages) log-likelihood matrix and the word count of each text."""
        batch = TextBatch(texts, lower_case=True)
        words = batch.runs(LETTER)
        encoded = pa.array(batch.hashes(words)).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts[unique_indices]
        sizes = words.sizes[unique_indices]

        word_scores = np.empty((len(self.languages), len(unique_indices)))
        for chunk in slice_by_size(sizes, _LATTICE_CELLS // len(self.languages)):
            lattice = Lattice(batch.data, starts[chunk], sizes[chunk], self.pieces)
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_probabilities).T
        text_indices = words.owners
        totals = [
            np.bincount(text_indices, scores[word_ids], len(batch))
            for scores in word_scores
        ]
        return np.column_stack(totals).astype(float), words.counts

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior under a uniform prior."""
        if not self.languages:
            return pa.array([{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts))
        log_likelihoods, n_words = self.log_likelihoods(texts)
        scores = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        lang_indices = np.where(
            n_words > 0, log_likelihoods.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores * (n_words > 0)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary: str | PathLike,
    docs_per_language: int = 1_000,
    passes: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` columns by expectation maximisation.

    ``vocabulary`` is the path to a SentencePiece model; only its list of pieces is used. Training
    samples up to ``docs_per_language`` whole documents per language and ignores rows with a null
    ``lang``. Each pass runs one Spark job over the distinct words in the sample.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    sample = _sample_per_language(docs, docs_per_language)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"{LETTER}+"), 0))
    word_counts = materialize(
        sample.repartition(get_shuffle_partitions(spark), "doc_id")
        .select("lang", word.alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    languages = sorted(
        row.lang
        for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    pieces = read_pieces(vocabulary)
    uniform_probs = np.full((len(pieces), len(languages)), 1 / len(pieces))
    model = LanguageModel(tuple(languages), pieces, np.log(uniform_probs))
    for _ in range(passes if languages else 0):
        counts = _compute_expected_counts(word_counts, model)
        smoothed_probs = (1 - SMOOTHING) * counts / counts.sum(
            axis=0
        ) + SMOOTHING * uniform_probs
        model = replace(model, log_probabilities=np.log(smoothed_probs))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns based only on the text, without a shuffle.

    Texts that are null or contain no letters get 'und' and a score of 0, as do all texts if the
    model has no languages. Ties are broken alphabetically.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "lang_pred string, score double"
    predict = partial(_predict, shared=broadcast_model)
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, predict, result_type, _CHUNK_BYTES)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Columns are unchanged.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = identify_languages(wrap_documents(docs, text=F.col("text")), model)
    is_accepted = (F.col("score") >= min_score) & F.col("lang_pred").isin(
        allowed_languages
    )
    return unwrap_documents(predictions.filter(is_accepted))


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` documents per language, independently of partitioning.

    Each language is first downsampled to about twice that size, since the window processes all of
    a language's rows in one task.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = materialize(labelled.groupBy("lang").count())
    random_key = uniform(0, "training sample", "doc_id")
    downsampled = lookup_join(labelled, lang_counts, ["lang"], random_key).filter(
        random_key * F.col("count") < 2 * sample_size + 50
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(random_key, "doc_id", "text")
    )
    return downsampled.withColumn("place", row_number).filter(
        F.col("place") <= sample_size
    )


def _predict(texts: pa.Array, shared: Broadcast) -> pa.Array:
    return shared.value.predict(texts)


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute expected piece counts per language (E-step), collecting only the aggregates."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    totals = (
        word_counts.mapInArrow(
            partial(_count_pieces, shared=broadcast_model),
            "piece long, lang long, uses double",
        )
        .groupBy("piece", "lang")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model.log_probabilities)
    counts[totals["piece"].to_numpy(), totals["lang"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts


def _count_pieces(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for record_batch in batches:
        text_batch = TextBatch(record_batch["word"])
        starts = text_batch.bounds[:-1]
        sizes = np.diff(text_batch.bounds) - 1
        word_counts = record_batch["count"].to_numpy()
        encoded_langs = record_batch["lang"].dictionary_encode()
        for code, lang in enumerate(encoded_langs.dictionary.to_pylist()):
            lang_idx = model.languages.index(lang)
            lang_rows = np.flatnonzero(encoded_langs.indices.to_numpy() == code)
            piece_counts = np.zeros(len(model.pieces))
            for chunk in slice_by_size(sizes[lang_rows], _LATTICE_CELLS // 4):
                chunk_rows = lang_rows[chunk]
                lattice = Lattice(
                    text_batch.data, starts[chunk_rows], sizes[chunk_rows], model.pieces
                )
                piece_counts += lattice.expected_counts(
                    model.log_probabilities[:, lang_idx], word_counts[chunk_rows]
                )
            piece_ids = np.flatnonzero(piece_counts)
            columns = {
                "piece": piece_ids,
                "lang": np.full(len(piece_ids), lang_idx),
                "uses": piece_counts[piece_ids],
            }
            yield pa.record_batch(columns)
