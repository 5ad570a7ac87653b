from __future__ import annotations

import numpy as np
import pytest

from rarefind.llm import queries
from rarefind.llm.documents import read_corpus_table, get_tokenizer_path
from rarefind.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from rarefind.llm.piece_lattice import Lattice
from tests.llm.corpus import collect_sorted_by_doc_id, make_documents_df, generate_text

PIECES = (b" ", b" a", b" ab", b"a", b"aa", b"ab", b"abab", b"b", b"bba")
SYLLABLES = {
    "xx": ("the", "ing", "sh", "ou", "er"),
    "yy": ("ción", "que", "ña", "os", "er"),
}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_marginalizes_over_all_segmentations():
    words = [b"ab", b"ababbaab", b"b", b"aaaaa", b"bb"]
    word_counts = np.array([3, 1, 2, 5, 1])
    lengths = np.array([len(word) for word in words])
    lattice = Lattice(
        np.frombuffer(b"".join(words), np.uint8),
        lengths.cumsum() - lengths,
        lengths,
        PIECES,
    )
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T

    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, word_counts):
        segmentations = enumerate_segmentations(b" " + word)
        weights = np.array(
            [piece_probs[segmentation].prod(axis=0) for segmentation in segmentations]
        )
        likelihoods.append(weights.sum(axis=0))
        for segmentation, weight in zip(
            segmentations, weights[:, 0] / weights[:, 0].sum()
        ):
            np.add.at(expected_counts, segmentation, count * weight)
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(piece_probs)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(piece_probs[:, 0]), word_counts), expected_counts
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = (
        queries.language_predictions(spark, data_dir).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == docs.count()
    assert 0.25 < len(held_out) / len(predictions) < 0.42
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all()


@pytest.fixture(scope="module")
def model(spark):
    langs = ["xx", "yy"] * 10
    texts = [
        generate_text(80, seed, SYLLABLES[lang]) for seed, lang in enumerate(langs)
    ]
    docs = make_documents_df(
        spark, [*texts, "unlabelled", None, "123"], langs=[*langs, None, "xx", "zz"]
    )
    return fit_language_model(
        docs, get_tokenizer_path(queries.LANGUAGE_VOCABULARY_FILE), docs_per_language=6
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_text = f"{generate_text(5_000, 50, SYLLABLES['xx'])} {generate_text(20_000, 51, SYLLABLES['yy'])}"
    texts = [
        generate_text(5, 52, SYLLABLES["xx"]).upper(),
        mixed_text,
        "queña" * 5_000,
        None,
        "",
        "12 + 3 😀",
    ]
    docs = make_documents_df(spark, [*texts, "語"])
    predictions = collect_sorted_by_doc_id(identify_languages(docs, model))
    assert model.languages == ("xx", "yy")
    np.testing.assert_allclose(np.exp(model.log_probabilities).sum(axis=0), 1)
    assert [row["lang_pred"] for row in predictions[:6]] == [
        "xx",
        "yy",
        "yy",
        "und",
        "und",
        "und",
    ]
    assert [round(row["score"], 2) for row in predictions[:6]] == [1, 1, 1, 0, 0, 0]
    assert predictions[6]["lang_pred"] in model.languages

    filtered_df = filter_by_language(
        make_documents_df(spark, texts), model, languages=["yy"]
    )
    assert collect_sorted_by_doc_id(filtered_df) == collect_sorted_by_doc_id(docs)[1:3]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, ["some words"], langs=[None])
    model = fit_language_model(
        docs, get_tokenizer_path(queries.LANGUAGE_VOCABULARY_FILE)
    )
    assert identify_languages(docs, model).select("lang_pred", "score").collect() == [
        ("und", 0.0)
    ]
