from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rarefind.llm import queries
from rarefind.llm.documents import get_tokenizer_path
from rarefind.llm.mixing import MixingParams, choose_exponent, mix_sources
from rarefind.sources.tables import table_path
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import to_pandas

SIZES = np.array([100.0, 1_000.0, 50_000.0])
COUNTS = np.array([2.0, 1.0, 1.0])


def compute_mixing_weights(exponent: float) -> np.ndarray:
    unnormalized = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return unnormalized / unnormalized.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped = compute_mixing_weights(
        choose_exponent(SIZES, COUNTS, MixingParams(0.8, max_epochs=1_000))
    )
    assert -(uncapped * np.log(uncapped)).sum() == pytest.approx(0.8 * np.log(4))
    capped = compute_mixing_weights(
        choose_exponent(SIZES, COUNTS, MixingParams(0.8, max_epochs=3))
    )
    assert capped[0] * (SIZES @ COUNTS) / SIZES[0] == pytest.approx(3)
    assert choose_exponent(SIZES, COUNTS, MixingParams(0.01)) == 1
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, COUNTS, MixingParams(token_budget=10**9))


def test_sources_track_token_budgets_and_documents_are_sampled_evenly(spark):
    sources = ["large"] * 3_000 + ["small"] * 400 + [None] * 300
    docs = make_documents_df(
        spark,
        [generate_text(5 + n % 11, n) for n in range(len(sources))],
        sources=sources,
    )
    params = MixingParams(token_budget=30_000, blocks_per_source=512)
    mixed = to_pandas(mix_sources(docs, params), "progress", "doc_id").fillna(
        {"source": "null"}
    )
    mixed["tokens"] = mixed.text.str.split().str.len()

    weights = mixed.groupby("source").source_weight.first()
    assert weights.sum() == pytest.approx(1)
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.95 * np.log(3))
    for fraction in (0.3, 1.0):
        tokens_per_source = (
            mixed[mixed.progress <= fraction].groupby("source").tokens.sum()
        )
        np.testing.assert_allclose(
            tokens_per_source, weights * 30_000 * fraction, atol=100
        )
    sample_counts = mixed.groupby(["source", "doc_id"]).size()
    assert set(sample_counts["large"]) == {1} and len(sample_counts["large"]) < 3_000
    assert np.ptp(sample_counts["null"]) == 1 and len(sample_counts["null"]) == 300

    repartitioned = to_pandas(
        mix_sources(docs.repartition(5), params), "progress", "doc_id"
    )
    assert repartitioned[["doc_id", "epoch"]].equals(mixed[["doc_id", "epoch"]])


def test_keeps_empty_documents_only_if_their_source_has_tokens(spark):
    docs = make_documents_df(
        spark, ["a b", None, "", None], sources=["full", "full", "empty", "empty"]
    )
    assert sorted(mix_sources(docs).select("doc_id", "epoch").collect()) == [
        (0, 0),
        (1, 0),
    ]


def test_balanced_corpus_is_sampled_exactly_once(spark, data_dir):
    mixed = to_pandas(queries.source_mixture(spark, data_dir), "doc_id")
    token_shares = mixed.groupby("source").n_tokens.sum() / mixed.n_tokens.sum()
    assert mixed.doc_id.is_unique and set(mixed.epoch) == {0}
    np.testing.assert_allclose(
        mixed.groupby("source").source_weight.first(), token_shares
    )


@pytest.fixture
def spaced_and_unspaced(spark):
    """Return two sources with similar token counts, one of which contains no whitespace."""
    # The minified code is synthetic test data.
    texts = [generate_text(30, n) for n in range(40)] + [
        f"x[{n}]=f(y);" * 14 for n in range(40)
    ]
    return make_documents_df(
        spark, [*texts, "", None], sources=["prose"] * 40 + ["code"] * 42
    )


def test_source_weights_use_tokenizer_token_counts(
    spark, spaced_and_unspaced, tmp_path
):
    spaced_and_unspaced.write.parquet(table_path(str(tmp_path), "documents"))
    mixed = to_pandas(queries.source_mixture(spark, str(tmp_path)), "doc_id")
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    texts = to_pandas(spaced_and_unspaced, "doc_id").text.fillna("")
    token_counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert mixed.n_tokens.tolist() == token_counts
    token_shares = mixed.groupby("source").n_tokens.sum() / sum(token_counts)
    np.testing.assert_allclose(
        mixed.groupby("source").source_weight.first(), token_shares
    )


def test_pipeline_does_not_upsample_source_without_whitespace(
    spark, spaced_and_unspaced, tmp_path
):
    mixed = corpus_pipeline.mix_corpus(spark, spaced_and_unspaced, str(tmp_path))
    assert to_pandas(mixed, "doc_id").doc_id.tolist() == list(range(82))
