from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefind.llm.documents import SCHEMAS, read_corpus_table
from rarefind.llm.monotone_trees import MonotoneTrees, TreeParams
from rarefind.llm.quality import fit_quality_model, score_quality
from rarefind.llm.quality_statistics import compute_text_counts
from rarefind.runtime import create_local_df
from tests.llm.corpus import collect_sorted_by_doc_id, make_documents_df, generate_text

TEXT_FRAGMENTS = [
    "a",
    "b",
    "a b a ",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\u00a0",
    "#",
    "<>",
    "é😀",
    "longer-than-eight",
]


def compute_reference_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=200)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    for row_idx, text in enumerate(texts):
        expected = compute_reference_counts(text)
        assert {name: counts[name][row_idx] for name in expected} == expected


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    matrix = rng.uniform(-3, 3, (3_000, 3))
    margins = (
        matrix[:, 0] + 3 * np.sin(3 * matrix[:, 0]) - matrix[:, 1] * (1 + matrix[:, 2])
    )
    labels = (margins + rng.logistic(size=len(matrix)) > 0).astype(float)

    def compute_probability_diffs(
        directions: list[int], feature_idx: int
    ) -> np.ndarray:
        model = MonotoneTrees.fit(
            matrix, labels, np.array(directions), TreeParams(n_trees=40)
        )
        assert np.mean((model.probabilities(matrix) > 0.5) == labels) > 0.7
        grid = np.repeat(matrix[:50], 200, axis=0)
        grid[:, feature_idx] = np.tile(np.linspace(-4, 4, 200), 50)
        return np.diff(model.probabilities(grid).reshape(50, 200))

    assert compute_probability_diffs([0, 0, 0], 0).min() < -0.01
    assert compute_probability_diffs([1, -1, 0], 0).min() >= -1e-12
    assert compute_probability_diffs([1, -1, 0], 1).max() <= 1e-12


def test_predicts_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    scored = (
        score_quality(docs_df, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    for row in scored.to_dict("records"):
        assert compute_reference_counts(row["text"]).items() <= row.items()
    passed = scored[~scored.base_failed]
    assert passed[passed.quality == 1].kept.mean() > 0.95
    assert passed[passed.quality == 0].kept.mean() < 0.25


def test_base_rules_override_uninformative_model(spark):
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    texts = [
        None,
        "",
        generate_text(49, 0),
        generate_text(50, 0),
        half_repeated,
        f"{half_repeated} {generate_text(3, 1)}",
    ]
    docs_df = make_documents_df(spark, texts)
    invalid_labels_df = create_local_df(
        spark, [(3, None, 0), (None, 1, 0), (99, 0, 0)], SCHEMAS["labels"]
    )
    scored = collect_sorted_by_doc_id(
        score_quality(docs_df, fit_quality_model(docs_df, invalid_labels_df))
    )
    assert [row["kept"] for row in scored] == [False, False, False, True, True, False]
    assert all(
        row["quality_score"] == 0.5 and row["kept"] != row["base_failed"]
        for row in scored
    )
    with pytest.raises(ValueError, match="no features"):
        fit_quality_model(docs_df, invalid_labels_df, directions={"typo": 1})
