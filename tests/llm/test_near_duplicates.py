from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rarefind.llm import bucket_links
from rarefind.llm.components import connected_components
from rarefind.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from rarefind.llm.weighted_minhash import (
    MinHashParams,
    WeightedSampler,
    weighted_jaccard,
)
from rarefind.runtime import create_local_df
from rarefind.sources.workspace import Workspace
from tests.llm.corpus import (
    collect_sorted_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_duplicate_clusters(texts: list[str]) -> list[int]:
    """Return each text's cluster ID by comparing TF-IDF weighted five-word shingles pairwise."""
    shingle_counts = {}
    for text in texts:
        words = text.lower().split()
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    tfidf = {
        text: Counter(
            {
                s: n
                * (1 + math.log(len(shingle_counts) / doc_freq[s], len(shingle_counts)))
                for s, n in counts.items()
            }
        )
        for text, counts in shingle_counts.items()
    }
    cluster_ids = {text: texts.index(text) for text in shingle_counts}
    for left, right in combinations(shingle_counts, 2):
        intersection = tfidf[left] & tfidf[right]
        union = tfidf[left] | tfidf[right]
        if intersection.total() / union.total() >= 0.8:
            ids_to_merge = cluster_ids[left], cluster_ids[right]
            cluster_ids = {
                text: min(ids_to_merge) if cid in ids_to_merge else cid
                for text, cid in cluster_ids.items()
            }
    return [cluster_ids[text] for text in texts]


@pytest.mark.parametrize("n_shingles", [7, 900])
def test_minhash_collision_rate_matches_weighted_jaccard(n_shingles):
    rng = np.random.default_rng(n_shingles)
    shingles = np.unique(rng.integers(-(2**63), 2**63, n_shingles))
    weights = rng.uniform(1, 6, n_shingles)
    shared = slice(n_shingles // 5, None)
    other_weights = (weights * rng.choice([0.5, 1, 3], n_shingles))[shared]
    (similarity,) = weighted_jaccard(
        shingles,
        weights,
        shingles[shared],
        other_weights,
        np.array([len(other_weights)]),
    )
    intersection = np.minimum(weights[shared], other_weights).sum()
    assert similarity == pytest.approx(
        intersection / (weights.sum() + other_weights.sum() - intersection)
    )

    sampler = WeightedSampler(MinHashParams(n_bands=3000, band_size=2))
    left = (shingles, weights)
    right = (shingles[shared], other_weights)
    assert np.mean(sampler.samples(*left) == sampler.samples(*right)) == pytest.approx(
        similarity, abs=0.03
    )
    assert np.mean(sampler.bands(*left) == sampler.bands(*right)) == pytest.approx(
        similarity**2, abs=0.03
    )


def test_clusters_match_brute_force_when_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "SLICE_LOAD", 4_000)
    # The base text is not in the corpus, and its variants' pairwise similarities fall on both
    # sides of the threshold.
    variants = [
        replace_random_words(generate_text(200, 0), 1 + seed % 7, seed)
        for seed in range(70)
    ]
    edit_chain = [generate_text(300, 1)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 4, seed))
    shared_passage = generate_text(60, 2)
    partial_overlaps = [
        f"{generate_text(90, seed)} {shared_passage}" for seed in range(10, 30)
    ]
    texts = [
        *variants,
        *edit_chain,
        *partial_overlaps,
        *[partial_overlaps[0]] * 3,
        "Two Words",
        "two  words",
        "two birds",
    ]

    expected = brute_force_duplicate_clusters(texts)
    marked = collect_sorted_by_doc_id(
        mark_near_duplicates(make_documents_df(spark, texts).repartition(3))
    )
    assert [row["class_id"] for row in marked] == expected
    assert [row["doc_id"] for row in marked if row["kept"]] == sorted(set(expected))
    assert 5 < len(set(expected[:70])) < 60
    assert len(set(expected[70:83])) == 1


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    long_text = generate_text(60_000, 3)
    rows = [
        (5, long_text),
        (4, replace_random_words(long_text, 300, 0)),
        (None, long_text),
        (7, None),
        (8, ""),
        (9, " \n"),
        *[(11, generate_text(40, 4))] * 3,
        (11, generate_text(40, 5)),
        (None, generate_text(40, 6)),
    ]
    ids, texts = zip(*rows)
    deduped = (
        drop_near_duplicates(make_documents_df(spark, texts, ids))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, deduped)) == Counter([rows[1], rows[3], *rows[8:]])


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 400)]
        + [(500, 500)]
    )
    with Workspace(spark, "test") as workspace:
        components_df = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), workspace
        )
        nodes_by_component = (
            components_df.toPandas().groupby("component").node.apply(sorted)
        )
    assert sorted(nodes_by_component) == [list(range(41)), list(range(100, 400))]
