from __future__ import annotations

import numpy as np
import pytest
from rarefind.models.forest import ForestParams, model, splits
from rarefind.models.forest.splits import find_best_split, count_bins
from tests.support import make_nonlinear_dataset

MATRIX, LABELS = make_nonlinear_dataset(1200)


@pytest.fixture(params=[model.MAX_BROADCAST_NODES, -1], ids=["broadcast", "join"])
def either_way_of_scoring(request, monkeypatch):
    monkeypatch.setattr(model, "MAX_BROADCAST_NODES", request.param)
    monkeypatch.setattr(model, "TREES_PER_WAVE", 12)


def test_best_split_minimizes_weighted_gini_impurity():
    rng = np.random.default_rng(7)
    bins = rng.integers(9, size=(3, 60), dtype=np.uint8)
    is_fraud = rng.random(60) < 0.3
    bootstrap_counts = rng.integers(1, 4, size=60)
    weights = bootstrap_counts * np.where(is_fraud, 5.0, 2.0)

    def impurity(left):
        child_stats = [
            (weights[mask].sum(), np.average(is_fraud[mask], weights=weights[mask]))
            for mask in (left, ~left)
        ]
        return sum(
            weight * fraud_rate * (1 - fraud_rate) for weight, fraud_rate in child_stats
        )

    left_masks = [
        feature_bins < value
        for feature_bins in bins
        for value in range(9)
        if 8 <= (feature_bins < value).sum() <= 52
    ]
    counts = count_bins(bins, is_fraud, bootstrap_counts)
    params = ForestParams(min_leaf_rows=8)
    split = find_best_split(counts, np.arange(3), (2.0, 5.0), params)
    left = bins[split.slot] < split.first_right_bin
    assert impurity(left) == pytest.approx(min(map(impurity, left_masks)))
    assert split.left == (
        bootstrap_counts[left & ~is_fraud].sum(),
        bootstrap_counts[left & is_fraud].sum(),
        left.sum(),
    )


def test_large_node_bin_counts_skip_sorting_and_match_sort_based_counts(monkeypatch):
    rng = np.random.default_rng(8)
    bins = rng.integers(256, size=(4, 3000), dtype=np.uint8)
    is_fraud, bootstrap_counts = rng.integers(
        [0, 1], [2, 13], size=(3000, 2), dtype=np.uint8
    ).T
    node_ids = rng.integers(3, size=3000)
    with monkeypatch.context() as patch:
        patch.setattr(np, "sort", lambda *_: pytest.fail("The rows were sorted."))
        counts = count_bins(bins, is_fraud, bootstrap_counts, node_ids)
    monkeypatch.setattr(splits, "_ROWS_WORTH_A_TABLE", 10**6)
    np.testing.assert_array_equal(
        counts, count_bins(bins, is_fraud, bootstrap_counts, node_ids)
    )
