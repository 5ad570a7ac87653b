from __future__ import annotations

import gc
import pickle
import threading
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from rarefind.functions.matrices import FeatureBatch
from rarefind.models.boosting import (
    BoostingParams,
    TrainingSet,
)
from rarefind.models.boosting.histograms import (
    Block,
    LevelRequest,
    TreeContext,
    compute_histograms,
)
from tests.support import make_features_df, margins, make_nonlinear_dataset

MATRIX, LABELS = make_nonlinear_dataset(1500)
SMALL_PARAMS = BoostingParams(n_estimators=6, max_depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.of(make_features_df(spark, MATRIX, LABELS))


def brute_force_best_gain(matrix, gradients, hessians, params):
    """Return the highest split gain over all features and thresholds, or 0 if none is positive."""

    def score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.reg_lambda)

    left_masks = (
        column < value for column in matrix.T for value in np.unique(column)[1:]
    )
    gains = [
        score(left) + score(~left) - score(slice(None))
        for left in left_masks
        if min(hessians[left].sum(), hessians[~left].sum()) >= params.min_child_weight
    ]
    return max([0.0, *gains])


@pytest.mark.parametrize("n_rows", [50, 20_000])
@pytest.mark.parametrize("share", [0.3, 0.9, 1.0])
@pytest.mark.parametrize("n_nodes", [1, 2])
@pytest.mark.parametrize("fits_double", [True, False])
def test_histograms_match_reference_counts(n_rows, share, n_nodes, fits_double):
    rng = np.random.default_rng(0)
    numeric_bins = rng.integers(0, 200, (2, n_rows), np.uint8)
    one_hot_slots = rng.choice([-1, 1, 2], (1, n_rows))
    is_fraud = rng.random(n_rows) < 0.2
    draws = rng.integers(0, 2**32, n_rows, np.uint32)
    bin_offsets = np.array([0, 200, 202, 204, 404])
    bins = FeatureBatch(numeric_bins, one_hot_slots, range(1, 3))
    block = Block(bins, is_fraud, draws, bin_offsets, {0: np.zeros(n_rows)})
    context = TreeContext(
        np.array([0, 3]), 1, int(share * 2**32) - 1, 1.0, 0.25, fits_double
    )
    splits = 1 if n_nodes == 1 else (0, 80, 1, 2)
    ((_, histogram),) = compute_histograms(
        {0: LevelRequest(context, [], splits, n_nodes)}, [block]
    )

    expected = np.zeros((2, n_nodes * 404 + 1), np.int64)
    for row_idx in np.flatnonzero(draws <= context.last_sampled):
        first_feature_bin, last_feature_bin = numeric_bins[:, row_idx].tolist()
        bin_indices = [
            first_feature_bin,
            204 + last_feature_bin,
            *(bin_offsets[slot] + 1 for slot in one_hot_slots[:, row_idx] if slot >= 0),
        ]
        node_offset = 404 * (n_nodes == 2 and first_feature_bin >= 80)
        for bin_idx in [-1, *(node_offset + bin_idx for bin_idx in bin_indices)]:
            expected[:, bin_idx] += (-2 if is_fraud[row_idx] else 2, 1)
    np.testing.assert_array_equal(histogram.dense(), expected)


@pytest.mark.parametrize(
    "change",
    [{"n_estimators": 0}, {"subsample": 1.1}, {"reg_lambda": -1}, {"max_depth": 25}],
)
def test_rejects_invalid_params(change):
    with pytest.raises(ValueError):
        BoostingParams(**change)
