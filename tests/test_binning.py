from __future__ import annotations

import numpy as np
import pytest

from rarefind.functions.matrices import FeatureBatch
from rarefind.models.binning import Binning
from tests.support import make_features_df


def test_bin_edges_reflect_all_rows_regardless_of_partitioning(spark):
    rng, n_rows = np.random.default_rng(0), 60_000
    matrix = np.zeros((n_rows, 4))
    matrix[:, 0] = rng.standard_t(2, n_rows)
    matrix[:, 1] = 1e9 + rng.random(n_rows)
    matrix[:400, 2] = rng.normal(size=400)
    matrix[:3, 3] = [-0.0, 5, 7]
    df = make_features_df(spark, matrix)
    coalesced = Binning.fit(df.coalesce(1))
    repartitioned = Binning.fit(df.repartition(7))
    assert list(map(list, coalesced.edges)) == list(map(list, repartitioned.edges))

    bins = coalesced.bins(FeatureBatch.of_columns(matrix.T)).dense()
    for continuous_bins in bins[:2]:
        np.testing.assert_allclose(
            np.bincount(continuous_bins, minlength=256), n_rows / 256, rtol=0.3
        )
    assert len(set(bins[2, :400])) > 250
    assert bins[2, -1] not in bins[2, :400]
    assert coalesced.edges[3].tolist() == [5, 7]
