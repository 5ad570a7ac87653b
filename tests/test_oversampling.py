from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from rarefind.queries import sampling
from rarefind.queries.inputs import CARD_FEATURE_COLUMNS
from tests.support import read_deduplicated_table, to_pandas, standardise

pytestmark = pytest.mark.usefixtures("many_partitions")


def brute_force_knn(matrix):
    """Return the indices and distances of each row's five nearest neighbours, excluding itself."""
    distances = np.array([np.linalg.norm(matrix - row, axis=1) for row in matrix])
    np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[:, : min(5, len(matrix) - 1)]
    return indices, np.take_along_axis(distances, indices, axis=1)


def make_clusters_with_dense_region_and_outliers():
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(900, 4)) + 12 * rng.integers(3, size=(900, 1))
    matrix[::3] = matrix[0]
    matrix[[1, 2]] = [[1e6, 0, 0, 0], [0, -1e3, 0, 0]]
    return matrix


def test_approx_minority_neighbours_are_close_to_exact_knn(spark, data_dir):
    exact = to_pandas(
        sampling.minority_neighbours(spark, data_dir), "txn_id", "neighbour_rank"
    )
    approx = to_pandas(
        sampling.approx_minority_neighbours(spark, data_dir), "txn_id", "neighbour_rank"
    )
    assert approx.txn_id.equals(exact.txn_id)
    kth_distance = exact.groupby("txn_id").distance.transform("max")
    assert (approx.distance <= kth_distance + 1e-9).mean() >= 0.9
    assert approx.distance.sum() <= 1.05 * exact.distance.sum()


def test_smote_balances_classes_by_interpolating_between_nearest_neighbours(
    spark, data_dir
):
    cards = read_deduplicated_table(data_dir, "card_txns", "txn_id")
    is_fraud = cards.class_label == 1
    fraud_features = standardise(cards[list(CARD_FEATURE_COLUMNS)])[is_fraud]
    fraud_ids = cards.txn_id[is_fraud]
    synthetic = to_pandas(sampling.smote_oversample(spark, data_dir))
    source_idx, neighbour_idx = map(
        fraud_ids.searchsorted, (synthetic.source_id, synthetic.neighbour_id)
    )

    assert len(synthetic) + is_fraud.sum() == (~is_fraud).sum()
    assert set(synthetic.class_label) == {1}
    assert len(set(source_idx)) == len(fraud_features)
    fraction_by_rank = (
        brute_force_knn(fraud_features)[0][source_idx] == neighbour_idx[:, None]
    ).mean(axis=0)
    assert fraction_by_rank.sum() == pytest.approx(1)
    assert fraction_by_rank == pytest.approx([0.2] * 5, abs=0.02)
    assert synthetic.gap.between(0, 1, inclusive="left").all()
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=0.02)
    interpolated = fraud_features[source_idx] + synthetic.gap.to_numpy()[:, None] * (
        fraud_features[neighbour_idx] - fraud_features[source_idx]
    )
    np.testing.assert_allclose(np.stack(synthetic.features), interpolated, atol=1e-9)
