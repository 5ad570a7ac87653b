from __future__ import annotations

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from rarefind.queries import scoring
from rarefind.queries.inputs import load_labelled_cards
from tests.support import (
    read_deduplicated_table,
    make_features_df,
    to_pandas,
    margins,
    make_nonlinear_dataset,
)

MATRIX, LABELS = make_nonlinear_dataset(1500)
FEATURE_NAMES = list("abcdef")


@pytest.fixture(scope="module")
def rows(spark):
    return make_features_df(spark, MATRIX, LABELS)


def brute_force_shapley_values(trees, row):
    def expected_output(tree, node, coalition):
        if node.is_leaf:
            return node.leaf_value
        children = tree[node.left], tree[node.right]
        if node.slot in coalition:
            return expected_output(
                tree, children[int(row[node.slot] >= node.threshold)], coalition
            )
        return (
            sum(
                child.cover * expected_output(tree, child, coalition)
                for child in children
            )
            / node.cover
        )

    @cache
    def coalition_value(coalition):
        return sum(expected_output(tree, tree[0], coalition) for tree in trees)

    n = len(row)
    return coalition_value(frozenset()), [
        sum(
            (
                coalition_value(frozenset({slot, *subset}))
                - coalition_value(frozenset(subset))
            )
            / (n * comb(n - 1, size))
            for size in range(n)
            for subset in combinations(set(range(n)) - {slot}, size)
        )
        for slot in range(n)
    ]


def test_shapley_values_sum_to_margin_and_determine_alert_reasons(spark, data_dir):
    shap_values = to_pandas(scoring.shapley_values(spark, data_dir))
    scores = to_pandas(scoring.batch_score_saved_model(spark, data_dir), "delivery_id")
    margin = (
        shap_values.groupby("delivery_id").contribution.sum()
        + shap_values.base_value[0]
    )
    assert len(shap_values) == 33 * len(scores)
    np.testing.assert_allclose(1 / (1 + np.exp(-margin)), scores.predicted_probability)

    feed = read_deduplicated_table(data_dir, "card_feed", "delivery_id")
    latest = feed.sort_values(["received_at", "delivery_id"]).groupby("txn_id").tail(1)
    alerts = scores[
        scores.delivery_id.isin(latest.delivery_id) & (scores.predicted_label == 1)
    ]
    ranked = alerts.merge(shap_values).sort_values(
        ["txn_id", "contribution"], ascending=[True, False]
    )
    actual = to_pandas(scoring.alert_reasons(spark, data_dir), "txn_id", "reason_rank")
    assert actual.pop("reason_rank").tolist() == [1, 2, 3] * len(alerts)
    expected = ranked.groupby("txn_id").head(3)[actual.columns].reset_index(drop=True)
    pd.testing.assert_frame_equal(actual, expected)


def test_card_permutation_importance_covers_every_feature(spark, tiny_dir):
    importances = to_pandas(scoring.permutation_importance(spark, tiny_dir), "feature")
    gains = to_pandas(scoring.gain_importance(spark, tiny_dir), "feature")
    assert importances.feature.equals(gains.feature)
    assert importances.base_pr_auc.nunique() == 1
    assert importances.importance_mean.max() > 0
    assert not importances.importance_mean[gains.n_splits == 0].any()
