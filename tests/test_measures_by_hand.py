"""Check evaluation metrics against hand-computed values for six synthetic predictions."""

from __future__ import annotations

import pytest

from rarefind.explain.gain import gain_importance
from rarefind.models.boosting import BoostedTrees
from rarefind.models.trees import Node
from rarefind.queries import errors, evaluation
from rarefind.runtime import create_local_df
from rarefind.sources.tables import SCHEMAS, table_path

LABELS = [1, 0, 1, 0, 1, 0]
SCORES = [0.92, 0.81, 0.81, 0.5, 0.32, 0.12]
MERCHANT_IDS = [7, 7, 7, 7, 8, 8]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    rows = [
        (1, "hybrid", txn_id, label, int(score > 0.5), score, 0.4, 0)
        for txn_id, (label, score) in enumerate(zip(LABELS, SCORES))
    ]
    predictions_df = create_local_df(spark, rows, SCHEMAS["saved_predictions"])
    predictions_df.write.parquet(table_path(data_dir, "saved_predictions"))
    card_txns_df = create_local_df(
        spark, enumerate(MERCHANT_IDS), "txn_id bigint, merchant_id bigint"
    )
    card_txns_df.write.parquet(table_path(data_dir, "card_txns"))
    return data_dir


def test_threshold_sweep(spark, folder):
    sweep = {
        round(row.threshold, 2): row
        for row in evaluation.threshold_sweep(spark, folder).collect()
    }
    expected = {
        0.1: (1 / 2, 1, 2 / 3),
        0.5: (1 / 2, 2 / 3, 4 / 7),
        0.85: (1, 1 / 3, 1 / 2),
        0.95: (0, 0, 0),
    }
    for threshold, metrics in expected.items():
        row = sweep[threshold]
        assert (row.precision, row.recall, row.f1) == pytest.approx(metrics)


def test_pr_curve_and_best_f1_threshold(spark, folder):
    curve = evaluation.pr_curve(spark, folder).collect()
    assert {row.threshold: (row.precision, row.recall) for row in curve} == {
        None: (1, 0),
        0.92: (1, 1 / 3),
        0.81: (2 / 3, 2 / 3),
        0.5: (2 / 4, 2 / 3),
        0.32: (3 / 5, 1),
        0.12: (3 / 6, 1),
    }
    (best,) = evaluation.best_f1_threshold(spark, folder).collect()
    assert (best.threshold, best.f1) == pytest.approx((0.32, 3 / 4))


def test_classification_report(spark, folder):
    report = evaluation.classification_report(spark, folder).collect()
    assert sorted(row.support for row in report) == [3, 3, 6, 6]
    for row in report:
        assert (row.precision, row.recall, row.f1) == pytest.approx((2 / 3,) * 3)


def test_score_histogram_counts_score_at_threshold_as_positive(spark, folder):
    non_empty_bins_df = errors.score_histogram(spark, folder).filter("n_rows > 0")
    assert sorted(non_empty_bins_df.select("outcome", "bin", "n_rows").collect()) == [
        ("False Negative", 15, 1),
        ("False Positive", 0, 1),
        ("False Positive", 29, 1),
        ("True Negative", 15, 1),
        ("True Positive", 0, 1),
        ("True Positive", 29, 1),
    ]


def test_metrics_by_merchant(spark, folder):
    first, second = (
        evaluation.metrics_by_merchant(spark, folder).sort("merchant_id").collect()
    )
    assert (first.pr_auc, first.roc_auc) == pytest.approx(((1 + 2 / 3) / 2, 3.5 / 4))
    assert (second.pr_auc, second.roc_auc) == (1, 1)


def test_gain_importance(spark):
    def make_stump(slot: int, gain: float) -> list[Node]:
        return [
            Node(0, 2.0, gain=gain, slot=slot, left=1, right=2),
            Node(1, 1.0),
            Node(1, 1.0),
        ]

    model = BoostedTrees(
        [make_stump(2, 1.0), make_stump(2, 5.0), make_stump(0, 3.0), make_stump(3, 4.0)]
    )
    ranked_df = gain_importance(model.split_gains(spark), list("abcd"), top=2).sort(
        "importance_rank"
    )
    assert ranked_df.collect() == [
        ("d", 1, 0.4, 1, True),
        ("a", 1, 0.3, 2, True),
        ("c", 2, 0.3, 3, False),
        ("b", 0, 0.0, 4, False),
    ]
