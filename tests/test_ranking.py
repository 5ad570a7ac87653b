from __future__ import annotations

import numpy as np
import pytest

from rarefind.operators.ranking import approx_ranking_metrics, ranking_metrics
from rarefind.queries import evaluation
from rarefind.runtime import create_local_df
from tests.support import to_pandas

SCHEMA = "name string, true_label int, predicted_probability double"

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("measure", [ranking_metrics, approx_ranking_metrics])
def test_pr_auc_and_roc_auc_match_known_values(spark, measure):
    cases = {
        "plain": ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 5 / 6, 0.75),
        "ties": ([1, 0, 1, 0, 1, 0], [0.9, 0.9, 0.5, 0.5, 0.2, 0.1], 8 / 15, 5 / 9),
        "only frauds": ([1, 1], [0.0, 1.0], 1.0, None),
        None: ([0, 0], [0.2, 0.3], 0.0, None),
    }
    rows = [(name, *row) for name, case in cases.items() for row in zip(*case[:2])]
    predictions_df = create_local_df(spark, rows, SCHEMA)
    metrics = measure(predictions_df, ["name"]).collect()
    actual = {row.name: (row.pr_auc, row.roc_auc) for row in metrics}
    assert actual == {name: pytest.approx(case[2:]) for name, case in cases.items()}


def test_approx_metrics_are_close_to_exact_for_imbalanced_labels_and_skewed_scores(
    spark,
):
    distributions = {
        "common": ("id % 3 = 0", "(u + true_label * v) / 2"),
        "rare": ("id % 20000 = 0", "if(true_label = 1, 1 - u / 5000, u)"),
        "near one": ("id % 5 = 0", "1 - 1e-10 * u * (1 - true_label * v)"),
        "near zero": ("id % 5 = 0", "pow(10, -300 * u * (1 - true_label * v))"),
        "one tie": ("id % 4 = 0", "if(true_label = 1, u, 0.9995)"),
    }
    random_df = spark.range(100_000).selectExpr("id", "rand(1) AS u", "rand(2) AS v")
    predictions_df = create_local_df(spark, [], SCHEMA)
    for name, (label_expr, score_expr) in distributions.items():
        case_df = random_df.selectExpr(
            f"'{name}'", f"int({label_expr}) true_label", score_expr
        )
        predictions_df = predictions_df.union(case_df)
    exact = to_pandas(ranking_metrics(predictions_df, ["name"]), "name").set_index(
        "name"
    )
    approx = to_pandas(
        approx_ranking_metrics(predictions_df, ["name"]), "name"
    ).set_index("name")
    np.testing.assert_allclose(approx, exact, rtol=0, atol=0.002)


def test_approx_metrics_are_close_to_exact_for_saved_runs(spark, data_dir):
    exact = to_pandas(evaluation.model_metrics(spark, data_dir), "run_id", "model")
    approx = to_pandas(
        evaluation.approx_ranking_metrics(spark, data_dir), "run_id", "model"
    )
    columns = ["n_rows", "n_frauds", "pr_auc", "roc_auc"]
    np.testing.assert_allclose(approx[columns], exact[columns], rtol=0, atol=0.005)
