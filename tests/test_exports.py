from __future__ import annotations

import json

import pytest

from rarefind.models.published import load_published_model
from rarefind.plans.scoring import score_table
from rarefind.queries import evaluation, scoring
from rarefind.sources.tables import read_table


def test_writes_one_valid_json_file_per_run_with_classification_report(
    spark, tiny_dir, tmp_path
):
    for _ in range(2):
        evaluation.metrics_json_report(spark, tiny_dir, str(tmp_path))
    for row in evaluation.classification_report(spark, tiny_dir).collect():
        (path,) = (tmp_path / f"metrics_summaries/run_id={row.run_id}").glob("*.json")
        report = json.loads(path.read_text(), parse_constant=pytest.fail)["models"][
            row.model
        ]
        assert "roc_auc" in report
        assert report["classification_report"][row.entry] == {
            name: row[name] for name in ("precision", "recall", "f1", "support")
        }


def test_rescoring_overwrites_scores_and_requires_all_feature_columns(
    spark, tiny_dir, tmp_path
):
    n_scores = scoring.batch_score_saved_model(spark, tiny_dir, str(tmp_path)).count()
    assert (
        scoring.batch_score_saved_model(spark, tiny_dir, str(tmp_path)).count()
        == n_scores
    )
    feed_df = read_table(spark, tiny_dir, "card_feed").drop("v7")
    with pytest.raises(KeyError, match="v7"):
        score_table(
            load_published_model(spark, tiny_dir), feed_df, ["txn_id"], str(tmp_path)
        )
