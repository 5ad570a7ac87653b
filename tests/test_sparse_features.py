"""Sparse one-hot features must match dense results and scale to high-cardinality columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from rarefind.functions.matrices import densify_features
from rarefind.models.boosting import BoostingParams
from rarefind.models.fraud_model import FraudModel
from rarefind.models.isolation import IsolationForest, with_anomaly_features
from rarefind.models.logistic import LogisticBaseline
from rarefind.models.preprocessor import Preprocessor
from rarefind.plans.scoring import score_table
from rarefind.plans.settings import Settings
from rarefind.plans.training import train_and_evaluate
from rarefind.runtime import materialize
from rarefind.sources.datasets import DataSource
from tests.support import to_pandas, read_csv_folder


@pytest.fixture(scope="module")
def sparse(spark):
    raw_df = spark.range(900, numPartitions=2).selectExpr(
        "id AS row_id",
        "sin(id) AS x",
        "string(id % 3) AS channel",
        "string(id * id % 149) AS shop",
        "int(id * id % 149 < 9 OR sin(id) > 0.95 AND id % 3 = 0) AS label",
    )
    preprocessor_without_one_shop = Preprocessor.fit(
        raw_df.where("shop <> '16'"), ["x", "channel", "shop"]
    )
    features_df = preprocessor_without_one_shop.transform_sparse(raw_df)
    return materialize(
        with_anomaly_features(
            IsolationForest.fit(features_df, 42, 5).transform(features_df)
        )
    )


def test_logistic_baseline_scores_match_for_sparse_and_dense_features(sparse):
    sparse_scored_df, dense_scored_df = (
        LogisticBaseline.fit(df).transform(df)
        for df in (sparse, densify_features(sparse))
    )
    scores = (
        to_pandas(df, "row_id").predicted_probability
        for df in (sparse_scored_df, dense_scored_df)
    )
    np.testing.assert_allclose(*scores, atol=1e-5)


@pytest.mark.slow
def test_training_job_handles_high_cardinality_and_conflicting_column_names(
    spark, tmp_path
):
    conflicting_names = [
        "label",
        "Split",
        "copies",
        "features",
        "hour",
        "_value",
        "predicted_label",
    ]
    raw_df = spark.range(27_000).selectExpr(
        "id",
        "double(id % 90) AS Amount",
        "id * 77 AS Time",
        *(f"hash(id, '{name}') AS {name}" for name in conflicting_names),
        "if(id % 30 = 0, 'stolen', string(id)) AS outcome",
        "id % 30 = 0 AS Class",
    )
    raw_df.write.parquet(path := str(tmp_path / "rows.parquet"))
    settings = Settings(classifier=BoostingParams(4, 2, 0.5), isolation_trees=10)
    run = train_and_evaluate(
        spark, DataSource(path, id_column="id"), str(tmp_path), settings
    )
    assert run.prepared.preprocessor.width > 20_000
    assert to_pandas(run.metrics).f1.tolist() == [1, 1, 1]

    for table in ("hybrid_feature_importance", "hybrid_explanation"):
        ranked_features = read_csv_folder(tmp_path / "tables" / table).feature
        assert len(ranked_features) == run.prepared.preprocessor.width + 2
        assert ranked_features[0] == "outcome_stolen"
        assert set(conflicting_names) <= set(ranked_features)
        assert (ranked_features == "hour").sum() == 2
    assert len(read_csv_folder(tmp_path / "tables/projection")) == 5_400

    model = FraudModel.load(spark, str(tmp_path / "models/hybrid"))
    scores = to_pandas(score_table(model, raw_df.limit(90), [], str(tmp_path)), "id")
    assert scores.predicted_label.tolist() == scores.Class.tolist()
    passthrough_pdf = scores.iloc[:, : len(raw_df.columns)].set_axis(
        raw_df.columns, axis=1
    )
    pd.testing.assert_frame_equal(passthrough_pdf, to_pandas(raw_df.limit(90), "id"))
