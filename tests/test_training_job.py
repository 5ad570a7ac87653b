"""Tests for the training job and the downstream jobs that read its output, using small models."""

from __future__ import annotations

import csv
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from rarefind.cli import main
from rarefind.models.boosting import BoostingParams
from rarefind.models.fraud_model import FraudModel
from rarefind.plans.settings import Settings
from rarefind.queries.inputs import (
    payment_source,
)
from rarefind.sources.tables import read_table
from tests.support import (
    to_pandas,
    make_nonlinear_dataset,
    read_csv_folder,
)

pytestmark = pytest.mark.slow

SMALL_SETTINGS = Settings(
    classifier=BoostingParams(n_estimators=20, max_depth=3, learning_rate=0.3),
    isolation_trees=30,
)


def read_predictions(output_dir, model):
    return read_csv_folder(output_dir / f"predictions/model={model}")


def test_cli_trains_and_scores_arbitrary_csv_and_overwrites_output_on_rerun(
    spark, tmp_path, capsys
):
    matrix, labels = make_nonlinear_dataset(600)
    input_pdf = pd.DataFrame(
        matrix, columns=["a.b", "till no", "Amount", "Time", "x`y", "ref.no"]
    )
    input_pdf = input_pdf.assign(
        code=np.resize(["007", "x"], 600), Verdict=np.where(labels, "yes", "No")
    )
    input_pdf.to_csv(tmp_path / "old.csv", index=False)
    input_pdf[:10:2].drop(columns="Verdict").to_csv(tmp_path / "new.csv", index=False)
    common_args = ["--output-dir", str(tmp_path), "--keep-columns", "ref.no"]

    model_path = str(tmp_path / "models/hybrid")
    for classifier, kind, importance_column in (
        ("boosting", "boosted_trees", "mean_abs_shap"),
        ("forest", "random_forest", "importance_mean"),
    ):
        previous_part_files = set(tmp_path.rglob("part-*"))
        options = f"--target Verdict --drop-columns Time --n-estimators 8 --classifier {classifier}"
        main(
            [
                "train",
                "--data",
                str(tmp_path / "old.csv"),
                *common_args,
                *options.split(),
            ]
        )
        assert "hybrid" in capsys.readouterr().out
        explanation = read_csv_folder(tmp_path / "tables/hybrid_explanation")
        assert (
            "code_007" in set(explanation.feature) and importance_column in explanation
        )
        assert (tmp_path / f"models/hybrid/classifier/kind={kind}").exists()

        main(
            [
                "score",
                "--data",
                str(tmp_path / "new.csv"),
                "--model",
                model_path,
                *common_args,
            ]
        )
        expected_df = FraudModel.load(spark, model_path).transform(
            spark.createDataFrame(input_pdf[:10:2])
        )
        scores = pd.read_parquet(tmp_path / "scores").predicted_probability
        assert sorted(scores) == sorted(to_pandas(expected_df).predicted_probability)
        assert not previous_part_files & set(tmp_path.rglob("part-*"))
