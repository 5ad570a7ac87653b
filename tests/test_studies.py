"""Tests for tuning, the seed study, error analysis and resumable training, using small models."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from rarefind.models.boosting import BoostingParams
from rarefind.plans.error_analysis import analyze_errors
from rarefind.plans.settings import Settings
from rarefind.sources.datasets import DataSource
from tests.support import read_deduplicated_table, read_csv_folder

pytestmark = pytest.mark.slow

SMALL_SETTINGS = Settings(classifier=BoostingParams(16, 3, 0.3), isolation_trees=30)


@pytest.fixture(scope="module")
def cards(data_dir):
    return read_deduplicated_table(data_dir, "card_txns", "txn_id")


def test_error_analysis_counts_outcomes_without_numeric_features(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "id", "string(id % 5) AS shop", "id % 5 = 0 AS Class"
    )
    df.createOrReplaceTempView("visits")
    source = DataSource("visits", id_column="id", format="table")
    assert analyze_errors(spark, source, str(tmp_path), SMALL_SETTINGS).isEmpty()
    counts = read_csv_folder(tmp_path / "error_outcome_counts")
    assert dict(zip(counts.outcome, counts.n_rows)) == {"TN": 16, "TP": 4}
