"""Check physical plans for column pruning, predicate pushdown and unnecessary shuffles."""

from __future__ import annotations

import re

import pytest

from rarefind.models.published import load_published_model
from rarefind.operators.ordering import with_running_totals
from rarefind.operators.sampling import stratified_split
from rarefind.queries import anomalies, cleaning, evaluation
from rarefind.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_confusion_matrix_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(evaluation.confusion_matrix(spark, tiny_dir))
    assert (
        "struct<run_id:bigint,model:string,true_label:int,predicted_label:int>" in plan
    )
    assert "partial_count" in plan
    assert count_operators("Exchange", plan) == 1


def test_model_filter_is_pushed_down_to_scan(spark, tiny_dir, plan_of):
    assert "EqualTo(model,hybrid)" in plan_of(
        anomalies.anomaly_label_segments(spark, tiny_dir)
    )


def test_coerce_binary_target_prunes_memo_column(spark, tiny_dir, plan_of):
    assert "memo" not in plan_of(cleaning.coerce_binary_target(spark, tiny_dir))


def test_stratified_split_does_not_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id AS row_id", "int(id < 10) AS label")
    assert count_operators("Exchange", plan_of(stratified_split(df, 0.2, 42))) == 0


def test_alerts_do_not_shuffle_and_evaluate_each_ensemble_udf_once(
    spark, tiny_dir, plan_of
):
    scored_df = load_published_model(spark, tiny_dir).transform(
        read_table(spark, tiny_dir, "card_feed")
    )
    plan = plan_of(scored_df.filter("predicted_label = 1"))
    assert (
        count_operators("Exchange", plan),
        count_operators("ArrowEvalPython", plan),
    ) == (0, 2)


def test_running_totals_do_not_reshuffle_sorted_range_partitions(spark, plan_of):
    df = spark.range(100).selectExpr("id % 3 AS group", "id", "1 AS n")
    plan = plan_of(with_running_totals(df, ["group"], "id", ["n"]))
    assert (count_operators("Exchange", plan), count_operators("Sort", plan)) == (0, 0)
