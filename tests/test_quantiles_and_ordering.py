from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarefind.operators import quantiles, sketches
from rarefind.operators.ordering import with_row_numbers, with_running_totals
from rarefind.operators.quantiles import summarize_columns
from rarefind.runtime import create_local_df
from tests.support import to_pandas


@pytest.fixture(scope="module")
def hard_columns():
    rng, n_rows = np.random.default_rng(1), 30_000
    return pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(n_rows),
            "half_and_half": np.arange(n_rows) % 2 * 1.0,
            "mostly_zero": np.where(rng.random(n_rows) < 0.499, rng.random(n_rows), 0),
            "sorted": np.arange(n_rows) ** 2.0,
            "sparse": np.where(np.arange(n_rows) < 4, np.arange(n_rows), np.nan),
            "constant": np.full(n_rows, 0.1),
            "empty": np.full(n_rows, np.nan),
        }
    )


@pytest.mark.parametrize("max_collected", [quantiles.MAX_COLLECTED_VALUES, 2])
@pytest.mark.parametrize("share", [0.0, 0.5, 0.98, 1.0])
def test_quantiles_are_exact_after_any_number_of_passes(
    spark, monkeypatch, hard_columns, share, max_collected
):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_VALUES", max_collected)
    schema = ", ".join(f"{name} double" for name in hard_columns)
    df = create_local_df(spark, hard_columns.itertuples(index=False), schema)
    summaries = summarize_columns(df, df.columns, share)
    actual = {name: summary.quantile for name, summary in summaries.items()}
    assert actual == pytest.approx(
        hard_columns.quantile(share).dropna().to_dict(), rel=1e-12
    )


@pytest.mark.usefixtures("many_partitions")
def test_approx_quantiles_are_within_rank_error_after_multilevel_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", 3)
    values = np.random.default_rng(2).exponential(size=300_000)
    df = create_local_df(spark, zip(values), "x double").repartitionByRange(
        20, F.col("x") % 0.5
    )
    for probability in (0.02, 0.5):
        summary = summarize_columns(df, ["x"], probability, rank_error=0.005)["x"]
        assert (values < summary.quantile).mean() == pytest.approx(
            probability, abs=0.005
        )
        assert (summary.mean, summary.variance) == pytest.approx(
            (values.mean(), values.var())
        )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.none() | st.integers(-3, 3) | st.floats(-1e9, 1e9), max_size=12)
)
def test_median_of_small_columns_matches_numpy(spark, values):
    non_null = [value for value in values if value is not None]
    summaries = summarize_columns(
        create_local_df(spark, zip(values), "x double"), ["x"]
    )
    assert list(summaries) == (["x"] if non_null else [])
    if non_null:
        assert summaries["x"].quantile == pytest.approx(np.median(non_null))
        assert summaries["x"].n_missing == len(values) - len(non_null)


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_handle_skewed_and_null_group_keys(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 400 END AS group",
        "id",
        "id % 7 AS n",
    )
    actual = to_pandas(with_running_totals(df, ["group"], F.desc("id"), ["n"]), "id")[
        ::-1
    ]
    groups = actual.groupby("group", dropna=False).n
    assert len(actual) == 3000
    assert actual.running_n.equals(groups.cumsum())
    assert actual.total_n.equals(groups.transform("sum"))


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive(spark):
    df = spark.range(500).selectExpr("md5(string(id)) AS text")
    assert to_pandas(
        with_row_numbers(df, [], "text", "place"), "text"
    ).place.tolist() == list(range(500))


def test_running_totals_accumulate_across_batches_and_treat_nulls_as_zero(spark):
    df = spark.range(25_000).selectExpr("id", "int(nullif(id % 3, 0)) AS n")
    actual = to_pandas(with_running_totals(df, [], "id", ["n"]), "id")
    assert actual.running_n.tolist() == np.cumsum(np.arange(25_000) % 3).tolist()
    assert with_running_totals(df.limit(0), [], "id", ["n"]).count() == 0


@pytest.mark.usefixtures("many_partitions")
def test_grouped_row_numbers_are_correct_when_offsets_cannot_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("rarefind.runtime.MAX_BROADCAST_BYTES", -1)
    df = spark.range(900).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 50), 1) AS group", "id"
    )
    actual = to_pandas(with_row_numbers(df, ["group"], "id", "place"), "id")
    assert (
        actual.place.tolist()
        == actual.groupby("group", dropna=False).cumcount().tolist()
    )
