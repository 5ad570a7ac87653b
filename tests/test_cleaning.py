from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefind.operators.balance import ClassCounts
from rarefind.operators.cleaning import (
    parse_binary_label,
    infer_column_roles,
    deduplicate_with_counts,
    row_fingerprint,
)
from rarefind.operators.profiling import estimate_encoding_width
from rarefind.queries.cleaning import approx_encoding_width
from rarefind.queries.inputs import PAYMENT_CATEGORICAL_COLUMNS
from rarefind.runtime import create_local_df
from rarefind.sources.tables import read_table
from tests.support import to_pandas


def collect_checked_labels(spark, values, data_type):
    df = create_local_df(spark, zip(values), f"target {data_type}")
    return [row.label for row in df.select(parse_binary_label(df, "target")).collect()]


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        ([" Fraud ", "LEGIT", "\tyes", "\u00a00\u3000"], "string"),
        ([True, False, True, False], "boolean"),
        ([1.0, 0.0, 1.0, -0.0], "double"),
        ([1, 0, 1, 0], "tinyint"),
    ],
)
def test_parses_binary_targets_of_any_type(spark, values, data_type):
    assert collect_checked_labels(spark, values, data_type) == [1, 0, 1, 0]


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        (["yes", "maybe"], "string"),
        (["yes", None], "string"),
        (["non fraud"], "string"),
        ([0, 2], "int"),
        ([-1, 1], "int"),
        ([0.5], "double"),
        ([float("nan")], "double"),
        ([True, None], "boolean"),
    ],
)
def test_non_binary_target_value_raises(spark, values, data_type):
    with pytest.raises(ValueError, match="not binary"):
        collect_checked_labels(spark, values, data_type)


def test_missing_target_column_raises(spark):
    with pytest.raises(KeyError, match="Class"):
        parse_binary_label(spark.range(3), "Class")


def test_deduplication_treats_null_and_nan_as_equal(spark):
    df = create_local_df(
        spark, [(1, None), (1, float("nan")), (2, None)], "id int, `a.b` double"
    )
    assert sorted(map(tuple, deduplicate_with_counts(df).collect())) == [
        (1, None, 2),
        (2, None, 1),
    ]


def test_fingerprints_distinguish_near_duplicates_and_ignore_column_order(spark):
    noon = dt.datetime(2025, 3, 3, 12)
    later = noon.replace(microsecond=1)
    df = create_local_df(
        spark,
        [("1", None, noon), (None, "1", noon), ("1", "", noon), ("1", "", later)],
        "a string, b string, at timestamp_ntz",
    )
    fingerprints = df.select(
        row_fingerprint(["a", "b", "at"]), row_fingerprint(["at", "b", "a"])
    ).collect()
    assert len({original for original, _ in fingerprints}) == 4
    assert all(original == reordered for original, reordered in fingerprints)


def test_infers_column_roles_from_data_types():
    schema = StructType.fromDDL(
        "a decimal(9,2), b boolean, c date, d string, e array<int>"
    )
    assert infer_column_roles(schema, ["a", "b", "c", "d"]) == (["a", "b"], ["c", "d"])
    with pytest.raises(TypeError, match="cannot be a feature"):
        infer_column_roles(schema, ["e"])


def test_class_weights_for_imbalanced_labels(spark):
    df = create_local_df(spark, zip([0] * 8 + [1] * 2), "label int")
    label = F.col("label")
    counts = ClassCounts.of(df)
    weights_df = df.select(
        label, counts.balanced_weight(label), counts.boosting_weight(label)
    )
    assert set(map(tuple, weights_df.collect())) == {(0, 0.625, 1.0), (1, 2.5, 4.0)}


def test_encoding_width_approximates_distinct_count(spark, data_dir):
    payments = to_pandas(read_table(spark, data_dir, "payments"))
    widths = approx_encoding_width(spark, data_dir).collect()
    assert {row.source_column for row in widths} == {
        *PAYMENT_CATEGORICAL_COLUMNS,
        "memo",
    }
    for column, n_values, n_indicators in widths:
        assert n_values == payments[column].count()
        assert n_indicators == pytest.approx(
            payments[column].nunique(), rel=0.05, abs=1
        )


def test_encoding_width_counts_empty_strings_but_not_nulls_or_duplicates(spark):
    ids_df = spark.range(40_000)
    df = ids_df.selectExpr("string(id) AS many", "'' AS blank", "string(NULL) AS none")

    def collect_widths(input_df):
        return {
            name: width
            for name, _, width in estimate_encoding_width(
                input_df, input_df.columns
            ).collect()
        }

    baseline = collect_widths(df)
    assert (baseline["blank"], baseline["none"]) == (1, 0)
    assert collect_widths(df.union(df).repartition(3)) == baseline
