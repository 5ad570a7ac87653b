from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from rarefind.functions.matrices import densify_features
from rarefind.models import categorical
from rarefind.models.preprocessor import Preprocessor
from rarefind.queries import features
from rarefind.queries.inputs import CARD_NUMERIC_COLUMNS, CARD_FEATURE_COLUMNS
from rarefind.runtime import create_local_df
from tests.support import (
    read_deduplicated_table,
    to_pandas,
    standardise,
    add_amount_features,
)


def collect_feature_matrix(df):
    return np.stack(to_pandas(df.select("id", "features"), "id").features)


def test_amount_features_match_known_values(spark):
    schema = "Time double, Amount double"
    train_df = create_local_df(
        spark, [(0, 10), (1800, 30), (3600, 0), (90000, 0), (7200, None)], schema
    )
    test_rows = [(86400, 40), (3700, 7), (7300, 5), (-1, 20), (None, -1)]
    preprocessor = Preprocessor.fit(train_df, ["Time", "Amount"])
    actual = to_pandas(
        preprocessor.transform(create_local_df(spark, test_rows, schema))
    )
    np.testing.assert_allclose(actual.amount_log, [*np.log([41, 8, 6, 21]), np.nan])
    np.testing.assert_allclose(actual.amount_to_median, [8, 1.4, 1, 4, -0.2])
    np.testing.assert_allclose(actual.hour, [0, 1, 2, 23, np.nan])
    np.testing.assert_allclose(actual.amount_hour_mean, [20, 0, 10, 10, 10])
    np.testing.assert_allclose(actual.amount_to_hour_mean, [2, 7, 0.5, 2, -0.1])
    np.testing.assert_allclose(
        np.stack(actual.features)[:, 1], (actual.Amount - 9) / np.sqrt(124)
    )


@pytest.mark.parametrize("broadcast_limit", [categorical.MAX_BROADCAST_BYTES, 0])
def test_handles_nulls_constant_columns_and_unseen_categories(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(categorical, "MAX_BROADCAST_BYTES", broadcast_limit)
    schema = "id int, x int, same double, none double, text string, blank string"
    train_rows = [
        (0, 1, 0.1, None, "b", None),
        (1, 3, 0.1, None, "a", None),
        (2, *[None] * 5),
    ]
    test_rows = [
        (0, 3, 0.1, 5.0, "b", "q"),
        (1, None, 1.1, None, "z", None),
        (2, 1, None, None, None, ""),
    ]
    columns = ["x", "same", "none", "text", "blank"]
    preprocessor = Preprocessor.fit(create_local_df(spark, train_rows, schema), columns)
    test_df = create_local_df(spark, test_rows, schema)
    z_score = np.sqrt(1.5)
    expected = [[z_score, 0, 0, 1], [0, 1, 0, 0], [-z_score, 0, 1, 0]]
    assert preprocessor.report_names(spark) == ["x", "same", "text_a", "text_b"]
    np.testing.assert_allclose(
        collect_feature_matrix(preprocessor.transform(test_df)), expected
    )
    np.testing.assert_allclose(
        collect_feature_matrix(
            densify_features(preprocessor.transform_sparse(test_df))
        ),
        expected,
    )


def test_special_column_names_and_types_round_trip_after_overwrite(spark, tmp_path):
    df = create_local_df(
        spark,
        [(i, Decimal(i), i > 1, dt.date(2025, 3, 1 + i % 2), "x") for i in range(4)],
        "id int, `till no.` decimal(5,2), `is ``ok``` boolean, `a.day` date, value string",
    )
    fitted = Preprocessor.fit(df, df.columns[1:])
    fitted.save(spark, str(tmp_path))
    Preprocessor.load(spark, str(tmp_path)).save(spark, str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    expected_names = [
        "till no.",
        "is `ok`",
        "a.day_2025-03-01",
        "a.day_2025-03-02",
        "value_x",
    ]
    assert loaded.report_names(spark) == expected_names
    expected = collect_feature_matrix(fitted.transform(df))
    np.testing.assert_array_equal(
        collect_feature_matrix(loaded.transform(df)), expected
    )


def test_invalid_input_raises_descriptive_errors(spark):
    df = spark.range(20).selectExpr(
        "id", "string(id) AS code", "double(NULL) AS none", "double('inf') * id AS big"
    )
    preprocessor = Preprocessor.fit(df, ["id", "code"])
    with pytest.raises(KeyError, match="lacks the columns.*code"):
        preprocessor.transform(df.drop("code"))
    with pytest.raises(ValueError, match="has a training value"):
        Preprocessor.fit(df, ["none"])
    with pytest.raises(ValueError, match="infinite"):
        Preprocessor.fit(df, ["big"])
    with pytest.raises(ValueError, match="Rename or drop.*Hour"):
        conflicting_df = df.selectExpr("id AS Amount", "id AS Time", "id AS Hour")
        Preprocessor.fit(conflicting_df, conflicting_df.columns)


def test_approx_medians_are_within_rank_error(spark, data_dir):
    cards = read_deduplicated_table(data_dir, "card_txns", "txn_id")
    feature_stats = features.approx_preprocessor_fit(spark, data_dir).collect()
    assert tuple(row.feature for row in feature_stats) == CARD_NUMERIC_COLUMNS
    for name, n_values, n_missing, fill_value, mean, std in feature_stats:
        non_null = cards[name].dropna()
        imputed = cards[name].fillna(fill_value)
        assert (n_values, n_missing) == (len(non_null), len(cards) - len(non_null))
        assert (
            max((non_null < fill_value).mean(), (non_null > fill_value).mean()) <= 0.501
        )
        assert (mean, std) == pytest.approx(
            (imputed.mean(), imputed.std(ddof=0)), rel=1e-9
        )


def test_pca_projection_matches_eigendecomposition(spark, data_dir):
    cards = read_deduplicated_table(data_dir, "card_txns", "txn_id")
    feed = read_deduplicated_table(data_dir, "card_feed", "delivery_id")
    train_features, feed_features = (
        add_amount_features(pdf[list(CARD_FEATURE_COLUMNS)], cards)
        for pdf in (cards, feed)
    )
    components = np.linalg.eigh(np.cov(standardise(train_features).T))[1][:, [-1, -2]]
    components *= np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])
    actual = to_pandas(features.pca_projection(spark, data_dir), "origin", "row_id")
    expected = (
        np.vstack(
            [standardise(train_features, feed_features), standardise(train_features)]
        )
        @ components
    )
    np.testing.assert_allclose(actual[["pc1", "pc2"]], expected, atol=1e-9)
    expected_labels = [None] * len(feed) + [
        ["Non-Fraud", "Fraud"][label] for label in cards.class_label
    ]
    assert actual.fraud_label.tolist() == expected_labels
