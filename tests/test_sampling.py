from __future__ import annotations

from collections import Counter

import pytest

from rarefind.operators.sampling import (
    capped_sample,
    allocate_test_counts,
    stratified_folds,
    stratified_split,
)
from rarefind.queries import sampling
from tests.support import read_deduplicated_table, to_pandas


def make_labelled_df(spark, negatives, positives):
    ids_df = spark.range(negatives + positives)
    return ids_df.selectExpr("id AS row_id", f"int(id >= {negatives}) label")


@pytest.mark.parametrize(
    ("sizes", "share", "expected"),
    [
        ((8, 2), 0.2, (2, 0)),
        ((7, 3), 0.2, (1, 1)),
        ((2, 2), 0.2, (1, 0)),
        ((948, 52), 0.2, (190, 10)),
        ((90, 10), 0.07, (6, 1)),
        ((98 * 10**11, 2 * 10**11 + 1), 0.2, (196 * 10**10 + 1, 4 * 10**10)),
    ],
)
def test_allocate_test_counts_uses_largest_remainder_method(sizes, share, expected):
    assert allocate_test_counts(dict(enumerate(sizes)), share) == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(("negatives", "positives"), [(2, 2), (9, 4), (200_000, 3001)])
def test_split_and_folds_have_exact_sizes(spark, negatives, positives):
    split_df = stratified_split(make_labelled_df(spark, negatives, positives), 0.2, 1)
    actual = to_pandas(stratified_folds(split_df, 3, 1))
    expected_test_counts = Counter(
        allocate_test_counts({0: negatives, 1: positives}, 0.2)
    )
    assert Counter(actual.label[actual.split == "test"]) == expected_test_counts
    expected_fold_counts = Counter(
        (int(i >= negatives), i % 3) for i in range(len(actual))
    )
    assert Counter(zip(actual.label, actual.fold)) == expected_fold_counts


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: stratified_split(df, 0.2, seed),
        lambda df, seed: stratified_folds(df, 3, seed),
        lambda df, seed: capped_sample(df, 100, seed),
    ],
    ids=["split", "folds", "sample"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    df = make_labelled_df(spark, 900, 100)
    baseline_rows = set(draw(df.coalesce(1), 42).collect())
    assert set(draw(df.repartition(7), 42).collect()) == baseline_rows
    assert set(draw(df, 43).collect()) != baseline_rows


@pytest.mark.parametrize(("negatives", "positives"), [(10, 1), (10, 0), (0, 0)])
def test_stratified_split_rejects_class_with_fewer_than_two_rows(
    spark, negatives, positives
):
    with pytest.raises(ValueError, match="fewer than two"):
        stratified_split(make_labelled_df(spark, negatives, positives), 0.2, 42)


def test_capped_sample_rejects_duplicate_row_ids_at_cutoff(spark):
    with pytest.raises(ValueError, match="row id repeats"):
        capped_sample(spark.range(10).selectExpr("1 AS row_id"), 5, 42)


@pytest.mark.parametrize(("n_rows", "cap"), [(0, 5), (5, 5), (3, 5), (6, 5), (6, 0)])
def test_capped_sample_has_exact_size(spark, n_rows, cap):
    assert capped_sample(make_labelled_df(spark, n_rows, 0), cap, 42).count() == min(
        n_rows, cap
    )


def test_card_samples_have_exact_sizes_and_are_uncorrelated_with_time_or_each_other(
    spark, data_dir
):
    cards = read_deduplicated_table(data_dir, "card_txns", "txn_id")
    is_early = cards.time_s < cards.time_s.median()
    is_test = (
        to_pandas(sampling.stratified_split(spark, data_dir), "txn_id").split == "test"
    )
    in_first_fold = (
        to_pandas(sampling.stratified_folds(spark, data_dir), "txn_id").fold == 0
    )
    is_sampled = cards.txn_id.isin(
        to_pandas(sampling.capped_sample(spark, data_dir)).txn_id
    )
    assert is_test.sum() == -(-len(cards) // 5)
    assert in_first_fold.sum() == -(-len(cards) // 3)
    assert is_sampled.sum() == 5000
    for left, right in [
        (is_test, is_early),
        (in_first_fold, is_test),
        (is_sampled, is_early),
    ]:
        assert abs(left.corr(right)) < 0.04
