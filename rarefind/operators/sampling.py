"""Exact-size random splits, folds and samples that avoid shuffling the rows.

Each row gets a seeded random value derived from its unique ``row_id``. A few histogram passes, each
resolving twelve bits (radix selection), find the cut-offs that give the requested sizes. Rows are
then assigned by comparison with those cut-offs. Results are independent of input order and
partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefind.functions.draws import RANDOM_BITS, seeded_random_int

_BITS_PER_PASS = 12

StratumSizes = Mapping[int, int]


def stratified_split(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add ``split``: 'test' for ``ceil(test_fraction * n)`` random rows and 'train' for the rest.

    The split is stratified by ``label``; see ``allocate_test_counts``.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )

    def get_boundaries(sizes: StratumSizes) -> dict[int, list[int]]:
        return {
            label: [count]
            for label, count in allocate_test_counts(sizes, test_fraction).items()
        }

    split_idx = _assign_random_split(
        df, F.col("label"), seeded_random_int(seed, "split", "row_id"), get_boundaries
    )
    return df.withColumn("split", F.when(split_idx == 0, "test").otherwise("train"))


def allocate_test_counts(sizes: StratumSizes, test_fraction: float) -> dict[int, int]:
    """Allocate test rows to the two labels by the largest remainder method; ties go to label 0."""
    for label in (0, 1):
        if sizes.get(label, 0) < 2:
            raise ValueError(
                f"Label {label} has fewer than two rows, so it cannot be split."
            )
    n_rows = sizes[0] + sizes[1]
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    n_negatives, remainder = divmod(n_test * sizes[0], n_rows)
    if 2 * remainder >= n_rows:
        n_negatives += 1
    return {0: n_negatives, 1: n_test - n_negatives}


def stratified_folds(df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add ``fold``. Fold sizes differ by at most one, overall and within each ``label``."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")

    def get_boundaries(sizes: StratumSizes) -> dict[int, list[int]]:
        n_assigned, boundaries = 0, {}
        for label, size in sorted(sizes.items()):
            fold_ranges = (
                range((fold - n_assigned) % n_folds, size, n_folds)
                for fold in range(n_folds - 1)
            )
            boundaries[label] = list(accumulate(map(len, fold_ranges)))
            n_assigned += size
        return boundaries

    fold = _assign_random_split(
        df, F.col("label"), seeded_random_int(seed, "fold", "row_id"), get_boundaries
    )
    return df.withColumn("fold", fold)


def capped_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample exactly ``min(n, max_rows)`` rows uniformly without replacement."""

    def get_boundaries(sizes: StratumSizes) -> dict[int, list[int]]:
        return {stratum: [min(size, max_rows)] for stratum, size in sizes.items()}

    return df.filter(
        _assign_random_split(
            df, F.lit(0), seeded_random_int(seed, "sample", "row_id"), get_boundaries
        )
        == 0
    )


def _assign_random_split(
    df: DataFrame,
    stratum: Column,
    random_value: Column,
    get_boundaries: Callable[[StratumSizes], Mapping[int, list[int]]],
) -> Column:
    """Return each row's split index, based on its rank by ``random_value`` within its stratum.

    ``get_boundaries`` maps the stratum sizes to the cumulative row counts at which splits end.
    """
    random_df = df.select(stratum.alias("stratum"), random_value.alias("draw"))
    shift = RANDOM_BITS - _BITS_PER_PASS
    histograms = _count_buckets(random_df, shift)
    sizes = {
        key: sum(count for _, count in histogram)
        for (key, _), histogram in histograms.items()
    }

    split_idx = F.lit(0)
    pending_boundaries = [
        (key, 0, rank) for key, ranks in get_boundaries(sizes).items() for rank in ranks
    ]
    while pending_boundaries:
        unresolved = []
        for key, prefix, rank in pending_boundaries:
            bucket, rank_in_bucket = _find_bucket_by_rank(histograms[key, prefix], rank)
            if rank_in_bucket:
                unresolved.append((key, bucket, rank_in_bucket))
            else:
                split_idx += (
                    (stratum == key) & (random_value >= bucket << shift)
                ).cast("int")
        pending_boundaries = unresolved
        if pending_boundaries:
            if shift == 0:
                raise ValueError(
                    "Rows cannot be drawn exactly, because a row id repeats."
                )
            in_pending_bucket = F.shiftright("draw", shift).isin(
                [bucket for _, bucket, _ in pending_boundaries]
            )
            shift -= _BITS_PER_PASS
            histograms = _count_buckets(random_df.filter(in_pending_bucket), shift)
    return split_idx


def _count_buckets(
    random_df: DataFrame, shift: int
) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Build sorted histograms of the random values' leading bits per (stratum, parent bucket)."""
    histograms = defaultdict(list)
    counts_df = random_df.groupBy("stratum", F.shiftright("draw", shift)).count()
    for stratum, bucket, count in sorted(counts_df.collect()):
        histograms[stratum, bucket >> _BITS_PER_PASS].append((bucket, count))
    return histograms


def _find_bucket_by_rank(
    histogram: Iterable[tuple[int, int]], rank: int
) -> tuple[int, int]:
    """Return the bucket containing the row at a zero-based rank, and its rank in that bucket."""
    next_bucket = 0
    for bucket, count in histogram:
        if rank < count:
            return bucket, rank
        rank -= count
        next_bucket = bucket + 1
    return next_bucket, 0
