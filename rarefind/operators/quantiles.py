"""Moments and an exact quantile for many columns at once, in bounded memory.

Spark's exact ``percentile`` collects all distinct values of a column in one task. This module uses
a sketch to bound the quantile instead. Each pass narrows the bounds more than 100x, until a sketch
can hold every remaining value. A million rows take two passes and a trillion about five.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rarefind.functions.sql_text import double_array_literal, nullable_double_sql
from rarefind.operators.sketches import (
    RANK_ERROR_IN_STEPS,
    QuantileSketch,
    build_slot_sketches,
)

MAX_COLLECTED_VALUES = 1_000_000

_SKETCH_POINTS = 1200
_RANK_SLACK = (RANK_ERROR_IN_STEPS + 0.5) / _SKETCH_POINTS
_SHRINK_PER_PASS = 4 * _RANK_SLACK


@dataclass(frozen=True)
class ColumnSummary:
    """Counts, moments and one quantile of a column. NaN is treated as missing."""

    n_values: int
    n_missing: int
    mean: float
    variance: float
    is_constant: bool
    quantile: float

    @classmethod
    def of(cls, sketch: QuantileSketch, quantile: float) -> ColumnSummary:
        stats = sketch.mean, sketch.variance, sketch.lowest == sketch.highest
        return cls(sketch.n_values, sketch.n_missing, *stats, quantile)

    def divided_by(self, divisor: float) -> ColumnSummary:
        """Return the summary of ``column / divisor``. Assumes the quantile is the median."""
        return replace(
            self,
            mean=self.mean / divisor,
            variance=self.variance / divisor / divisor,
            quantile=self.quantile / divisor,
        )


def summarize_columns(
    rows: DataFrame,
    columns: Sequence[str],
    share: float = 0.5,
    rank_error: float | None = None,
) -> dict[str, ColumnSummary]:
    """Summarise the columns in the given order, skipping those with only missing values.

    By default the quantile at probability ``share`` is exact and interpolated. If ``rank_error`` is
    set, it is approximated to within that relative rank error in a single pass over the data.
    """
    if not columns:
        return {}
    arrays_df = rows.selectExpr(
        f"{double_array_literal(map(nullable_double_sql, columns))} AS cells"
    )
    if rank_error is None:
        sketches = build_slot_sketches(arrays_df, _SKETCH_POINTS)
        quantiles = _exact_quantiles(arrays_df, sketches, share)
    else:
        sketches = build_slot_sketches(
            arrays_df, math.ceil(RANK_ERROR_IN_STEPS / rank_error)
        )
        quantiles = [
            sketch.at(share) if sketch.n_values else math.nan for sketch in sketches
        ]
    return {
        name: ColumnSummary.of(sketch, quantile)
        for name, sketch, quantile in zip(columns, sketches, quantiles)
        if sketch.n_values
    }


@dataclass(frozen=True)
class _QuantileBounds:
    """A closed interval containing the sorted values on either side of a zero-based position."""

    position: float
    low: float = -math.inf
    high: float = math.inf

    def narrowed(self, sketch: QuantileSketch) -> _QuantileBounds:
        """Return tighter bounds, given a sketch of the values strictly inside the current ones."""
        if not sketch.n_values:
            return self
        rank = math.floor(self.position) - sketch.n_below
        lower_prob = (rank + 0.5) / sketch.n_values - _RANK_SLACK
        upper_prob = (rank + 1.5) / sketch.n_values + _RANK_SLACK
        return _QuantileBounds(
            self.position,
            self.low if lower_prob < 0 else sketch.at(lower_prob),
            self.high if upper_prob > 1 else sketch.at(upper_prob),
        )

    def quantile(self, sketch: QuantileSketch) -> float:
        """Interpolate at ``position``, given a sketch of every value strictly inside the bounds."""
        values = [self.low, *sketch.points, self.high]
        lower, upper = (
            values[min(max(rank - sketch.n_below + 1, 0), len(values) - 1)]
            for rank in (math.floor(self.position), math.ceil(self.position))
        )
        weight = self.position % 1
        return float(lower if lower == upper else (1 - weight) * lower + weight * upper)


def _exact_quantiles(
    arrays_df: DataFrame, sketches: Sequence[QuantileSketch], share: float
) -> list[float]:
    bounds = [_QuantileBounds(share * (sketch.n_values - 1)) for sketch in sketches]
    while incomplete_counts := [
        sketch.n_values for sketch in sketches if not sketch.is_complete
    ]:
        bounds = [
            interval.narrowed(sketch) for interval, sketch in zip(bounds, sketches)
        ]
        max_remaining = math.ceil(max(incomplete_counts) * _SHRINK_PER_PASS)
        can_collect = max_remaining * len(sketches) <= MAX_COLLECTED_VALUES
        n_points = max(_SKETCH_POINTS, max_remaining) if can_collect else _SKETCH_POINTS
        sketches = build_slot_sketches(
            arrays_df, n_points, [(interval.low, interval.high) for interval in bounds]
        )
    return [interval.quantile(sketch) for interval, sketch in zip(bounds, sketches)]
