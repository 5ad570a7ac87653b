"""Mergeable sketches of numeric columns: exact counts and moments, and evenly spaced quantiles.

Sorting Arrow batches in NumPy makes a pass over thirty columns about eight times faster than
``percentile_approx``, which updates its sketch one boxed value at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefind.functions.matrices import to_feature_major_matrix, coalesce_batches
from rarefind.runtime import to_arrow_table, distribute_package

# Downsampling to k points adds a rank error of at most half a step of 1/k. It happens per chunk,
# per partition, per partition group and in the final merge; the quantile lookup adds another half.
RANK_ERROR_IN_STEPS = 2.5

PARTITIONS_PER_MERGE = 2048

_SCHEMA = (
    "slot int, n_missing bigint, n_below bigint, n_values bigint, mean double, variance double, "
    "lowest double, highest double, points array<double>"
)


class QuantileSketch(NamedTuple):
    """A sketch of ``n_values`` values, represented by sorted, equally weighted ``points``."""

    n_missing: int = 0
    n_below: int = 0
    n_values: int = 0
    mean: float = math.nan
    variance: float = math.nan
    lowest: float = math.nan
    highest: float = math.nan
    points: Sequence[float] = ()

    @classmethod
    def of(
        cls, column: np.ndarray, n_points: int, bounds: tuple[float, float] | None
    ) -> QuantileSketch:
        values = np.sort(column[~np.isnan(column)])
        n_missing, n_below = len(column) - len(values), 0
        if bounds:
            n_below = int(values.searchsorted(bounds[0], "right"))
            values = values[n_below : values.searchsorted(bounds[1], "left")]
        if not len(values):
            return cls(n_missing, n_below)
        points = values[_midpoint_ranks(len(values), n_points).astype(int)]
        stats = values.mean(), values.var(), values[0], values[-1]
        return cls(n_missing, n_below, len(values), *stats, points)

    @classmethod
    def merged(
        cls, sketches: Sequence[QuantileSketch], n_points: int
    ) -> QuantileSketch:
        n_missing, n_below, n_values = (
            sum(sketch[i] for sketch in sketches) for i in range(3)
        )
        if not n_values:
            return cls(n_missing, n_below)
        _, _, counts, means, variances, mins, maxes, points = zip(
            *(s for s in sketches if s.n_values)
        )
        mean = np.average(means, weights=counts)
        with np.errstate(invalid="ignore"):
            variance = np.average(variances + (means - mean) ** 2, weights=counts)

        lengths = list(map(len, points))
        all_points = np.concatenate(points)
        order = all_points.argsort()
        ranks = np.repeat(np.divide(counts, lengths), lengths)[order].cumsum()
        downsampled = all_points[
            order[ranks.searchsorted(_midpoint_ranks(n_values, n_points))]
        ]
        stats = map(float, (mean, variance, min(mins), max(maxes)))
        return cls(n_missing, n_below, n_values, *stats, downsampled)

    @property
    def is_complete(self) -> bool:
        """Whether the sketch retains every value, without downsampling."""
        return len(self.points) == self.n_values

    def at(self, share: float) -> float:
        """Return the approximate quantile at probability ``share``."""
        return float(
            self.points[np.clip(int(share * len(self.points)), 0, len(self.points) - 1)]
        )


def build_slot_sketches(
    arrays_df: DataFrame,
    n_points: int,
    bounds: Sequence[tuple[float, float]] | None = None,
) -> list[QuantileSketch]:
    """Build one sketch per index of a DataFrame's single ``array<double>`` column, in one pass.

    With ``bounds``, only values strictly inside each index's range are sketched, and values at
    or below its lower bound are counted in ``n_below``.
    """
    distribute_package(arrays_df.sparkSession)
    schema = StructType.fromDDL(_SCHEMA)

    def merge_to_arrow(sketches: Iterable[tuple[int, QuantileSketch]]) -> pa.Table:
        merged = _merge_sketches_by_slot(sketches, n_points)
        return to_arrow_table(
            [(slot, *sketch) for slot, sketch in merged.items()], schema
        )

    def sketch_partition(batches):
        yield from merge_to_arrow(
            (slot, QuantileSketch.of(column, n_points, bounds and bounds[slot]))
            for chunk in coalesce_batches(batches)
            for slot, column in enumerate(to_feature_major_matrix(chunk.column(0)))
        ).to_batches()

    sketches_df = (
        arrays_df.mapInArrow(sketch_partition, schema)
        .withColumn("group", F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE))
        .repartition("slot", "group")
        .mapInArrow(
            lambda batches: iter(
                merge_to_arrow(_deserialize_sketches(batches)).to_batches()
            ),
            schema,
        )
    )
    return list(
        _merge_sketches_by_slot(
            _deserialize_sketches(sketches_df.toArrow().to_batches()), n_points
        ).values()
    )


def _midpoint_ranks(n_values: int, n_points: int) -> np.ndarray:
    """Return the midpoint ranks of ``n_points`` equal steps, or of one step per value if fewer."""
    n_steps = min(n_values, n_points)
    return (np.arange(n_steps) + 0.5) * (n_values / n_steps)


def _deserialize_sketches(
    batches: Iterable[pa.RecordBatch],
) -> Iterable[tuple[int, QuantileSketch]]:
    for batch in batches:
        scalar_columns = (
            batch[name].to_pylist() for name in ("slot", *QuantileSketch._fields[:-1])
        )
        for slot, *fields, points in zip(*scalar_columns, batch["points"]):
            yield slot, QuantileSketch(*fields, points.values.to_numpy())


def _merge_sketches_by_slot(
    sketches: Iterable[tuple[int, QuantileSketch]], n_points: int
) -> dict[int, QuantileSketch]:
    by_slot = defaultdict(list)
    for slot, sketch in sketches:
        by_slot[slot].append(sketch)
    return {
        slot: QuantileSketch.merged(by_slot[slot], n_points) for slot in sorted(by_slot)
    }
