"""Skew-resistant running totals and row numbers per group, with a single shuffle of the rows.

A window partitioned by the group key would sort each group in one task, however large it is.
Instead, rows are range-partitioned into similarly sized partitions, so a large group spans many of
them. Each task accumulates over its partition, ignoring group boundaries. A group's rows within
one partition form a segment (the ``stretch`` column), and adding one offset per segment converts
the per-partition values into per-group values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rarefind.runtime import (
    materialize_and_broadcast_if_fits,
    materialize,
    distribute_package,
)


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column | str, count_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive ``running_<count>`` and the group's ``total_<count>`` per count column.

    Counts must be non-negative integers; nulls are treated as 0. ``order_by`` must be unique within
    a group. Null group keys form their own group.
    """
    distribute_package(df.sparkSession)
    running_cols = {name: f"running_{name}" for name in count_cols}
    running_fields = [StructField(name, LongType()) for name in running_cols.values()]
    # A window over the partition id would shuffle the sorted partitions a second time.
    accumulated_df = _range_partition_and_sort(df, by, order_by).mapInArrow(
        partial(_accumulate_batches, running_cols),
        StructType([*df.schema, *running_fields]),
    )
    segmented_df = _with_partition_segments(accumulated_df, by)

    agg_exprs = []
    for name in count_cols:
        sum_before_segment = F.max(running_cols[name]) - F.zeroifnull(F.sum(name))
        offset = _preceding_partitions_total(F.sum(name), by) - sum_before_segment
        total = F.zeroifnull(F.sum(F.sum(name)).over(_group_window(by)))
        agg_exprs += [offset.alias(f"shift_{name}"), total.alias(f"total_{name}")]
    offsets_df = materialize_and_broadcast_if_fits(
        segmented_df.groupBy("stretch").agg(*agg_exprs)
    )
    return (
        segmented_df.join(offsets_df, "stretch")
        .withColumns(
            {
                output_col: F.col(output_col) + F.col(f"shift_{name}")
                for name, output_col in running_cols.items()
            }
        )
        .drop("stretch", *(f"shift_{name}" for name in count_cols))
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Column | str, output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group."""
    indexed_df = _range_partition_and_sort(df, by, order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    segmented_df = _with_partition_segments(indexed_df, by)
    offset = _preceding_partitions_total(F.count("*"), by) - F.min(output_col)
    offsets_df = materialize_and_broadcast_if_fits(
        segmented_df.groupBy("stretch").agg(offset.alias(f"shift_{output_col}"))
    )
    row_number = F.col(output_col) + F.col(f"shift_{output_col}")
    return segmented_df.join(offsets_df, "stretch").select(
        *df.columns, row_number.alias(output_col)
    )


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order_by: Column | str
) -> DataFrame:
    return df.repartitionByRange(*by, order_by).sortWithinPartitions(*by, order_by)


def _with_partition_segments(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the segment key and checkpoint, so the sampled range bounds stay fixed across reuses."""
    segment_key = F.struct(F.spark_partition_id().alias("range_no"), *by)
    return materialize(partitioned_df.withColumn("stretch", segment_key))


def _group_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's segments, of which there is at most one per partition."""
    return Window.partitionBy(F.struct(*(f"stretch.{key}" for key in by)))


def _preceding_partitions_total(segment_total: Column, by: Sequence[str]) -> Column:
    preceding_window = (
        _group_window(by)
        .orderBy("stretch.range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(segment_total).over(preceding_window), F.lit(0))


def _accumulate_batches(
    running: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = dict.fromkeys(running, 0)
    for batch in filter(len, batches):
        for name, output_col in running.items():
            cumsum = pc.cumulative_sum(
                batch[name].cast(pa.int64()).fill_null(0), totals[name]
            )
            batch, totals[name] = (
                batch.append_column(output_col, cumsum),
                cumsum[-1].as_py(),
            )
        yield batch
