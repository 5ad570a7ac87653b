"""Streaming jobs that incrementally update training data and feature statistics from exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rarefind.functions.amounts import day_index
from rarefind.models.amounts import HourlyFeatures, aggregate_hourly_amounts
from rarefind.operators.cleaning import (
    parse_binary_label,
    deduplicate_with_counts,
    missing_cells,
)
from rarefind.runtime import create_local_df
from rarefind.sources.storage import exists
from rarefind.streaming.job import StreamJob, deduplicate_by_key
from rarefind.streaming.tables import RotatingBatchStore

# The placeholder Spark uses in the directory name when a partition value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class TrainingTableJob(StreamJob):
    """Appends deduplicated labelled rows to a table and maintains a daily profile of it.

    The table itself serves as the deduplication state. It is partitioned by day, and duplicates
    share a timestamp, so each batch reads only the partitions for the days it contains.
    """

    id_column: str
    target: str
    time_column: str

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated rows of all committed batches."""
        is_committed = F.col("batch") <= max(self.profiles.paths(spark), default=-1)
        return (
            spark.read.parquet(f"{self.folder}/rows").filter(is_committed).drop("batch")
        )

    @property
    def profiles(self) -> RotatingBatchStore:
        return RotatingBatchStore(f"{self.folder}/profile")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.add)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.profiles.latest(spark).selectExpr(
            "day_no",
            "n_rows",
            "n_positive",
            "n_positive / n_rows AS positive_class_rate",
            "missing_values_total",
            "duplicate_rows_removed",
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. This is idempotent because it reads only earlier batches' output."""
        spark = batch_df.sparkSession
        label = parse_binary_label(batch_df, self.target)
        deduped_df = deduplicate_with_counts(batch_df).withColumn(
            "day_no", day_index(F.col(self.time_column))
        )
        existing_ids = self.seen_before(batch_df, batch_id).withColumn(
            "is_new", F.lit(False)
        )
        flagged_df = (
            deduped_df.join(existing_ids, self.id_column, "left")
            .fillna(True, ["is_new"])
            .persist()
        )
        try:
            new_df = flagged_df.filter("is_new").drop("is_new", "copies")
            writer = (
                new_df.withColumn("batch", F.lit(batch_id))
                .hint("rebalance", "day_no")
                .write
            )
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("day_no", "batch").parquet(f"{self.folder}/rows")

            is_new = F.col("is_new").cast("bigint")
            count_exprs = {
                "n_rows": is_new,
                "n_positive": is_new * label,
                "missing_values_total": is_new * missing_cells(batch_df.columns),
                "duplicate_rows_removed": F.col("copies") - is_new,
            }
            counts_df = flagged_df.withColumns(count_exprs).select(
                "day_no", *count_exprs
            )
            for previous_profile_path in _paths_before_batch(
                self.profiles, spark, batch_id
            )[-1:]:
                counts_df = counts_df.union(
                    spark.read.schema(counts_df.schema).parquet(previous_profile_path)
                )
            profile = counts_df.groupBy("day_no").agg(
                *(F.sum(name).alias(name) for name in count_exprs)
            )
            self.profiles.write(profile, batch_id)
        finally:
            flagged_df.unpersist()

    def seen_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the IDs that earlier batches wrote to this batch's day partitions."""
        spark = batch_df.sparkSession
        root = f"{self.folder}/rows"
        ids = batch_df.select(self.id_column)
        days = batch_df.select(day_index(F.col(self.time_column))).distinct().collect()
        partition_paths = [
            f"{root}/day_no={_NULL_PARTITION if day is None else day}"
            for (day,) in days
        ]
        if not (
            existing_paths := [path for path in partition_paths if exists(spark, path)]
        ):
            return ids.limit(0)
        reader = spark.read.schema(f"{ids.schema.toDDL()}, batch bigint").option(
            "basePath", root
        )
        return (
            reader.parquet(*existing_paths)
            .filter(F.col("batch") < batch_id)
            .select(self.id_column)
        )


@dataclass(frozen=True, eq=False)
class HourlyAmountMeansJob(StreamJob):
    """Publishes the mean amount per hour of day after every batch, deduplicating rows by ID."""

    id_column: str
    amount_column: str
    time_column: str

    @property
    def lookups(self) -> RotatingBatchStore:
        return RotatingBatchStore(f"{self.folder}/hour_means")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        projected_df = stream_df.select(
            self.id_column, self.amount_column, self.time_column
        )
        deduped_df = deduplicate_by_key(projected_df, self.id_column)
        totals = aggregate_hourly_amounts(
            deduped_df, self.amount_column, self.time_column
        )
        return totals.writeStream.outputMode("complete").foreachBatch(self._publish)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.lookups.latest(spark)

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        features = HourlyFeatures.from_totals(
            totals, self.amount_column, self.time_column
        )
        hourly_stats = enumerate(zip(features.hour_counts, features.hour_means))
        lookup = create_local_df(
            totals.sparkSession,
            [
                (hour, count, mean, features.overall_mean)
                for hour, (count, mean) in hourly_stats
            ],
            "hour int, n_amounts bigint, amount_hour_mean double, overall_mean double",
        )
        self.lookups.write(lookup.coalesce(1), batch_id)


def _paths_before_batch(
    store: RotatingBatchStore, spark: SparkSession, batch_id: int
) -> list[str]:
    return [
        path for stored_id, path in store.paths(spark).items() if stored_id < batch_id
    ]
