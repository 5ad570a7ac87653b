"""Model quality monitoring over a stream of labelled predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rarefind.operators.confusion import sweep_counts, sweep_metrics_from_counts
from rarefind.streaming.job import StreamJob
from rarefind.streaming.tables import RotatingBatchStore


class ThresholdMonitorJob(StreamJob):
    """Publishes each model's threshold sweep after every micro-batch, using 40 counters per model."""

    @property
    def sweeps(self) -> RotatingBatchStore:
        return RotatingBatchStore(f"{self.folder}/sweep")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts_df = sweep_counts(stream_df, ["model"])
        return counts_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.sweeps.latest(spark)

    def _publish(self, counts_df: DataFrame, batch_id: int) -> None:
        self.sweeps.write(
            sweep_metrics_from_counts(counts_df, ["model"]).repartition(1), batch_id
        )
