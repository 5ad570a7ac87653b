"""Streaming jobs that score the card transaction feed with a hybrid model.

Deliveries can be duplicated or arrive arbitrarily late, so these jobs use no watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rarefind.functions.amounts import hour_index
from rarefind.models.fraud_model import FraudModel
from rarefind.operators.cleaning import get_latest_rows, nan_to_null
from rarefind.sources.tables import DELIVERY_ORDER
from rarefind.streaming.job import StreamJob, deduplicate_by_key
from rarefind.streaming.tables import UpsertTable

_ALERT_COLUMNS = (
    "delivery_id",
    "txn_id",
    "merchant_id",
    "predicted_probability",
    "anomaly_score",
    "anomaly_flag",
)
_SCORE_COLUMNS = (
    "txn_id",
    *DELIVERY_ORDER,
    "amount",
    "anomaly_score",
    "predicted_probability",
    "predicted_label",
)


@dataclass(frozen=True, eq=False)
class FraudAlertsJob(StreamJob):
    """Appends each delivery classified as fraud to the alerts table exactly once."""

    model: FraudModel

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Deduplicate after scoring so that the state store holds only the IDs of alerts.
        alerts = self.model.transform(stream_df).filter(F.col("predicted_label") == 1)
        writer = deduplicate_by_key(
            alerts.select(*_ALERT_COLUMNS), "delivery_id"
        ).writeStream
        return writer.format("parquet").option("path", f"{self.folder}/alerts")

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/alerts")


@dataclass(frozen=True, eq=False)
class LatestScoresJob(StreamJob):
    """Upserts the score of each transaction's latest delivery, regardless of arrival order."""

    model: FraudModel

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/scores", "txn_id", DELIVERY_ORDER)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scores = self.model.transform(nan_to_null(stream_df)).select(*_SCORE_COLUMNS)
        return scores.writeStream.foreachBatch(self._upsert)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop("received_at")

    def _upsert(self, scores: DataFrame, batch_id: int) -> None:
        self.table.upsert(get_latest_rows(scores, "txn_id", DELIVERY_ORDER), batch_id)


@dataclass(frozen=True, eq=False)
class AlertRatesJob(StreamJob):
    """Maintains anomaly and alert rates per event-time hour, including late deliveries."""

    model: FraudModel

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/hours", "hour_no", ["n_deliveries"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hour_no = hour_index(F.col("time_s")).alias("hour_no")
        scores = self.model.transform(stream_df).select(
            "delivery_id",
            hour_no,
            "anomaly_flag",
            "predicted_label",
            "predicted_probability",
        )
        hourly_stats = (
            deduplicate_by_key(scores, "delivery_id")
            .groupBy("hour_no")
            .agg(
                F.count("*").alias("n_deliveries"),
                F.sum("anomaly_flag").alias("n_anomalies"),
                F.sum("predicted_label").alias("n_alerts"),
                F.avg("predicted_label").alias("alert_rate"),
                F.avg("predicted_probability").alias("mean_probability"),
            )
        )
        return hourly_stats.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
