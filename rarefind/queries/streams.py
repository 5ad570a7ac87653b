"""Queries that backfill the streaming jobs from stored tables in multiple micro-batches.

Given the ``output_dir`` of a previous call, each query resumes from the checkpoint saved there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefind.models.published import load_published_model
from rarefind.queries.inputs import resolve_output_dir
from rarefind.sources.tables import read_table
from rarefind.streaming.monitoring import ThresholdMonitorJob
from rarefind.streaming.scoring import AlertRatesJob, FraudAlertsJob, LatestScoresJob
from rarefind.streaming.training_data import HourlyAmountMeansJob, TrainingTableJob


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each feed delivery that the published model classifies as fraud exactly once."""
    job = FraudAlertsJob(
        resolve_output_dir(spark, output_dir), load_published_model(spark, data_dir)
    )
    return job.backfill(read_table(spark, data_dir, "card_feed"))


def stream_upsert_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest score per transaction as late and corrected deliveries arrive."""
    job = LatestScoresJob(
        resolve_output_dir(spark, output_dir), load_published_model(spark, data_dir)
    )
    return job.backfill(read_table(spark, data_dir, "card_feed"))


def stream_alert_rate_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the published model's anomaly and alert rates in hourly event-time windows."""
    job = AlertRatesJob(
        resolve_output_dir(spark, output_dir), load_published_model(spark, data_dir)
    )
    return job.backfill(read_table(spark, data_dir, "card_feed"))


def stream_training_table_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated card transactions into a training table and return its daily profile."""
    job = TrainingTableJob(
        resolve_output_dir(spark, output_dir), "txn_id", "class_label", "time_s"
    )
    return job.backfill(read_table(spark, data_dir, "card_txns"))


def stream_hourly_amount_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running mean amount per hour of day over deduplicated payments."""
    job = HourlyAmountMeansJob(
        resolve_output_dir(spark, output_dir), "payment_id", "amount", "time_s"
    )
    return job.backfill(read_table(spark, data_dir, "payments"))


def stream_threshold_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each model's confusion counts and metrics at 19 thresholds as predictions arrive."""
    job = ThresholdMonitorJob(resolve_output_dir(spark, output_dir))
    return job.backfill(read_table(spark, data_dir, "saved_predictions"))
