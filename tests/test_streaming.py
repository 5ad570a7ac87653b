from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rarefind.models.published import load_published_model
from rarefind.queries import streams, streams_sql
from rarefind.runtime import create_local_df
from rarefind.sources.tables import SCHEMAS, read_table, table_path
from rarefind.streaming.job import read_file_stream
from rarefind.streaming.monitoring import ThresholdMonitorJob
from rarefind.streaming.scoring import AlertRatesJob, FraudAlertsJob, LatestScoresJob
from rarefind.streaming.tables import UpsertTable
from rarefind.streaming.training_data import HourlyAmountMeansJob, TrainingTableJob
from tests.support import assert_same_table, run_sql

CARD_COLUMNS = ("txn_id", "class_label", "time_s")
PAYMENT_COLUMNS = ("payment_id", "amount", "time_s")

JOBS = {
    FraudAlertsJob: ("card_feed", None, streams_sql.STREAM_FRAUD_ALERTS),
    LatestScoresJob: ("card_feed", None, streams_sql.STREAM_UPSERT_LATEST_SCORES),
    AlertRatesJob: ("card_feed", None, streams_sql.STREAM_ALERT_RATE_WINDOWS),
    TrainingTableJob: (
        "card_txns",
        CARD_COLUMNS,
        streams_sql.STREAM_TRAINING_TABLE_INGEST,
    ),
    HourlyAmountMeansJob: (
        "payments",
        PAYMENT_COLUMNS,
        streams_sql.STREAM_HOURLY_AMOUNT_MEANS,
    ),
    ThresholdMonitorJob: (
        "saved_predictions",
        (),
        streams_sql.STREAM_THRESHOLD_MONITOR,
    ),
}


@pytest.mark.parametrize("job_type", JOBS)
def test_output_is_exactly_once_across_restarts_and_batch_replay(
    spark, tiny_dir, tmp_path, job_type
):
    table_name, job_args, sql = JOBS[job_type]
    job_args = [load_published_model(spark, tiny_dir)] if job_args is None else job_args
    source_table = pq.read_table(table_path(tiny_dir, table_name))
    landing_dir = tmp_path / "landing"
    first_indices, second_indices = np.array_split(
        np.random.default_rng(9).permutation(len(source_table)), 2
    )
    landing_dir.mkdir()

    def write_batch_and_run(name, indices):
        pq.write_table(
            source_table.take(pa.array(indices, pa.int64())),
            landing_dir / f"{name}.parquet",
        )
        job = job_type(str(tmp_path / "job"), *job_args)
        return job.catch_up(
            read_file_stream(spark, str(landing_dir), SCHEMAS[table_name], 1)
        )

    write_batch_and_run("first", first_indices)
    write_batch_and_run("second", second_indices)
    # Simulate a crash after writing the second batch's output but before its checkpoint commit.
    for commit_file in (tmp_path / "job/progress/commits").glob("*1*"):
        commit_file.unlink()
    assert_same_table(
        write_batch_and_run("empty", []).toArrow(), run_sql(sql, tiny_dir)
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_each_query_resumes_from_checkpoint(spark, tiny_dir, tmp_path, name):
    query = getattr(streams, name)
    query(spark, tiny_dir, str(tmp_path))
    # Simulate a crash before the last batch is committed to the checkpoint.
    for commit_file in (tmp_path / "progress/commits").glob("*2*"):
        commit_file.unlink()
    expected = run_sql(getattr(streams_sql, name.upper()), tiny_dir)
    assert_same_table(query(spark, tiny_dir, str(tmp_path)).toArrow(), expected)


def test_training_table_deduplicates_rows_and_prunes_day_partitions(
    spark, tiny_dir, tmp_path
):
    cards_df = read_table(spark, tiny_dir, "card_txns")
    job = TrainingTableJob(str(tmp_path), *CARD_COLUMNS)
    job.backfill(cards_df.union(cards_df))
    assert len(job.profiles.paths(spark)) == 3
    stored_ids_df = job.rows(spark).select("txn_id")
    assert sorted(stored_ids_df.collect()) == sorted(
        cards_df.select("txn_id").distinct().collect()
    )

    scanned_files = job.seen_before(
        cards_df.filter("floor(time_s / 86400) IN (2, 25)"), 3
    ).inputFiles()
    assert {path.split("/")[-3] for path in scanned_files} == {"day_no=2", "day_no=25"}


def test_non_binary_target_fails_ingestion(spark, tmp_path):
    df = spark.range(9).selectExpr("id AS txn_id", "2 AS class_label", "0D AS time_s")
    job = TrainingTableJob(str(tmp_path), *CARD_COLUMNS)
    with pytest.raises(StreamingQueryException, match="not binary"):
        job.backfill(df)
    assert not (tmp_path / "rows").exists()


def test_upsert_keeps_latest_version_across_snapshots(spark, tmp_path):
    table = UpsertTable(str(tmp_path), "key", ["version"], batches_per_snapshot=2)
    batches = [
        [(1, 5, "new"), (2, 1, "old")],
        [(3, 1, "only")],
        [(1, 4, "late"), (2, 2, None)],
    ]
    for batch_id, rows in [*enumerate(batches), (1, batches[1])]:
        table.upsert(
            create_local_df(spark, rows, "key int, version int, note string"), batch_id
        )
    assert sorted(table.read(spark).collect()) == [
        (1, 5, "new"),
        (2, 2, None),
        (3, 1, "only"),
    ]
    assert not any("changes/turn-0" in path for path in table.read(spark).inputFiles())

    for batch_id in range(3, 9):
        table.upsert(
            create_local_df(
                spark, [(3, batch_id, "x")], "key int, version int, note string"
            ),
            batch_id,
        )
    assert sorted(table.read(spark).collect()) == [
        (1, 5, "new"),
        (2, 2, None),
        (3, 8, "x"),
    ]
    assert len(list(tmp_path.glob("*/turn-*"))) == 6
