from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rarefind.models import categorical
from rarefind.operators.joins import salted_join
from rarefind.sources.storage import exists
from rarefind.sources.workspace import Workspace


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_matches_unsalted_join_and_distributes_skewed_key(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "id AS salt", "if(id % 2 = 0, 0, nullif(id % 999, 5)) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value").hint("merge")
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "salt", how)
        assert (
            joined_df.sort("salt").collect()
            == skewed_df.join(lookup_df, "key", how).sort("salt").collect()
        )
    by_partition = salted_join(skewed_df, lookup_df, ["key"], "salt", "left").groupBy(
        F.spark_partition_id()
    )
    assert (
        max(row["count(value)"] for row in by_partition.agg(F.count("value")).collect())
        < 2_000
    )


@pytest.mark.usefixtures("many_partitions")
def test_streaming_encoder_distributes_skewed_value_with_large_vocabulary(
    spark, tmp_path, monkeypatch
):
    kind_expr = "CASE id % 4 WHEN 0 THEN 'common' WHEN 1 THEN NULL ELSE string(id % 300) END AS kind"
    df = spark.range(4_000).selectExpr("id", kind_expr)
    df.write.parquet(f"{tmp_path}/in")
    fitted = categorical.CategoryEncoder.fit(df.filter("id < 200"), ["kind"])
    expected = fitted.transform(df).sort("id").collect()

    monkeypatch.setattr(categorical, "MAX_BROADCAST_BYTES", 0)
    encoder = categorical.CategoryEncoder(
        fitted.features, fitted.vocabulary.hint("merge")
    )
    encoded_df = encoder.transform(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in")
    )
    writer = encoded_df.withColumn("task", F.spark_partition_id()).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    actual_df = spark.read.parquet(f"{tmp_path}/out")
    assert actual_df.drop("task").sort("id").collect() == expected
    assert actual_df.groupBy("task").count().agg(F.max("count")).first()[0] < 1_500


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    original_conf = dict(spark.conf.getAll)
    with Workspace(spark, "test") as workspace:
        intermediate_df = workspace.step(
            spark.range(9).groupBy(F.expr("id % 2 AS parity")).count()
        )
        result_df = workspace.result(intermediate_df.filter("parity = 0"))
    assert not any(exists(spark, path) for path in intermediate_df.inputFiles())
    assert result_df.collect() == [(0, 5)]
    assert all(
        value == original_conf.get(key, "false")
        for key, value in spark.conf.getAll.items()
    )
