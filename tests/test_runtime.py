from __future__ import annotations

from unittest.mock import Mock

import pytest

from rarefind import runtime
from rarefind.runtime import (
    materialize_and_broadcast_if_fits,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "output")
    assert new_scratch_path(spark, "output") != new_scratch_path(spark, "output")


def test_uses_checkpoint_dir_configured_after_startup():
    session = make_cluster_session("hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))


@pytest.mark.parametrize(("n_rows", "is_marked"), [(0, True), (10, True), (100, False)])
def test_broadcast_hint_is_applied_only_within_size_limit(
    spark, monkeypatch, capsys, n_rows, is_marked
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    joined_df = spark.range(1000).join(
        materialize_and_broadcast_if_fits(spark.range(n_rows)), "id"
    )
    joined_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_marked
    assert joined_df.count() == n_rows


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
