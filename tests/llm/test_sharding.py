from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from rarefind.llm import queries
from rarefind.llm.sharding import (
    ShardingParams,
    assign_shards,
    shard_documents,
    write_shards,
)
from rarefind.llm.slot_map import SlotMap
from rarefind.sources.tables import table_path
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import to_pandas


def spread(slot_map: SlotMap, slot_bytes: list[int]) -> float:
    shard_bytes = np.bincount(slot_map.shards, slot_bytes, slot_map.n_shards)
    return np.ptp(shard_bytes) / shard_bytes.mean()


@pytest.mark.parametrize(
    ("n_shards", "most_moved"), [(16, 0.0), (17, 0.065), (12, 0.26)]
)
def test_rebalancing_equalizes_shard_sizes_with_near_minimal_data_movement(
    n_shards, most_moved
):
    rng = random.Random(0)
    slot_bytes = [int(rng.expovariate(1 / 500)) for _ in range(4_096)]
    old_map = SlotMap.unassigned(4_096).rebalanced(slot_bytes, 16, 0.01)
    new_map = old_map.rebalanced(slot_bytes, n_shards, 0.01)
    moved_bytes = np.dot(np.not_equal(old_map.shards, new_map.shards), slot_bytes)
    assert (old_map.version, new_map.version) == (1, 2)
    assert max(spread(old_map, slot_bytes), spread(new_map, slot_bytes)) <= 0.01
    assert moved_bytes <= most_moved * sum(slot_bytes)


def test_duplicates_are_colocated_unless_they_would_skew_a_shard(spark, tmp_path):
    texts = [generate_text(20, seed % 700) for seed in range(2_000)] + [
        generate_text(20, -1_000)
    ] * 1_000
    sharded = to_pandas(
        shard_documents(make_documents_df(spark, texts), str(tmp_path)), "doc_id"
    )
    shard_sizes = (
        sharded.text.str.encode("utf-8").str.len().add(1).groupby(sharded.shard).sum()
    )
    assert list(shard_sizes.index) == list(range(16))
    assert shard_sizes.max() / shard_sizes.min() < 1.02
    assert sharded[:2_000].groupby("text").shard.nunique().max() == 1
    assert sharded[2_000:].shard.nunique() == 16


def test_previous_slot_map_version_is_retained_and_reproduces_assignments(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, [generate_text(9, seed) for seed in range(500)])
    map_dir = str(tmp_path)
    before = to_pandas(shard_documents(docs_df, map_dir, ShardingParams(4)), "doc_id")
    after = to_pandas(shard_documents(docs_df, map_dir, ShardingParams(5)), "doc_id")
    assert set(after.shard[after.shard != before.shard]) == {4}
    assert SlotMap.load(spark, map_dir).version == 2

    old_map = SlotMap.load(spark, map_dir, version=1)
    reassigned_df = assign_shards(docs_df.repartition(7), old_map, ShardingParams(4))
    assert to_pandas(reassigned_df, "doc_id").equals(before)
    plan = reassigned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    with pytest.raises(FileExistsError):
        old_map.save(spark, map_dir)


@pytest.mark.usefixtures("many_partitions")
def test_written_shards_preserve_row_order(spark, tmp_path):
    docs_df = make_documents_df(spark, [generate_text(9, seed) for seed in range(300)])
    sharded_df = shard_documents(docs_df, str(tmp_path / "maps"), ShardingParams(2))
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, rows in to_pandas(sharded_df, "position").groupby("shard"):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert pq.read_table(files)["doc_id"].to_pylist() == rows.doc_id.tolist()


def test_shard_assignment_numbers_documents_contiguously(spark, data_dir):
    docs = pq.read_table(table_path(data_dir, "documents")).sort_by("doc_id")
    encoded = [text.encode() for text in docs["text"].to_pylist()]
    sharded = to_pandas(queries.shard_assignment(spark, data_dir), "doc_id")
    assert list(sharded["size"]) == [len(text) + 1 for text in encoded]
    assert list(sharded.text_crc32) == list(map(zlib.crc32, encoded))
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in sharded.groupby("shard")
    )
    shard_sizes = sharded.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16 and shard_sizes.max() / shard_sizes.min() < 1.02
