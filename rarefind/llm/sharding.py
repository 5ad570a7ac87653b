"""Partition documents into shards of nearly equal byte size using only DataFrame operations.

Each document's key hashes to one of a fixed number of virtual slots, and a small persisted map
assigns slots to shards. Rebalancing updates that map, so only documents in reassigned slots move.
Documents with the same key (the text by default) share a shard, unless their total size exceeds
the mean shard size. Such hot keys are salted with ``doc_id`` to spread them over all slots.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefind.functions.draws import uniform
from rarefind.llm.documents import text_or_empty, unwrap_documents, wrap_documents
from rarefind.llm.slot_map import SlotMap
from rarefind.runtime import materialize_and_broadcast_if_fits, get_shuffle_partitions

_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class ShardingParams:
    """Sharding settings.

    ``key`` is the column to hash. ``key`` and ``n_slots`` must not change for an existing slot map.
    """

    n_shards: int = 16
    n_slots: int = 4_096
    key: str = "text"
    tolerance: float = 0.01
    seed: int = 0


def record_size() -> Column:
    """Return a document's size in a shard: its UTF-8 bytes (0 if null) plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def shard_documents(
    docs: DataFrame, map_dir: str, params: ShardingParams = ShardingParams()
) -> DataFrame:
    """Create or rebalance the slot map in ``map_dir``, save the new version and assign shards."""
    spark = docs.sparkSession
    latest = SlotMap.load(spark, map_dir) or SlotMap.unassigned(params.n_slots)
    slot_map = rebalance(docs, latest, params)
    slot_map.save(spark, map_dir)
    return assign_shards(docs, slot_map, params)


def rebalance(docs: DataFrame, slot_map: SlotMap, params: ShardingParams) -> SlotMap:
    """Compute the next slot map version for ``docs``, collecting only per-slot totals."""
    slot_bytes = _collect_bytes_per_slot(docs, slot_map, params)
    target_bytes = sum(slot_bytes) / params.n_shards
    if hot_slots := [
        slot for slot, size in enumerate(slot_bytes) if size > target_bytes
    ]:
        # Safe to collect: fewer than ``n_shards`` keys can exceed the mean shard size.
        hot_keys = (
            docs.filter(_virtual_slot(slot_map, params).isin(hot_slots))
            .groupBy(F.xxhash64(params.key).alias("key_hash"))
            .agg(F.sum(record_size()).alias("size"))
            .filter(F.col("size") > target_bytes)
            .collect()
        )
        spread_keys = sorted(
            {*slot_map.spread_keys, *(row.key_hash for row in hot_keys)}
        )
        slot_map = replace(slot_map, spread_keys=spread_keys)
        slot_bytes = _collect_bytes_per_slot(docs, slot_map, params)
    return slot_map.rebalanced(slot_bytes, params.n_shards, params.tolerance)


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, params: ShardingParams
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and the zero-based ``position`` within the shard.

    Positions are contiguous and follow a seeded random order, with duplicate rows adjacent. Each
    shard is split into ranges that are numbered separately and offset by a running total, so no
    single task processes a whole shard. Null keys are treated as one key.
    """
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    n_ranges = math.ceil(_RANGES_PER_TASK * n_tasks / slot_map.n_shards)
    slot_to_shard = F.expr(f"array({', '.join(map(str, slot_map.shards))})")
    rows = wrap_documents(
        docs,
        virtual_slot=_virtual_slot(slot_map, params),
        lot=uniform(params.seed, "position in shard", "doc_id", "text"),
        doc_id=F.col("doc_id"),
    ).withColumns(
        {
            "shard": F.get(slot_to_shard, "virtual_slot"),
            "stretch": F.floor(F.col("lot") * n_ranges),
        }
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets = materialize_and_broadcast_if_fits(
        rows.groupBy("shard", "stretch")
        .count()
        .select("shard", "stretch", (running_total - F.col("count")).alias("offset"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("lot", "doc_id")
    )
    numbered = rows.withColumn("place", row_num).join(
        offsets, ["shard", "stretch"], "left"
    )
    columns = {name: F.col(name) for name in ("virtual_slot", "shard")}
    return unwrap_documents(
        numbered, {**columns, "position": F.col("offset") + F.col("place") - 1}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard`` and sorted by ``position``."""
    ordered = sharded.repartitionByRange("shard", "position")
    ordered.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _virtual_slot(slot_map: SlotMap, params: ShardingParams) -> Column:
    key_hash = F.xxhash64(params.key)
    salt = F.when(key_hash.isin(slot_map.spread_keys), F.col("doc_id"))
    return F.pmod(F.xxhash64(key_hash, salt), len(slot_map.shards)).cast("int")


def _collect_bytes_per_slot(
    docs: DataFrame, slot_map: SlotMap, params: ShardingParams
) -> list[int]:
    totals = dict(
        docs.groupBy(_virtual_slot(slot_map, params))
        .agg(F.sum(record_size()))
        .collect()
    )
    return [totals.get(slot, 0) for slot in range(len(slot_map.shards))]
