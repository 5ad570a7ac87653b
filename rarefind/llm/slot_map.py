"""Versioned mapping from virtual slots to shards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from rarefind.sources.storage import exists, glob_paths, read_json, write_json


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    ``shards`` holds each slot's shard. ``spread_keys`` holds the hashes of hot keys, which are
    salted because they are too large for one shard.
    """

    version: int
    n_shards: int
    shards: list[int]
    spread_keys: list[int] = field(default_factory=list)

    @classmethod
    def unassigned(cls, n_slots: int) -> SlotMap:
        """Create the initial map (version 0), with every slot unassigned."""
        return cls(0, 0, [-1] * n_slots)

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float
    ) -> SlotMap:
        """Return the next version, with shard sizes differing by at most ``tolerance`` of the mean.

        Slots keep their assignment unless their shard was removed or is overloaded. If individual
        slots exceed the tolerance, shards are balanced as far as single-slot moves allow.
        """
        if not 0 < n_shards <= len(self.shards):
            raise ValueError(f"{len(self.shards)} slots cannot fill {n_shards} shards.")
        shard_slots = [set() for _ in range(n_shards)]
        loads = [0] * n_shards

        def assign_slot(slot: int, shard: int) -> None:
            shard_slots[shard].add(slot)
            loads[shard] += slot_bytes[slot]

        unassigned_slots = []
        for slot, shard in enumerate(self.shards):
            if not slot_bytes[slot]:
                assign_slot(
                    slot, shard if n_shards == self.n_shards else slot % n_shards
                )
            elif 0 <= shard < n_shards:
                assign_slot(slot, shard)
            else:
                unassigned_slots.append(slot)
        for slot in sorted(unassigned_slots, key=lambda slot: -slot_bytes[slot]):
            assign_slot(slot, loads.index(min(loads)))

        while move := _find_best_move(shard_slots, loads, slot_bytes, tolerance):
            slot, source, target = move
            shard_slots[source].remove(slot)
            loads[source] -= slot_bytes[slot]
            assign_slot(slot, target)
        slot_to_shard = {
            slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
        }
        shards = [slot_to_shard[slot] for slot in range(len(self.shards))]
        return SlotMap(self.version + 1, n_shards, shards, self.spread_keys)

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``, retaining earlier ones for readers of older shards."""
        path = _slot_map_path(map_dir, f"{self.version:06d}")
        if exists(spark, path):
            raise FileExistsError(
                f"Version {self.version} is already stored in {map_dir}."
            )
        write_json(spark, asdict(self), path)

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        paths = glob_paths(
            spark, _slot_map_path(map_dir, "*" if version is None else f"{version:06d}")
        )
        return cls(**read_json(spark, paths[-1])) if paths else None


def _slot_map_path(map_dir: str, version: str) -> str:
    return f"{map_dir}/slot-map-{version}.json"


def _find_best_move(
    shard_slots: Sequence[set[int]],
    loads: Sequence[int],
    slot_bytes: Sequence[int],
    tolerance: float,
) -> tuple[int, int, int] | None:
    """Find a slot whose move to the least-loaded shard reduces the imbalance.

    Returns ``(slot, source, target)``, or None if the shards are within tolerance or no move helps.
    """
    mean = sum(loads) / len(loads)
    target = loads.index(min(loads))
    for source in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        gap = loads[source] - loads[target]
        if gap <= tolerance * mean:
            break
        ideal_bytes = min(loads[source] - mean, mean - loads[target])
        if candidates := [
            slot for slot in shard_slots[source] if 0 < slot_bytes[slot] < gap
        ]:
            slot = min(
                candidates, key=lambda slot: (abs(slot_bytes[slot] - ideal_bytes), slot)
            )
            return slot, source, target
    return None
