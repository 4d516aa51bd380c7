"""Size-balanced sharding through fixed virtual slots, using only built-in Spark functions.

Each record's text hashes to one of a few thousand virtual slots, and a small versioned map assigns
each slot to a shard. Shard assignment is therefore a lookup, and duplicate texts are co-located.
Rebalancing updates the map, so only the records in reassigned slots have to move.
"""

import dataclasses
import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.ranking import add_row_numbers
from rooftally.sources.folders import Folder

VIRTUAL_SLOTS = 4096
# Shards within this fraction of the mean shard size are considered balanced.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards, with each slot's size in bytes when the map was built.

    `split_groups` holds the hashes of heavily duplicated texts, which are salted by document ID.
    """

    version: int
    shards: int
    owners: Sequence[int]
    slot_bytes: Sequence[int]
    split_groups: Sequence[int]

    def is_split(self, text_hash: Column) -> Column:
        return text_hash.isin(list(self.split_groups))

    def virtual_slot(self, text_hash: Column, doc_id: Column) -> Column:
        slot_hash = F.when(
            self.is_split(text_hash), F.xxhash64(text_hash, doc_id)
        ).otherwise(text_hash)
        return F.pmod(slot_hash, F.lit(len(self.owners))).cast("int")

    def shard(self, virtual_slot: Column) -> Column:
        return F.get(
            F.from_json(F.lit(json.dumps(self.owners)), "array<int>"), virtual_slot
        )

    def shard_bytes(self) -> list[int]:
        shard_sizes = [0] * self.shards
        for owner, size in zip(self.owners, self.slot_bytes):
            shard_sizes[owner] += size
        return shard_sizes

    def fair_share(self) -> float:
        return sum(self.slot_bytes) / self.shards

    def overfull_shards(self) -> set[int]:
        max_bytes = self.fair_share() * (1 + TOLERANCE)
        return {
            shard for shard, size in enumerate(self.shard_bytes()) if size > max_bytes
        }


class SlotMapStore:
    """Versioned store that saves each slot map as a small, immutable JSON file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version (the latest by default), or return `None` if it does not exist."""
        file_name = self._folder.last(
            f"slot-map-{'*' if version is None else f'{version:08d}'}.json"
        )
        return (
            SlotMap(**json.loads(self._folder.read_text(file_name)))
            if file_name
            else None
        )

    def rebalance(
        self, records: DataFrame, shards: int, num_slots: int = VIRTUAL_SLOTS
    ) -> SlotMap:
        """Save and return the next version, balanced for the output of `compute_record_stats`.

        The first version fixes `num_slots`, which should be dozens of times `shards`. Duplicate
        texts are co-located, with one exception: if a shard is still overfull, its largest
        duplicate group is salted and the map is rebalanced, repeating until no shard is overfull.
        Rows with the same ID and text are indistinguishable and always share a shard. Empty input
        produces an evenly distributed map.
        """
        current_map = self.load() or SlotMap(
            0, 0, [-1] * num_slots, [0] * num_slots, []
        )
        if not 0 < shards <= len(current_map.owners):
            raise ValueError(
                f"there must be between 1 and {len(current_map.owners)} shards"
            )
        new_map = _rebalance_slots(current_map, records, shards)
        skewed_groups = (
            _find_skewed_groups(records, new_map) if new_map.overfull_shards() else []
        )
        while groups_to_split := _find_largest_in_overfull_shards(
            new_map, skewed_groups
        ):
            split_groups = sorted([*new_map.split_groups, *groups_to_split])
            new_map = _rebalance_slots(
                dataclasses.replace(current_map, split_groups=split_groups),
                records,
                shards,
            )
        self._folder.publish_text(
            f"slot-map-{new_map.version:08d}.json", json.dumps(vars(new_map))
        )
        return new_map


def compute_record_stats(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return `doc_id`, `size`, `text_hash` and any `extra_cols` for each row.

    The size is the text's UTF-8 length plus one byte for a separator. Null is treated as empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    return docs.select(
        "doc_id", size.alias("size"), _text_hash().alias("text_hash"), *extra_cols
    )


def assign_record_positions(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot`, `shard`, `position` and `is_split` to `compute_record_stats` output.

    Positions are zero-based within each shard, ordered by virtual slot and ID. Duplicate rows get
    distinct positions. `is_split` flags duplicate texts that are salted across shards. Existing
    columns with these names are overwritten, and all others are preserved.
    """
    text_hash = F.col("text_hash")
    slotted_df = records.drop("position").withColumns(
        {
            "virtual_slot": slot_map.virtual_slot(text_hash, F.col("doc_id")),
            "is_split": slot_map.is_split(text_hash),
        }
    )
    sharded_df = slotted_df.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    order_cols = [F.col(name) for name in ("virtual_slot", "doc_id", "text_hash")]
    numbered_df = add_row_numbers(sharded_df, order_cols, ["shard"], "position")
    return numbered_df.withColumn("position", F.col("position") - 1)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or overwrite the `shard` column on full documents, without a shuffle."""
    virtual_slot = slot_map.virtual_slot(_text_hash(), F.col("doc_id"))
    return docs.withColumn("shard", slot_map.shard(virtual_slot))


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents as Parquet, partitioned by shard, to the new directory `path`."""
    rebalanced_df = assign_shards(docs, slot_map).hint("rebalance", "shard")
    rebalanced_df.write.parquet(path, partitionBy="shard")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _find_skewed_groups(records: DataFrame, slot_map: SlotMap) -> list[tuple[int, int]]:
    """Return the slot and hash of each large, splittable duplicate group, smallest first.

    Each exceeds `TOLERANCE` of the mean shard size, so there are under `1 / TOLERANCE` per shard.
    """
    id_hash = F.xxhash64("doc_id")
    groups_df = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"),
        (F.min(id_hash) < F.max(id_hash)).alias("can_split"),
    )
    skewed_df = groups_df.filter(
        F.col("can_split") & (F.col("size") > slot_map.fair_share() * TOLERANCE)
    )
    sorted_groups = sorted(skewed_df.select("size", "text_hash").collect())
    return [
        (text_hash % len(slot_map.owners), text_hash) for _, text_hash in sorted_groups
    ]


def _find_largest_in_overfull_shards(
    slot_map: SlotMap, skewed_groups: list[tuple[int, int]]
) -> list[int]:
    already_split = set(slot_map.split_groups)
    largest_by_shard = {
        slot_map.owners[slot]: group
        for slot, group in skewed_groups
        if group not in already_split
    }
    return [
        largest_by_shard[shard]
        for shard in slot_map.overfull_shards() & largest_by_shard.keys()
    ]


def _rebalance_slots(current_map: SlotMap, records: DataFrame, shards: int) -> SlotMap:
    """Keep slots that fit their shard; move the rest, largest first, to the least-loaded shard."""
    virtual_slot = current_map.virtual_slot(F.col("text_hash"), F.col("doc_id"))
    bytes_by_slot = dict(records.groupBy(virtual_slot).agg(F.sum("size")).collect())
    slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(len(current_map.owners))]
    capacity = sum(slot_sizes) / shards * (1 + TOLERANCE / shards)

    owners = list(current_map.owners)
    loads = [0] * shards
    unassigned_slots = []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        owner = owners[slot]
        if 0 <= owner < shards and (
            not loads[owner] or loads[owner] + slot_sizes[slot] <= capacity
        ):
            loads[owner] += slot_sizes[slot]
        else:
            unassigned_slots.append(slot)

    load_heap = sorted(zip(loads, range(shards)))
    for slot in unassigned_slots:
        if slot_sizes[slot]:
            load, owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_sizes[slot], owners[slot]))
        else:
            # Assign empty slots round-robin so that future records are distributed evenly.
            owners[slot] = slot % shards
    return SlotMap(
        current_map.version + 1,
        shards,
        owners,
        slot_sizes,
        list(current_map.split_groups),
    )
