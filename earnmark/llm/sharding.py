"""Sharding balanced by byte size, using fixed virtual slots.

Records are hashed into thousands of fixed slots. A small, versioned map assigns each slot to a
shard, so rebalancing updates the map and moves only the reassigned slots. Records are
processed with built-in Spark functions only.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark import files
from earnmark.errors import ConcurrentWriteError, MissingInputError
from earnmark.operators.ordered import rows_before, with_prefix_aggregates

NUM_SLOTS = 8192
ID_BYTES = 8


def add_size_and_text_hash(docs: DataFrame) -> DataFrame:
    """Add `size`, the byte size of the UTF-8 text plus its id, and `text_group`, a hash of the text.

    A null text counts as zero bytes. Existing columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "size": F.octet_length(text).cast("long") + ID_BYTES,
            "text_group": F.xxhash64(text),
        }
    )


@dataclass(frozen=True)
class SlotMap:
    """One version of the assignment of virtual slots to shards.

    Identical texts share a slot, and thus a shard. The exceptions are `split_groups`, which are too
    large for any shard and are salted with `doc_id`; there are fewer of them than shards.
    """

    version: int
    shards: int
    shard_of_slot: Sequence[int]
    split_groups: Sequence[int]

    def slot(self) -> Column:
        """Return an expression for a record's virtual slot, based on `text_group` and `doc_id`."""
        salt = F.when(
            F.col("text_group").isin(list(self.split_groups)), F.col("doc_id")
        )
        return F.pmod(
            F.xxhash64("text_group", salt), F.lit(len(self.shard_of_slot))
        ).cast("int")

    def shard(self) -> Column:
        """Return an expression for a record's shard, based on `text_group` and `doc_id`."""
        return F.split(F.lit(",".join(map(str, self.shard_of_slot))), ",").cast(
            "array<int>"
        )[self.slot()]


@dataclass(frozen=True)
class SlotMapStore:
    """Stores slot map versions as numbered JSON files in a folder. Versions are never overwritten."""

    spark: SparkSession
    folder: str

    def _file(self, version: int) -> str:
        return files.join(self.folder, "versions", f"{version:08d}.json")

    def save(self, slot_map: SlotMap) -> None:
        """Write a new version atomically."""
        content = json.dumps(asdict(slot_map))
        if not files.write_text_atomically(
            self.spark, self._file(slot_map.version), content, self.folder
        ):
            raise ConcurrentWriteError(
                f"{self.folder} already has version {slot_map.version}"
            )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or the latest by default."""
        version = version or files.count_entries(
            self.spark, files.join(self.folder, "versions")
        )
        if not files.exists(self.spark, self._file(version)):
            raise MissingInputError(f"missing input: {self._file(version)}")
        return SlotMap(**json.loads(files.read_text(self.spark, self._file(version))))


def build_slot_map(
    records: DataFrame, num_shards: int, num_slots: int = NUM_SLOTS
) -> SlotMap:
    """Build the initial map from records with `size` and `text_group`, assigning slots largest first to the least-loaded shard."""
    if not 0 < num_shards <= num_slots:
        raise ValueError(f"{num_slots} slots cannot fill {num_shards} shards")
    target_shard_bytes = (records.agg(F.sum("size")).first()[0] or 0) / num_shards
    oversized_groups = (
        records.groupBy("text_group")
        .agg(F.sum("size").alias("bytes"))
        .filter(F.col("bytes") > target_shard_bytes)
    )
    unassigned_map = SlotMap(
        0,
        num_shards,
        [num_shards] * num_slots,
        sorted(row.text_group for row in oversized_groups.collect()),
    )
    return rebalance(records, unassigned_map)


def rebalance(
    records: DataFrame,
    current_map: SlotMap,
    num_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next version of a slot map after the records or the number of shards have changed.

    The slots of removed shards are reassigned. Other slots move only from the most-loaded shard to
    the least-loaded, until those differ by at most `tolerance` of the mean or no move narrows the gap.
    """
    num_shards = num_shards or current_map.shards
    slot_bytes = [0] * len(current_map.shard_of_slot)
    for slot, size in records.groupBy(current_map.slot()).agg(F.sum("size")).collect():
        slot_bytes[slot] = size
    slots_by_shard = _allocate_unassigned_slots(
        current_map.shard_of_slot, slot_bytes, num_shards
    )
    _rebalance_shards(
        slots_by_shard, slot_bytes, tolerance * sum(slot_bytes) / num_shards
    )
    assignments = sorted(
        (slot, shard) for shard, slots in enumerate(slots_by_shard) for slot in slots
    )
    return replace(
        current_map,
        version=current_map.version + 1,
        shards=num_shards,
        shard_of_slot=[s for _, s in assignments],
    )


def _allocate_unassigned_slots(
    shard_of_slot: Sequence[int], slot_bytes: Sequence[int], num_shards: int
) -> list[list[int]]:
    """Allocate every unassigned slot to a shard and return each shard's slots."""
    slots_by_shard = [[] for _ in range(num_shards)]
    unassigned_slots = []
    for slot, shard in enumerate(shard_of_slot):
        (slots_by_shard[shard] if shard < num_shards else unassigned_slots).append(slot)
    loads = sorted(
        (sum(slot_bytes[slot] for slot in slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    )
    for slot in sorted(unassigned_slots, key=slot_bytes.__getitem__, reverse=True):
        load, least_loaded = loads[0]
        heapq.heapreplace(loads, (load + slot_bytes[slot], least_loaded))
        # Spread empty slots evenly, since future records may hash to them.
        slots_by_shard[least_loaded if slot_bytes[slot] else slot % num_shards].append(
            slot
        )
    return slots_by_shard


def _rebalance_shards(
    slots_by_shard: list[list[int]], slot_bytes: Sequence[int], allowed_gap: float
) -> None:
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in slots_by_shard]
    source_shards = set(range(len(slots_by_shard)))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        gap = loads[source] - loads[target]
        if gap <= allowed_gap:
            return
        movable_slots = [
            slot for slot in slots_by_shard[source] if 0 < slot_bytes[slot] < gap
        ]
        if not movable_slots:
            source_shards.remove(source)
            continue
        slot = min(movable_slots, key=lambda slot: abs(2 * slot_bytes[slot] - gap))
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].append(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot` and `shard` to records with `doc_id` and `text_group`, without a shuffle.

    Null ids and texts are hashed like any other value, and duplicate rows go to the same shard. Existing
    columns with the output names are replaced.
    """
    return records.withColumns(
        {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
    )


def add_shard_positions(sharded_records: DataFrame) -> DataFrame:
    """Add each record's contiguous, 0-based `position` in its shard, ordered by virtual slot and `doc_id`."""
    sort_columns = ["virtual_slot", "doc_id", "text_group"]
    packed = sharded_records.drop("position").select(
        "shard", *sort_columns, F.struct("*").alias("record")
    )
    return with_prefix_aggregates(
        packed, ["shard"], sort_columns, position=rows_before()
    ).select("record.*", "position")


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records that change shard between two map versions, with `from_shard` and `shard`. Requires `text_group`."""
    sharded_records = assign_shards(records, new_map).withColumn(
        "from_shard", old_map.shard()
    )
    return sharded_records.filter(F.col("from_shard") != F.col("shard"))


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write documents to a new directory partitioned as `shard=<n>`; large shards may span several files."""
    sort_columns = ["shard", "virtual_slot", "doc_id"]
    sharded_docs = assign_shards(add_size_and_text_hash(docs), slot_map).drop(
        "text_group"
    )
    sharded_docs.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.partitionBy("shard").parquet(output_dir)
