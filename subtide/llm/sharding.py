"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Each record is hashed into one of thousands of virtual slots. Only per-slot byte totals are collected, and whole
slots are assigned to shards. When the data or shard count changes, the next version of the map reassigns a few
slots, and records in all other slots do not move.
"""

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from subtide.errors import UnusableInput
from subtide.functions.columns import ColumnOrName, as_column
from subtide.operators.ranking import with_rank

VIRTUAL_SLOTS = 16_384

# A group stays co-located unless it would exceed this fraction of a shard.
MAX_GROUP_SHARE = 0.5

_SHARD_MAP_SCHEMA = (
    "n_shards long, shards array<long>, spread array<long>, version long"
)


@dataclass(frozen=True)
class SlotMap:
    """Maps virtual slots to shards. ``spread`` holds the hashes of oversized groups, which are distributed by key."""

    version: int
    n_shards: int
    shards: Sequence[int]
    spread: Sequence[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``. Existing versions are never overwritten."""
        list_type = pa.list_(pa.int64())
        columns = [
            [self.n_shards],
            pa.array([self.shards], list_type),
            pa.array([self.spread], list_type),
        ]
        df = spark.createDataFrame(
            pa.table(columns, names=["n_shards", "shards", "spread"])
        )
        df.write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load the given version from ``folder``, defaulting to the latest."""
        versions = spark.read.schema(_SHARD_MAP_SCHEMA).parquet(folder)
        if version is not None:
            versions = versions.filter(col("version") == version)
        row = versions.orderBy(desc("version")).first()
        if row is None:
            raise UnusableInput(f"{folder} holds no such version of a slot map.")
        return cls(**row.asDict())


@dataclass(frozen=True)
class Sharder:
    """Shards records by ``key``, balanced on ``size`` in bytes. Records in the same ``group`` share a slot.

    Null is a valid key or group, and a null or negative size counts as 0. Duplicate rows go to the same
    shard. Empty input yields an evenly distributed slot map and empty output.
    """

    key: ColumnOrName
    size: ColumnOrName
    group: ColumnOrName | None = None

    def plan(
        self, records: DataFrame, n_shards: int, n_slots: int = VIRTUAL_SLOTS
    ) -> SlotMap:
        """Build version 1 of a slot map. Shard sizes differ by at most the size of the largest slot."""
        _check_shard_count(n_shards, n_slots)
        oversized_groups = self._oversized_groups(records, n_shards)
        sizes = self._slot_sizes(records, n_slots, oversized_groups)
        shards = [slot % n_shards for slot in range(n_slots)]
        _assign_slots_to_shards(
            (slot for slot in range(n_slots) if sizes[slot]),
            sizes,
            shards,
            [0] * n_shards,
        )
        return SlotMap(1, n_shards, shards, oversized_groups)

    def rebalance(
        self, records: DataFrame, current: SlotMap, n_shards: int | None = None
    ) -> SlotMap:
        """Build the next version of a slot map for ``records``, optionally with a new shard count.

        Records keep their slot unless their group has become oversized. A shard releases slots only up to its
        excess over the mean load, which keeps data movement close to the minimum.
        """
        n_shards = current.n_shards if n_shards is None else n_shards
        _check_shard_count(n_shards, len(current.shards))
        oversized_groups = sorted(
            {*current.spread, *self._oversized_groups(records, n_shards)}
        )
        sizes = self._slot_sizes(records, len(current.shards), oversized_groups)
        loads = [0] * max(n_shards, current.n_shards)
        for slot, shard in enumerate(current.shards):
            loads[shard] += sizes[slot]
        mean_load = sum(sizes) / n_shards
        slots_to_move = []
        for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
            shard = current.shards[slot]
            if sizes[slot] and (
                shard >= n_shards or loads[shard] - sizes[slot] >= mean_load
            ):
                loads[shard] -= sizes[slot]
                slots_to_move.append(slot)
        shards = [
            shard if shard < n_shards else slot % n_shards
            for slot, shard in enumerate(current.shards)
        ]
        _assign_slots_to_shards(slots_to_move, sizes, shards, loads[:n_shards])
        return SlotMap(current.version + 1, n_shards, shards, oversized_groups)

    def assign(self, records: DataFrame, slot_map: SlotMap) -> DataFrame:
        """Add or replace ``virtual_slot`` and ``shard``, without a shuffle."""
        slot = self._slot(len(slot_map.shards), slot_map.spread)
        # Pass the map as a JSON literal to make one JVM call instead of one per slot.
        shards = from_json(lit(str(list(slot_map.shards))), "array<int>")
        return records.withColumn("virtual_slot", slot).withColumn(
            "shard", shards[col("virtual_slot")]
        )

    def number(self, assigned: DataFrame, out: str = "position") -> DataFrame:
        """Add or replace ``out`` with a gapless, zero-based row number per shard, ordered by slot and key.

        Shards are ranked in slices, so a shard does not have to fit in a single task.
        """
        key = as_column(self.key).alias("key")
        keyed = assigned.select("shard", "virtual_slot", key, struct("*").alias("row"))
        ranked = with_rank(keyed, ["virtual_slot", "key"], within=["shard"])
        return ranked.select(
            col("row").withField(out, col("rank") - 1).alias("row")
        ).select("row.*")

    def write(self, records: DataFrame, slot_map: SlotMap, folder: str) -> None:
        """Write Parquet partitioned by shard. Each file covers a slot range, so it can move with those slots."""
        sort_cols = ["shard", "virtual_slot", as_column(self.key)]
        partitioned = (
            self.assign(records, slot_map)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        partitioned.write.partitionBy("shard").parquet(folder)

    def _slot(self, n_slots: int, oversized_groups: Sequence[int]) -> Column:
        slot_hash = xxhash64(self.key)
        if self.group is not None:
            group_hash = xxhash64(self.group)
            slot_hash = when(
                group_hash.isin(list(oversized_groups)), slot_hash
            ).otherwise(group_hash)
        return pmod(slot_hash, lit(n_slots)).cast("int")

    def _bytes(self) -> Column:
        return F.sum(greatest(as_column(self.size).cast("long"), lit(0))).alias("bytes")

    def _slot_sizes(
        self, records: DataFrame, n_slots: int, oversized_groups: Sequence[int]
    ) -> list[int]:
        sizes = dict(
            records.groupBy(self._slot(n_slots, oversized_groups))
            .agg(self._bytes())
            .collect()
        )
        return [sizes.get(slot, 0) for slot in range(n_slots)]

    def _oversized_groups(self, records: DataFrame, n_shards: int) -> list[int]:
        """Return the hashes of oversized groups. There are fewer than ``n_shards / MAX_GROUP_SHARE``."""
        if self.group is None:
            return []
        max_bytes = (
            (records.agg(self._bytes()).first()[0] or 0) / n_shards * MAX_GROUP_SHARE
        )
        group_sizes = records.groupBy(xxhash64(self.group)).agg(self._bytes())
        return sorted(
            group_hash
            for group_hash, _ in group_sizes.filter(col("bytes") > max_bytes).collect()
        )


def _check_shard_count(n_shards: int, n_slots: int) -> None:
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"The number of shards must lie between 1 and {n_slots}.")


def _assign_slots_to_shards(
    slots: Iterable[int], sizes: Sequence[int], shards: list[int], loads: Sequence[int]
) -> None:
    """Greedily assign slots, largest first, to the least-loaded shard. Updates ``shards`` in place."""
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(slots, key=lambda slot: -sizes[slot]):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shards[slot]))
