"""Assign rows to shards with a consistent hashing lookup table (Maglev hashing; Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized table, and the shards take turns claiming their next
free slot. Every shard therefore gets its quota to within one slot, and adding or removing a shard reassigns few other
rows. Assigning a row takes one hash and one lookup in the broadcast table. No Python code runs on the executors.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from starloom.runtime.session import create_literal_df

TABLE_SIZE = 65_537

# Limits the broadcast size. With 10,000 shards, each still gets about 100 slots, which keeps them balanced within 1%.
MAX_TABLE_SIZE = 2**20


@dataclass(frozen=True)
class ShardTable:
    """Lookup table from slot to shard. Keep the size fixed when the shards change, or nearly all rows will move."""

    owners: Sequence[int]

    @classmethod
    def fill(
        cls, shards: int | Mapping[int, float], size: int = TABLE_SIZE
    ) -> "ShardTable":
        """Build a table from a shard count (equal weights, ids from 0) or a mapping of shard id to positive weight.

        Shards are scheduled by weighted round-robin, with ties broken by the lowest shard id.
        """
        weights = (
            dict.fromkeys(range(shards), 1.0)
            if isinstance(shards, int)
            else dict(shards)
        )
        if not 2 <= size <= MAX_TABLE_SIZE or any(
            size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
        ):
            raise ValueError(
                f"the table size must be a prime of at most {MAX_TABLE_SIZE}"
            )
        if not 0 < len(weights) <= size or not all(
            weight > 0 for weight in weights.values()
        ):
            raise ValueError(
                f"a table of {size} slots takes 1 to {size} shards, with positive weights"
            )

        permutations = {shard: _slot_permutation(shard, size) for shard in weights}
        heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
        slot_to_shard: dict[int, int] = {}
        while len(slot_to_shard) < size:
            _, shard, turn = heap[0]
            slot_to_shard[
                next(slot for slot in permutations[shard] if slot not in slot_to_shard)
            ] = shard
            heapq.heapreplace(heap, ((turn + 1) / weights[shard], shard, turn + 1))
        return cls([slot_to_shard[slot] for slot in range(size)])

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with `slot` and `shard` columns."""
        return create_literal_df(spark, [[self.owners]], "owners array<int>").select(
            posexplode("owners").alias("slot", "shard")
        )

    def moved_share(self, other: "ShardTable") -> float:
        """Return the expected fraction of rows reassigned when `other`, of the same size, replaces this table."""
        return sum(
            old != new for old, new in zip(self.owners, other.owners, strict=True)
        ) / len(self.owners)


def assign_shards(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle. Both depend only on the table and the `keys` columns.

    Rows with equal keys, including null keys, go to the same shard. Other columns are ignored, so even a very large
    source or group of duplicates is spread across all shards.
    """
    df_with_slot = df.withColumn(
        "slot", pmod(xxhash64(*keys), lit(len(table.owners))).cast("int")
    ).drop("shard")
    lookup_df = table.slots(df.sparkSession)
    return df_with_slot.join(
        broadcast(lookup_df), df_with_slot["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def repartition_by_shard(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign shards and repartition by shard for writing. Sorting by slot puts each shard in pseudorandom order.

    Spark splits a shard that is too large for one task into multiple partitions.
    """
    return (
        assign_shards(df, table, keys)
        .hint("rebalance", col("shard"))
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    df: DataFrame, path: str, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write a Parquet partition `shard=<n>` for each non-empty shard, then read the output back and return it.

    Fails if `path` already exists.
    """
    partitioned_df = repartition_by_shard(df, table, keys)
    partitioned_df.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(partitioned_df.schema).parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield each slot once, using a per-shard offset and skip. The size is prime, so any skip visits every slot."""
    offset, skip = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), size - 1
    )
    offset %= size
    return ((offset + i * (skip + 1)) % size for i in range(size))
