"""Shard assignment by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring, and a key maps to the next node clockwise. If that shard is
full, the key overflows to the next node whose shard has spare capacity. No shard exceeds its capacity, and adding a
shard or new rows reassigns few existing rows.

Rows are only sorted by ring position and counted. The allocation is computed from the per-node counts and applied
as runs of consecutive rows, so its cost is independent of the table size.
"""

import hashlib
import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from rosterspark.llm.ordering import numbers, add_interval_index
from rosterspark.scratch import Scratch


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards, each with ``virtual_nodes`` nodes.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up; more slack reassigns fewer keys.
    With no slack, shard row counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs at least one shard and one virtual node, and no negative slack"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` pairs in clockwise order. Positions do not depend on the number of shards."""
        return sorted(
            (
                int.from_bytes(
                    hashlib.sha256(f"{shard}#{node}".encode()).digest()[:8], signed=True
                ),
                shard,
            )
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [math.ceil(n_rows * (1 + self.slack) / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(
    df: DataFrame, ring: HashRing, scratch: Scratch, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based index within the shard in ring order.

    Rows with the same key, including null, are adjacent on the ring and ordered by content hash. They overflow like
    any other rows, so a key may span shards, and each duplicate row gets its own slot. Existing ``shard`` and ``slot``
    columns are replaced. Empty input gives empty output.

    Ring position depends only on the key, so identical texts are not co-located. Every column is shuffled, so pass
    only those needed.
    """
    data_columns = df.drop("shard", "slot").columns
    content = struct(*(df[f"`{name}`"] for name in data_columns))
    hashed = df.select(
        content.alias("row"), xxhash64(key).alias("position")
    ).withColumns({"digest": xxhash64(to_json("row")), "origin": spark_partition_id()})
    # Salt with the source partition ID so that even identical rows can spread across tasks.
    ordered = hashed.repartitionByRange(
        "position", "digest", "origin"
    ).sortWithinPartitions("position", "digest")
    positions, node_shards = zip(*ring.nodes(), strict=True)
    numbered = add_interval_index(ordered, "passed", "position", positions).select(
        "row",
        (col("passed") + 1).alias("arc"),
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("number"),
    )
    numbered = scratch.table("ring", numbered)

    # Row IDs are consecutive within each (partition, arc) group, and there are at most partitions + arcs such ranges.
    id_ranges = numbered.groupBy("part", "arc").agg(
        F.min("number").alias("first"), count("*").alias("rows")
    )
    runs = list(
        _iter_shard_runs(
            sorted(id_ranges.select("first", "rows", "arc").collect()),
            node_shards,
            ring,
        )
    )
    start_ids, shards, slot_offsets = zip(*runs, strict=True) if runs else ((), (), ())
    return add_interval_index(numbered, "run", "number", start_ids).select(
        "row.*",
        get(numbers(shards), "run").cast("int").alias("shard"),
        (col("number") + get(numbers(slot_offsets), "run")).alias("slot"),
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(folder, partitionBy="shard")


def allocate_arcs_to_shards(
    arc_counts: dict[int, int], node_shards: Sequence[int], free_capacity: list[int]
) -> dict[int, deque[tuple[int, int]]]:
    """Allocate each arc's keys to shards, returning ``(shard, key count)`` pairs per arc in probe order.

    Arc n ends at node n, and the last arc wraps around to node 0. All keys advance one node at a time, so a shard
    accepts its own keys before any overflow. An oversubscribed shard accepts the same proportion from each arc.
    """
    allocations: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    pending, hops = dict(arc_counts), 0
    while pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[node_shards[(arc + hops) % len(node_shards)]].append(arc)
        for shard, arcs in arcs_by_shard.items():
            n_requested = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                n_allocated = min(
                    pending[arc], free_capacity[shard] * pending[arc] // n_requested
                )
                n_requested -= pending[arc]
                free_capacity[shard] -= n_allocated
                pending[arc] -= n_allocated
                if n_allocated:
                    allocations[arc].append((shard, n_allocated))
        pending, hops = {
            arc: n_keys for arc, n_keys in pending.items() if n_keys
        }, hops + 1
    return allocations


def _iter_shard_runs(
    id_ranges: list[tuple[int, int, int]], node_shards: Sequence[int], ring: HashRing
) -> Iterator[tuple[int, int, int]]:
    """Yield the first row ID, shard and slot offset (slot minus row ID) of each run of rows assigned to one shard."""
    arc_counts, shard_counts = Counter(), Counter()
    for _, n_rows, arc in id_ranges:
        arc_counts[arc] += n_rows
    allocations = allocate_arcs_to_shards(
        arc_counts, node_shards, ring.capacities(arc_counts.total())
    )
    for start_id, n_rows, arc in id_ranges:
        while n_rows:
            shard, n_keys = allocations[arc].popleft()
            if n_keys > n_rows:
                allocations[arc].appendleft((shard, n_keys - n_rows))
                n_keys = n_rows
            yield start_id, shard, shard_counts[shard] - start_id
            shard_counts[shard] += n_keys
            start_id = start_id + n_keys
            n_rows = n_rows - n_keys
