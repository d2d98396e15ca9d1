import bisect
import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from rosterspark.llm import queries
from rosterspark.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import assert_no_python, documents, edge_case_documents
from tests.support import assert_same_rows, rows, settings


def get_shard_assignments(spark, scratch, ring, num_keys):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return dict(
            rows(
                assign_shards(spark.range(num_keys).toDF("doc_id"), ring, scratch).drop(
                    "slot"
                )
            )
        )


def assert_balanced_and_gapless(assigned_df, num_shards):
    shard_slots = rows(assigned_df.select("shard", "slot"))
    loads = Counter(shard for shard, _ in shard_slots)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    assert_same_rows(
        shard_slots,
        [(shard, slot) for shard in range(num_shards) for slot in range(loads[shard])],
    )


@pytest.mark.parametrize("ring", [HashRing(8), HashRing(5, virtual_nodes=2, slack=0.1)])
def test_clockwise_probing_skips_only_full_shards(spark, scratch, ring):
    assignments = get_shard_assignments(spark, scratch, ring, 5003)
    nodes = ring.nodes()
    loads = Counter(assignments.values())
    capacities = ring.capacities(5003)
    assert all(loads[shard] <= capacity for shard, capacity in enumerate(capacities))
    primary_counts = Counter()
    retained_counts = Counter()
    for key, position in rows(spark.range(5003).select("id", xxhash64("id"))):
        node_index = bisect.bisect(nodes, (position, ring.shards)) % len(nodes)
        primary_counts[nodes[node_index][1]] += 1
        retained_counts[nodes[node_index][1]] += (
            nodes[node_index][1] == assignments[key]
        )
        while (probed_shard := nodes[node_index % len(nodes)][1]) != assignments[key]:
            assert loads[probed_shard] == capacities[probed_shard]
            node_index += 1
    assert retained_counts == {
        shard: min(primary_counts[shard], capacities[shard]) for shard in primary_counts
    }


@pytest.mark.parametrize(
    "ring",
    [
        HashRing(8),
        HashRing(3, virtual_nodes=2),
        HashRing(5, virtual_nodes=4, slack=0.05),
    ],
)
def test_shards_and_slots_match_sequential_reference(spark, scratch, ring):
    keys_df = spark.range(2003).toDF("doc_id")
    nodes = ring.nodes()
    sorted_keys = sorted(rows(keys_df.select(xxhash64("doc_id"), "doc_id")))
    arc_by_key = {
        key: bisect.bisect(nodes, (position, ring.shards))
        for position, key in sorted_keys
    }
    free_slots, assignments, hops = ring.capacities(len(arc_by_key)), {}, 0
    while unassigned := [key for key in arc_by_key if key not in assignments]:
        for shard in range(ring.shards):
            candidates = [
                key
                for key in unassigned
                if nodes[(arc_by_key[key] + hops) % len(nodes)][1] == shard
            ]
            while candidates:
                arc_keys = [
                    key
                    for key in candidates
                    if arc_by_key[key] == arc_by_key[candidates[0]]
                ]
                accepted = arc_keys[
                    : free_slots[shard] * len(arc_keys) // len(candidates)
                ]
                assignments |= dict.fromkeys(accepted, shard)
                free_slots[shard], candidates = (
                    free_slots[shard] - len(accepted),
                    candidates[len(arc_keys) :],
                )
        hops += 1

    slot_counters = [itertools.count() for _ in range(ring.shards)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(keys_df, ring, scratch)
    assert_same_rows(
        assigned_df,
        [
            (key, assignments[key], next(slot_counters[assignments[key]]))
            for key in arc_by_key
        ],
    )


def test_document_shards_does_not_materialize_text(spark, small_tables):
    stored_df = spark.read.parquet(
        *queries.document_shards(spark, small_tables).inputFiles()
    )
    assert "string" not in stored_df.schema.simpleString()


def test_adding_a_shard_or_rows_reassigns_few_keys(spark, scratch):
    before = get_shard_assignments(spark, scratch, HashRing(8), 20_000)
    for ring, num_keys, max_moved_fraction in (
        (HashRing(9), 20_000, 0.17),
        (HashRing(8), 21_000, 0.02),
    ):
        after = get_shard_assignments(spark, scratch, ring, num_keys)
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(
    spark, scratch, tmp_path
):
    df = documents(spark, edge_case_documents())
    assigned_df = assign_shards(df, HashRing(8), scratch)
    assert_no_python(assigned_df)
    assert_balanced_and_gapless(assigned_df, 8)
    assert_same_rows(assigned_df.drop("shard", "slot"), df.drop("shard", "slot"))
    write_shards(
        assigned_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards")
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 8


def test_hot_key_overflows_into_other_shards(spark, scratch):
    skewed_df = spark.range(0, 3000, 1, 6).selectExpr(
        "decode(id % 3, 0, 1, 1, NULL, id) AS doc_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_balanced_and_gapless(assign_shards(skewed_df, HashRing(8), scratch), 8)


def test_handles_fewer_rows_than_shards_and_empty_input(spark, scratch):
    assert len(set(get_shard_assignments(spark, scratch, HashRing(8), 3).values())) == 3
    assert assign_shards(documents(spark, []), HashRing(8), scratch).collect() == []
    with pytest.raises(ValueError):
        HashRing(0)
