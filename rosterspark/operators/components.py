"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
labels every node with a nearby low-ranked node and merges nodes that share a label. With random ranks, each
iteration removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations,
each on a smaller graph. Iteration continues until no edges remain, regardless of graph size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch


def build_star_edges(
    members: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``low, high`` edges from each group's minimum node to its other nodes.

    This gives the same connectivity as generating all pairs within the group.
    """
    hubs = (
        members.groupBy(*keys)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("high"))
        .filter("low != high")
    )
    edges = lookup(
        members.select(*keys, col(node_col).alias("high")),
        hubs.drop("high"),
        keys,
        "inner",
    )
    return edges.filter("low != high").select("low", "high").distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``node, component, size`` for the distinct ``nodes``. A component's ID is its minimum node.

    ``edges`` must have the columns ``low`` and ``high``.
    """
    initial_labels = nodes.toDF("node").withColumn("name", col("node"))
    labelled = scratch.table(
        "named", relabel_nodes(initial_labels, "name", label_components(edges, scratch))
    )
    components = labelled.groupBy("name").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return lookup(labelled, components, ["name"]).drop("name")


def label_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, name`` for every node with an edge.

    ``name`` is the component label, which is an arbitrary node of that component.
    """
    edges, edge_count = scratch.counted_table("edges", edges.select("low", "high"))
    contraction_maps: list[DataFrame] = []
    while edge_count:
        contraction_maps.append(
            scratch.table(
                "renaming", _build_contraction_map(edges, len(contraction_maps))
            )
        )
        edges, edge_count = scratch.counted_table(
            "edges", _contract_edges(edges, contraction_maps[-1])
        )

    labels = contraction_maps.pop() if contraction_maps else edges.toDF("node", "name")
    for contraction_map in reversed(contraction_maps):
        labels = relabel_nodes(contraction_map, "name", labels)
    return labels


def relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its label from ``labels``, leaving unmatched nodes unchanged."""
    joined = lookup(df, labels.toDF(node_col, "new_name"), [node_col])
    return joined.withColumn(node_col, coalesce("new_name", node_col)).drop("new_name")


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    """Follow the lowest-ranked neighbour for two hops and label each node with the lower-ranked of the two.

    This contracts a star graph in a single iteration.
    """
    adjacency = edges.selectExpr("stack(2, low, high, high, low) AS (node, near)")
    hops = adjacency.groupBy("node").agg(
        F.min(struct(xxhash64(lit(seed), "near"), "near")).alias("step")
    )
    two_hops = lookup(
        hops.withColumn("via", col("step.near")), hops.toDF("via", "next_step"), ["via"]
    )
    return two_hops.selectExpr("node", "least(step, next_step).near AS name")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = relabel_nodes(
        relabel_nodes(edges, "low", labels), "high", labels
    ).filter("low != high")
    return relabelled.selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    ).distinct()
