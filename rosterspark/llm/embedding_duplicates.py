"""Find near-duplicate embeddings as the connected components of a cosine similarity graph.

1. Identical vectors are deduplicated into one node, which is assigned a bucket in each random-hyperplane LSH table.
2. In an oversized bucket, the nodes within half the threshold angle of the centroid form a *core*. By the triangle
   inequality they are all linked, so their links are counted without pairwise comparisons.
3. Buckets are split into *tiles* of at most two blocks, where candidates are selected from the signatures alone.
4. Only candidates are joined to their vectors to compute exact cosine similarity. Each tile returns link counts and
   a spanning forest instead of individual pairs.
5. The forests are merged into connected components.

A pair is counted only in the first hash table where it collides, and bucket sizes are not capped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first

from rosterspark.llm.batches import to_binary_array, to_dense_matrix
from rosterspark.llm.hyperplanes import VECTORS_PER_BUCKET, Hyperplanes
from rosterspark.llm.tiles import (
    TILE_KEYS,
    binary_column_to_matrix,
    split_tile,
    assign_tiles,
)
from rosterspark.operators.components import label_components, relabel_nodes
from rosterspark.operators.first_rows import union_by_name
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch

THRESHOLD = 0.95
RECALL = 0.9999
BLOCK_NODES = 4 * VECTORS_PER_BUCKET

# Nodes outside a bucket's largest core (kind 0) are compared with all nodes; those inside (kind 1) only with kind 0.
_PARTNER_KINDS = ([0, 1], [0])
# Prevents floating-point rounding from wrongly assigning a node to a core.
_CORE_MARGIN = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    scratch: Scratch,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` per row. A component's lowest ID is its label and is ``kept``.

    Pairs whose double-precision cosine similarity is below ``threshold`` are never linked. A pair at the threshold is
    found with probability ``recall`` regardless of input size, and more similar pairs with higher probability.

    Vectors that are null, empty, zero or contain a null or non-finite element have no links. Shorter vectors are
    treated as zero-padded. Duplicate rows are linked to each other and get the same result, and null IDs rank last.
    Other columns are ignored, and empty input produces empty output.
    """
    planes = Hyperplanes.for_corpus(embeddings.count(), threshold, recall)
    hashed = scratch.table("signed", _add_lsh_signatures(embeddings, planes))
    node_aggs = (first(name).alias(name) for name in ("signs", "buckets", "embedding"))
    deduplicated = (
        hashed.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), *node_aggs)
    )
    nodes = scratch.table("nodes", deduplicated)

    cores = scratch.table("cores", _assign_cores(nodes, planes, block_nodes, scratch))
    candidates = scratch.table(
        "hopeful",
        _filter_candidate_tiles(_tiles(nodes, cores, block_nodes, scratch), planes),
    )
    candidates = candidates.join(nodes.select("node", "copies", "embedding"), "node")
    matches = scratch.table(
        "found",
        union_by_name(
            [_verify_candidates(candidates, planes), _count_core_links(cores)]
        ),
    )

    edges = (
        matches.filter("node != leader")
        .selectExpr("leader AS low", "node AS high")
        .distinct()
    )
    links = union_by_name(
        [matches, nodes.selectExpr("node", "copies - 1 AS links").filter("links > 0")]
    )
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("n_links"))
        .withColumn("name", col("node"))
    )
    linked_nodes = relabel_nodes(linked_nodes, "name", label_components(edges, scratch))
    labelled = scratch.table(
        "named", lookup(hashed.select("vec_id", "node"), linked_nodes, ["node"])
    )
    linked = labelled.filter("name IS NOT NULL")
    singletons = labelled.filter("name IS NULL")
    min_ids = linked.groupBy("name").agg(F.min("vec_id").alias("component_id"))
    result = union_by_name(
        [
            lookup(linked, min_ids, ["name"]),
            singletons.withColumn("component_id", col("vec_id")),
        ]
    )
    return result.selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _add_lsh_signatures(embeddings: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Return ``vec_id, embedding, node, signs, buckets``. ``node`` is the unit vector's hash, or null if invalid."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _normalize_embeddings(batch["embedding"])
            signatures = planes.signs(vectors)
            row_offsets = np.arange(len(batch) + 1)
            digests = [
                xxhash.xxh3_128_digest(vector.tobytes().rstrip(b"\0"))
                for vector in vectors
            ]
            new_columns = {
                "node": pa.array(digests, pa.binary(), mask=~vectors.any(axis=1)),
                "signs": to_binary_array(
                    signatures.ravel(), row_offsets * planes.words
                ),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * planes.tables, planes.buckets(signatures).ravel()
                ),
            }
            yield pa.record_batch(
                [*batch.columns, *new_columns.values()],
                [*batch.column_names, *new_columns],
            )

    inputs = embeddings.select(col("vec_id").cast("long"), "embedding")
    return inputs.mapInArrow(
        compute_signatures,
        f"{inputs.schema.toDDL()}, node binary, signs binary, buckets array<long>",
    )


def _assign_cores(
    nodes: DataFrame, planes: Hyperplanes, block_nodes: int, scratch: Scratch
) -> DataFrame:
    """Return ``node, copies, core``. Only each node's largest bucket is checked, since a tight cluster shares it."""
    min_cosine = math.cos(math.acos(planes.threshold) / 2) + _CORE_MARGIN

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _normalize_embeddings(batch["embedding"])
            directions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * vectors.shape[1], vectors.ravel()
            )
            yield batch.select(["node", "copies", "core"]).append_column(
                "direction", directions
            )

    members = nodes.select("node", explode("buckets").alias("bucket"))
    oversized = scratch.table(
        "crowded", members.groupBy("bucket").count().filter(col("count") > block_nodes)
    )
    top_bucket = expr("max(struct(count, bucket)).bucket AS core")
    assigned = scratch.table(
        "chosen",
        lookup(members, oversized, ["bucket"], "inner").groupBy("node").agg(top_bucket),
    )
    schema = "node binary, copies long, core long, direction array<double>"
    candidates = scratch.table(
        "crowd",
        nodes.drop("signs", "buckets")
        .join(assigned, "node")
        .mapInArrow(normalize, schema),
    )

    sums = (
        candidates.selectExpr("core", "posexplode(direction)")
        .groupBy("core", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy("core").agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS centre"),
        expr("sqrt(sum(total * total)) AS norm"),
    )
    dot_product = expr(
        "aggregate(zip_with(direction, centre, (x, y) -> zeroifnull(x * y)), 0D, (sum, x) -> sum + x)"
    )
    core_members = lookup(candidates, centroids, ["core"]).filter(
        dot_product > min_cosine * col("norm")
    )
    return core_members.select("node", "copies", "core")


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("leader")
    )
    return lookup(cores, totals, ["core"]).selectExpr(
        "node", "total - copies AS links", "leader"
    )


def _tiles(
    nodes: DataFrame, cores: DataFrame, block_nodes: int, scratch: Scratch
) -> DataFrame:
    """Assign nodes to tiles. Materialize small join sides so Spark knows their size before shuffling the large ones."""
    members = lookup(nodes, cores.drop("copies"), ["node"])
    members = members.select(
        explode("buckets").alias("bucket"), "node", "signs", "core"
    )
    sizes = members.filter("core IS NOT NULL").groupBy("bucket", "core").count()
    largest = scratch.table(
        "largest",
        sizes.groupBy("bucket").agg(expr("max(struct(count, core)).core AS largest")),
    )
    with_kinds = lookup(members, largest, ["bucket"]).selectExpr(
        *members.columns, "if(core = largest, 1, 0) AS kind"
    )
    return assign_tiles(with_kinds, _PARTNER_KINDS, block_nodes, scratch).drop("kind")


def _filter_candidate_tiles(tiles: DataFrame, planes: Hyperplanes) -> DataFrame:
    def filter_tile(tile: pa.Table) -> pa.Table:
        tile, candidates = _candidates(tile, planes)
        return tile.filter(_sum_neighbor_weights(candidates, np.ones(len(tile), bool)))

    return tiles.groupBy(*TILE_KEYS).applyInArrow(filter_tile, tiles.schema)


def _verify_candidates(tiles: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Return ``node, links, leader`` per tile: each node's linked row count and the lowest node in its component."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile, candidates = _candidates(tile, planes)
        vectors = _normalize_embeddings(tile["embedding"].combine_chunks())
        col_offset = len(tile) - candidates.shape[1]
        adjacency = candidates & (
            vectors[: len(candidates)] @ vectors[col_offset:].T >= planes.threshold
        )
        links, (rows, columns) = _sum_neighbor_weights(
            adjacency, tile["copies"].to_numpy()
        ), np.nonzero(adjacency)
        roots = _find_component_roots(len(tile), rows, col_offset + columns)
        return pa.table(
            {"node": tile["node"], "links": links, "leader": tile["node"].take(roots)}
        ).filter(links > 0)

    return tiles.groupBy(*TILE_KEYS).applyInArrow(
        verify_tile, "node binary, links long, leader binary"
    )


def _candidates(tile: pa.Table, planes: Hyperplanes) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted tile and a mask of candidate pairs between its low block (rows) and high block (columns)."""
    tile, rows, columns = split_tile(tile)
    cores = tile["core"].fill_null(-1).to_numpy()
    pair_mask = (rows < columns) & ((cores[rows] != cores[columns]) | (cores[rows] < 0))
    return tile, planes.candidates(
        tile["bucket"][0].as_py(), binary_column_to_matrix(tile, "signs"), pair_mask
    )


def _sum_neighbor_weights(adjacency: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total weight of each node's neighbors."""
    totals = np.zeros_like(weights)
    col_offset = len(weights) - adjacency.shape[1]
    totals[: len(adjacency)] += adjacency @ weights[col_offset:]
    totals[col_offset:] += weights[: len(adjacency)] @ adjacency
    return totals


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's connected component, using tree hooking and pointer jumping."""
    parents = np.arange(count)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize in double precision, returning zeros for invalid vectors. Rescaling first avoids overflow."""
    vectors = to_dense_matrix(embeddings, np.float64)
    vectors[~np.isfinite(vectors).all(axis=1)] = 0
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
