"""Cluster near-duplicate documents as the connected components of a graph of similar pairs.

1. Identical texts are collapsed into one node, and nodes that share an Order MinHash sketch form a bucket.
2. Each node is aligned with one other, its *hub*: the most central node in most of its buckets. This connects groups
   of duplicates of any size.
3. Some buckets still span several clusters, mostly because unrelated texts share a passage. A node is pruned from
   them if the k-mers of all other clusters combined cover too few of its words.
4. Heavily overlapping buckets are merged. Sketches are compared one tile at a time, and only candidates from different
   clusters are aligned. Each pair comes from just one bucket and one pass, and pairs rejected in step 2 are skipped.

As a result, no bucket is capped or exploded into all of its pairs, no similar candidate is lost, and no pair is aligned
twice. Texts made of the same passages in different orders do reach step 4 together, where their sketches are compared
pairwise. The documents are scanned more than once, so they should be a materialized table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from rosterspark.llm.batches import to_binary_array, flatten_bytes, slices
from rosterspark.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    WORD_HASH_DTYPE,
    OrderMinHash,
    hash_words,
)
from rosterspark.llm.screening import filter_possible_matches, flag_possible_matches
from rosterspark.llm.tables import select_texts
from rosterspark.llm.tiles import (
    TILE_KEYS,
    binary_column_to_matrix,
    split_tile,
    assign_tiles,
)
from rosterspark.operators.components import label_components, relabel_nodes
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch

# Approximate number of pivots per bucket in the first pass of step 4, and the factor by which it grows in each later
# pass. Nodes that one pass connects are not compared with each other again.
PIVOTS = 32
_BLOCK_NODES = 256
_POOL_WORDS = 1 << 18
_KMER_QUERY_SCHEMA = "kmer long, pool long, name_min long, name_max long"

# A node's kind is a bitmask: whether it is a pivot, and whether it is outside its bucket's largest cluster. Two nodes
# are compared if the bitwise OR of their kinds has both flags set.
_PIVOT, _OUTSIDER, _BOTH = 1, 2, 3
_PARTNER_KINDS = [
    [other for other in range(_BOTH + 1) if kind | other == _BOTH]
    for kind in range(_BOTH + 1)
]


def cluster_near_duplicates(
    documents: DataFrame, scratch: Scratch, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign every row to a near-duplicate cluster and return ``doc_id, class_id, class_size, kept``.

    A cluster is identified by its lowest document ID, and that document is flagged as ``kept``.

    Case, whitespace and punctuation around words are ignored. Null and blank texts form one cluster, and a text with
    fewer than k words matches only equal texts. Texts are sketched and aligned in full, whatever their length.
    Duplicate rows are each counted and get the same result; null IDs sort last. Other columns are ignored, and empty
    input gives empty output.
    """
    labeled = _assign_cluster_labels(documents, scratch, method)
    clustered = lookup(labeled, _summarize_clusters(labeled), ["name"])
    return clustered.selectExpr(
        "doc_id",
        "class_id",
        "class_size",
        "doc_id <=> class_id AND node = kept_node AS kept",
    )


def keep_one_per_class(
    documents: DataFrame, scratch: Scratch, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, preserving all columns.

    The row with the lowest ID is kept, and ties are broken by the lowest JSON representation.
    """
    labeled = _assign_cluster_labels(documents, scratch, method)
    clusters = _summarize_clusters(labeled)
    duplicates = lookup(labeled, clusters.filter("class_size > 1"), ["name"], "semi")
    flagged = flag_possible_matches(
        documents.select(_hash_text().alias("node"), struct("*").alias("row")),
        duplicates,
        "node",
        scratch,
    )

    join_key = expr(
        "struct(bigint(row.doc_id) AS class_id, node AS kept_node) AS identity"
    )
    min_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    deduplicated = flagged.filter("may_match").groupBy(join_key).agg(min_row)
    representatives = deduplicated.join(
        clusters.selectExpr("struct(class_id, kept_node) AS identity"), "identity"
    )
    return (
        flagged.filter("NOT may_match")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _assign_cluster_labels(
    documents: DataFrame, scratch: Scratch, method: OrderMinHash
) -> DataFrame:
    """Return ``doc_id, node, name`` for every row, where ``name`` is the cluster label."""
    texts = select_texts(documents).withColumn("node", _hash_text())
    sketches = scratch.table("sketches", _compute_sketches(texts, method))
    members = _find_bucket_members(sketches, method, scratch)
    nodes = scratch.table("nodes", _assign_hubs(members, method))
    candidate_texts = (
        filter_possible_matches(texts, nodes, "node", scratch)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    words = scratch.table("words", _words(candidate_texts.join(nodes, "node")))

    hub_pairs = words.filter("hub IS NOT NULL").selectExpr(
        "node AS low", "hub AS high", "words"
    )
    hub_labels = scratch.table(
        "names",
        label_components(_aligned(hub_pairs, words.filter("leads"), method), scratch),
    )
    labeled = scratch.table(
        "named",
        relabel_nodes(
            members.selectExpr("node", "buckets", "node AS name"), "name", hub_labels
        ),
    )
    unresolved = scratch.table("unsettled", _find_unresolved_nodes(labeled, method))
    unresolved = filter_possible_matches(
        words.drop("leads"), unresolved, "node", scratch
    ).join(unresolved, "node")
    candidate_nodes = scratch.table(
        "hopeful",
        _filter_by_kmer_coverage(scratch.table("open", unresolved), method, scratch),
    )
    label_mappings = _resolve_candidates(candidate_nodes, method, scratch)

    final_labels = words.selectExpr("node", "node AS name")
    for mapping in [hub_labels, *label_mappings]:
        final_labels = relabel_nodes(final_labels, "name", mapping)
    return scratch.table(
        "classified",
        relabel_nodes(
            sketches.selectExpr("doc_id", "node", "node AS name"), "name", final_labels
        ),
    )


def _summarize_clusters(labeled: DataFrame) -> DataFrame:
    representative = expr("min(struct(doc_id IS NULL, doc_id, node)) AS lowest")
    clusters = labeled.groupBy("name").agg(
        representative, expr("count(*) AS class_size")
    )
    return clusters.selectExpr(
        "name", "lowest.doc_id AS class_id", "lowest.node AS kept_node", "class_size"
    )


def _hash_text() -> Column:
    """Return the first 128 bits of the text's SHA-256, used as its node ID."""
    return expr("unhex(left(sha2(coalesce(text, ''), 256), 32))")


def _find_bucket_members(
    sketches: DataFrame, method: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Return ``node, buckets, standing`` for nodes in at least ``min_shared`` buckets that contain other nodes.

    ``standing`` is a centrality score, the total size of a node's buckets: the node in the largest buckets has the
    fewest edits of its own.
    """
    exploded = sketches.select("node", explode("sketches").alias("bucket"))
    has_multiple_nodes = expr("min(xxhash64(node)) != max(xxhash64(node)) AS is_mixed")
    shared_buckets = (
        exploded.groupBy("bucket")
        .agg(expr("count(*) AS size"), has_multiple_nodes)
        .filter("is_mixed")
        .drop("is_mixed")
    )
    shared_buckets = scratch.table("shared", shared_buckets)
    members = lookup(
        filter_possible_matches(exploded, shared_buckets, "bucket", scratch),
        shared_buckets,
        ["bucket"],
        "inner",
    )
    nodes = members.groupBy("node").agg(expr("collect_set((bucket, size)) AS places"))
    eligible_nodes = nodes.filter(size("places") >= method.min_shared)
    centrality_expr = (
        "aggregate(places.size, 0L, (sum, size) -> sum + size) AS standing"
    )
    return scratch.table(
        "members",
        eligible_nodes.selectExpr("node", "places.bucket AS buckets", centrality_expr),
    )


def _assign_hubs(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each ``node``, whether it ``leads`` a bucket, and its ``hub``.

    A hub always ranks above its node, so no pair is generated twice.
    """
    members = nodes.select("node", "standing", explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        expr("max(struct(standing, node)).node AS leader")
    )
    leaders_by_node = lookup(members.drop("standing"), leaders, ["bucket"]).groupBy(
        "node"
    )
    vote_count_expr = "(size(filter(leaders, it -> it = hub)) AS votes, hub)"
    hub_votes_expr = (
        f"transform(array_except(leaders, array(node)), hub -> {vote_count_expr})"
    )
    return leaders_by_node.agg(collect_list("leader").alias("leaders")).selectExpr(
        "node",
        "array_contains(leaders, node) AS leads",
        f"array_max(filter({hub_votes_expr}, it -> it.votes >= {method.min_shared})).hub AS hub",
    )


def _find_unresolved_nodes(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``node, name`` for nodes in at least ``min_shared`` buckets that span multiple clusters."""
    members = nodes.select("node", "name", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        expr("min(xxhash64(name)) != max(xxhash64(name)) AS is_open")
    )
    counts = (
        lookup(members, buckets.filter("is_open"), ["bucket"], "semi")
        .groupBy("node", "name")
        .count()
    )
    return counts.filter(col("count") >= method.min_shared).drop("count")


def _filter_by_kmer_coverage(
    nodes: DataFrame, method: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Keep the nodes that could match another cluster, adding their ``size`` in words and their ``reach``.

    ``reach`` is the number of words covered by a k-mer from another cluster, an upper bound on the matches in any
    alignment. K-mers are looked up per pool of nodes, so a very common k-mer costs one row per pool rather than one
    per occurrence.
    """

    def aggregate_kmers(pool: pa.Table) -> pa.Table:
        kmers, offsets = method.kmers(
            *_unpack_word_hashes(pool["words"].combine_chunks())
        )
        repeated_columns = {
            name: np.repeat(pool[name].to_numpy(), np.diff(offsets))
            for name in ("pool", "name")
        }
        grouped = pa.table({"kmer": kmers.view(np.int64), **repeated_columns}).group_by(
            ["kmer", "pool"], use_threads=False
        )
        return grouped.aggregate([("name", "min"), ("name", "max")])

    def filter_pool(pool: pa.Table, pool_shared_kmers: pa.Table) -> pa.Table:
        words, offsets = _unpack_word_hashes(pool["words"].combine_chunks())
        coverage = method.reaches(
            words, offsets, pool_shared_kmers["kmer"].to_numpy().view(np.uint64)
        )
        return pool.append_column("reach", [coverage]).filter(
            coverage >= method.threshold * np.diff(offsets) - ROUNDING_TOLERANCE
        )

    with_size = nodes.withColumn(
        "size", expr(f"length(words) DIV {WORD_HASH_DTYPE.itemsize}")
    )
    num_pools = with_size.agg(zeroifnull(F.sum("size"))).first()[0] // _POOL_WORDS + 1
    pooled = with_size.withColumn("pool", pmod(xxhash64("node"), lit(num_pools)))
    by_pool = pooled.select("pool", "words", xxhash64("name").alias("name")).groupBy(
        "pool"
    )
    pool_kmers = scratch.table(
        "asked", by_pool.applyInArrow(aggregate_kmers, _KMER_QUERY_SCHEMA)
    )
    shared_kmers = (
        pool_kmers.groupBy("kmer")
        .agg(expr("min(name_min) != max(name_max) AS crosses"))
        .filter("crosses")
    )
    shared_kmers = scratch.table("crossing", shared_kmers.select("kmer"))
    matched_kmers = lookup(
        filter_possible_matches(
            pool_kmers.select("pool", "kmer"), shared_kmers, "kmer", scratch
        ),
        shared_kmers,
        ["kmer"],
        "semi",
    )
    cogrouped = pooled.groupBy("pool").cogroup(matched_kmers.groupBy("pool"))
    return cogrouped.applyInArrow(
        filter_pool, pooled.schema.toNullable().add("reach", "long")
    ).drop("pool")


def _resolve_candidates(
    nodes: DataFrame, method: OrderMinHash, scratch: Scratch
) -> list[DataFrame]:
    """Return the label mappings, one per pass, that merge the clusters of all similar candidates.

    Each pass picks pivots in every bucket, compares them with all of the bucket's nodes from other clusters, and then
    removes them from the bucket.
    """

    def add_sketch_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            result = batch.drop_columns(["name", "words"])
            row_offsets = np.arange(len(batch) + 1)
            sketches = method.sketch(*_unpack_word_hashes(batch["words"]))
            for name, values in sketches._asdict().items():
                result = result.append_column(
                    name, to_binary_array(values.ravel(), row_offsets * values.shape[1])
                )
            yield result.append_column("buckets", _to_list_array(sketches.hashes))

    schema = f"{nodes.drop('name', 'words').schema.toDDL()}, hashes binary, minima binary, buckets array<long>"
    node_sketches = scratch.table(
        "described", nodes.mapInArrow(add_sketch_columns, schema)
    )
    entries = node_sketches.join(nodes, "node").select(
        explode("buckets").alias("bucket"), "node", "name"
    )
    entries = scratch.table("merged", _merge_buckets(entries))
    label_mappings, num_pivots = [], PIVOTS
    while True:
        entries, num_remaining = scratch.counted_table(
            "entries", _classify_entries(entries, num_pivots)
        )
        if not num_remaining:
            return label_mappings
        tiles = assign_tiles(entries, _PARTNER_KINDS, _BLOCK_NODES, scratch).join(
            node_sketches.drop("buckets"), "node"
        )
        pairs = scratch.table("pairs", _candidates(tiles, method))
        with_words = lookup(
            pairs, nodes.selectExpr("node AS low", "words"), ["low"], "inner"
        )
        edges = _aligned(with_words, nodes, method).selectExpr(
            "low_name AS low", "high_name AS high"
        )
        label_mappings.append(
            scratch.table("names", label_components(edges.distinct(), scratch))
        )
        non_pivots = entries.filter(f"kind & {_PIVOT} = 0").groupBy("node", "name")
        non_pivots = relabel_nodes(
            non_pivots.agg(expr("collect_list((bucket, parts)) AS buckets")),
            "name",
            label_mappings[-1],
        )
        entries = non_pivots.select(inline("buckets"), "node", "name")
        num_pivots *= PIVOTS


def _merge_buckets(entries: DataFrame) -> DataFrame:
    """Merge multi-cluster buckets that have the same minimum node hash, returning ``bucket, node, name, parts``.

    A group of near-duplicates fills one bucket per sketch, so its nodes would otherwise be compared again in each. The
    probability that two buckets have the same minimum is their Jaccard similarity. ``parts`` lists the original buckets
    that contained the node.
    """
    spans_clusters = expr("min(xxhash64(name)) != max(xxhash64(name)) AS is_open")
    buckets = (
        entries.groupBy("bucket")
        .agg(expr("min(xxhash64(node)) AS lowest"), spans_clusters)
        .filter("is_open")
    )
    merged = lookup(entries, buckets, ["bucket"], "inner").groupBy(
        "lowest", "node", "name"
    )
    return merged.agg(collect_list("bucket").alias("parts")).withColumnRenamed(
        "lowest", "bucket"
    )


def _classify_entries(entries: DataFrame, num_pivots: int) -> DataFrame:
    """Keep the entries of buckets that span multiple clusters and add the ``kind`` bitmask."""
    cluster_sizes = entries.groupBy("bucket", "name").agg(expr("count(*) AS nodes"))
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        expr("sum(nodes) AS nodes"), expr("max(struct(nodes, name)) AS largest")
    )
    pivot_expr = (
        f"if((xxhash64(node) / pow(2, 64) + 0.5) * nodes <= {num_pivots}, {_PIVOT}, 0)"
    )
    return lookup(
        entries, bucket_stats.filter("nodes > largest.nodes"), ["bucket"], "inner"
    ).selectExpr(
        *entries.columns,
        f"{pivot_expr} + if(name != largest.name, {_OUTSIDER}, 0) AS kind",
    )


def _candidates(tiles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``low, high, low_name, high_name`` for the pairs to align, emitting each from its first shared bucket."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile, rows, columns = split_tile(tile)
        kinds, sizes, coverage = (
            tile[name].to_numpy() for name in ("kind", "size", "reach")
        )
        labels = tile["name"].combine_chunks().dictionary_encode().indices.to_numpy()
        hashes = binary_column_to_matrix(tile, "hashes")
        pair_mask = (
            (rows < columns)
            & (kinds[rows] | kinds[columns] == _BOTH)
            & (labels[rows] != labels[columns])
        )
        left, right = (
            np.broadcast_to(side, pair_mask.shape)[pair_mask]
            for side in (rows, columns)
        )
        min_matches = (
            method.threshold * np.maximum(sizes[left], sizes[right])
            - ROUNDING_TOLERANCE
        )
        has_coverage = np.minimum(coverage[left], coverage[right]) >= min_matches
        left = left[has_coverage]
        right = right[has_coverage]

        in_merged_bucket = np.isin(
            hashes.view(np.int64), tile["parts"].combine_chunks().flatten().to_numpy()
        )
        is_shared = hashes[left] == hashes[right]
        is_candidate = in_merged_bucket[left, is_shared.argmax(axis=1)] & (
            is_shared.sum(axis=1) >= max(method.min_shared, 1)
        )
        if is_candidate.any():
            minima = binary_column_to_matrix(tile, "minima")
            is_candidate[is_candidate] = method.in_same_order(
                minima[left[is_candidate]], minima[right[is_candidate]]
            )
        indices_by_side = {"low": left[is_candidate], "high": right[is_candidate]}
        return pa.table(
            {
                f"{prefix}_{name}": tile[name].take(indices)
                for prefix, indices in indices_by_side.items()
                for name in node_columns
            }
        )

    node_columns = ("node", "name", "hub")
    schema = ", ".join(
        f"{prefix}_{name} binary" for prefix in ("low", "high") for name in node_columns
    )
    pairs = tiles.groupBy(*TILE_KEYS).applyInArrow(find_tile_pairs, schema)
    non_hub_pairs = pairs.filter("NOT (low_hub <=> high_node OR high_hub <=> low_node)")
    return non_hub_pairs.selectExpr(
        "low_node AS low", "high_node AS high", "low_name", "high_name"
    )


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = method.sketch(*hash_words(batch["text"])).hashes
            yield batch.select(["doc_id", "node"]).append_column(
                "sketches", _to_list_array(hashes)
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, node binary, sketches array<long>"
    )


def _words(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``words``, its word hashes packed as binary."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "words", to_binary_array(*hash_words(batch["text"]))
            )

    return texts.mapInArrow(
        hash_batches, texts.drop("text").schema.toNullable().add("words", "binary")
    )


def _aligned(pairs: DataFrame, nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Align the ``low, high`` pairs and keep those that meet the similarity threshold.

    ``pairs`` provides the ``words`` of ``low``, and ``nodes`` provides those of ``high``.
    """

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            sides = (
                _unpack_word_hashes(batch[column]) for column in ("words", "high_words")
            )
            is_similar = map(
                method.similar,
                *(np.split(values, offsets[1:-1]) for values, offsets in sides),
            )
            yield batch.drop_columns(["words", "high_words"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    joined = lookup(
        pairs,
        nodes.selectExpr("node AS high", "words AS high_words"),
        ["high"],
        "inner",
    )
    return joined.mapInArrow(filter_similar_pairs, pairs.drop("words").schema)


def _to_list_array(hashes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, hashes.size + 1, hashes.shape[1]), hashes.view(np.int64).ravel()
    )


def _unpack_word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(words)
    return data.view(WORD_HASH_DTYPE), offsets // WORD_HASH_DTYPE.itemsize
