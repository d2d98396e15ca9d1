"""Partition buckets of any size into tiles, so that each task compares nodes pairwise in a small matrix.

A bucket that fits in one block is a single tile. A larger bucket is hash-partitioned into blocks of one node *kind*
each, with a tile for every pair of blocks whose kinds must be compared. Each candidate pair of nodes is then
compared in exactly one tile.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
)

from rosterspark.llm.batches import flatten_bytes
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch

TILE_KEYS = ("bucket", "low_block", "high_block")


def assign_tiles(
    members_df: DataFrame,
    partner_kinds: Sequence[list[int]],
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Assign each ``bucket, node, kind`` row to a ``block`` and replicate it for every tile of that block.

    ``partner_kinds[i]`` lists the kinds to compare with kind ``i`` (zero-based). The relation must be symmetric.
    """
    num_kinds = len(partner_kinds)
    block_counts = array(
        *(ceil(count_if(col("kind") == kind) / block_size) for kind in range(num_kinds))
    )
    layouts_df = members_df.groupBy("bucket").agg(
        count("*").alias("nodes"), block_counts.alias("blocks")
    )
    oversized_df = scratch.table(
        "layouts", layouts_df.filter(col("nodes") > block_size).drop("nodes")
    )
    joined_df = lookup(members_df, oversized_df, ["bucket"]).withColumn(
        "partners", lit(list(partner_kinds))[col("kind")]
    )
    partner_blocks_sql = f"slice(sequence(other, other + {num_kinds} * blocks[other], {num_kinds}), 1, int(blocks[other]))"
    exploded_df = joined_df.selectExpr(
        *members_df.columns,
        f"zeroifnull(kind + {num_kinds} * pmod(xxhash64(node, bucket), blocks[kind])) AS block",
        f"explode(nvl2(blocks, flatten(transform(partners, other -> {partner_blocks_sql})), array(0))) AS met",
    )
    tile_columns = {
        "low_block": least("block", "met"),
        "high_block": greatest("block", "met"),
    }
    return exploded_df.withColumns(tile_columns).drop("met")


def split_tile(tile: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted tile, its low-block indices as a column vector and its high-block indices as a row vector.

    The pairs to compare are those whose low-block index is less than their high-block index.
    """
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks, low, high = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    return tile, np.flatnonzero(blocks == low)[:, None], np.flatnonzero(blocks == high)


def binary_column_to_matrix(tile: pa.Table, column: str) -> np.ndarray:
    """Convert a column of equal-length binary values to a ``uint64`` matrix with one row per value."""
    return (
        flatten_bytes(tile[column].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
