"""Assign node IDs in a trie that is too large for one task, without materializing its prefixes.

Keys with a common prefix are adjacent when sorted, so each key reuses the leading nodes of the previous key and
creates the rest. The sorted keys are partitioned into blocks. A node that spans two blocks lies on the path of their
boundary key, so boundary keys are processed first, recursively. Each block then depends only on its two boundaries.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, zeroifnull

from rosterspark.llm.ordering import add_row_index
from rosterspark.operators.first_rows import union_by_name
from rosterspark.scratch import Scratch

BLOCK_KEYS = 1 << 14
ROOT = 0


def build_trie_paths(
    keys_df: DataFrame, scratch: Scratch, block_size: int = BLOCK_KEYS
) -> DataFrame:
    """Return ``key, rank, path`` for a column of distinct strings. ``rank`` is zero-based, in code point order.

    ``path[d]`` is the node ID for the key's first d code points. Two prefixes have the same ID if and only if they
    are equal. The cost is linear in the total key length.
    """
    ranked_df = add_row_index(keys_df.toDF("key").orderBy("key"), "rank", scratch)
    num_keys, max_key_length = ranked_df.agg(
        count("*"), zeroifnull(F.max(length("key")))
    ).first()

    def build_paths(stride: int) -> DataFrame:
        span = stride * block_size
        level_df = ranked_df.filter(col("rank") % stride == 0).withColumn(
            "block", expr(f"rank DIV {span}")
        )
        if num_keys > span:
            adjacent_blocks = expr(
                f"explode(array(rank DIV {span} - 1, rank DIV {span}))"
            )
            level_df = union_by_name(
                [
                    level_df.filter(col("rank") % span != 0),
                    build_paths(span).withColumn("block", adjacent_blocks),
                ]
            )

        def assign_node_ids(
            group_key: tuple[pa.Scalar, ...], block: pa.Table
        ) -> pa.Table:
            return _build_block_paths(
                block, (group_key[0].as_py() + 1) * span, max_key_length
            )

        return level_df.groupBy("block").applyInArrow(
            assign_node_ids, "key string, rank long, path array<long>"
        )

    return build_paths(1)


def _build_block_paths(block: pa.Table, end_rank: int, max_key_length: int) -> pa.Table:
    """Build paths for the keys before ``end_rank``. A new node at depth d gets the ID ``rank * max_key_length + d``."""
    rows = block.sort_by("rank").to_pylist()
    previous = {"key": "", "path": [ROOT]}
    boundary = rows.pop() if rows[-1]["rank"] == end_rank else previous
    for row in rows:
        if not row.get("path"):
            prefix_paths = (
                other["path"][: len(commonprefix([other["key"], row["key"]])) + 1]
                for other in (previous, boundary)
            )
            shared_path = max(prefix_paths, key=len)
            base_id = row["rank"] * max_key_length
            row["path"] = [
                *shared_path,
                *range(base_id + len(shared_path), base_id + len(row["key"]) + 1),
            ]
        previous = row
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {"key": pa.string(), "rank": pa.int64(), "path": pa.list_(pa.int64())}
        ),
    )
