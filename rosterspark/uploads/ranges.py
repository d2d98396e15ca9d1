"""Split any number of uploads into ID ranges that are exported and committed independently."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    lit,
    percentile_approx,
    try_element_at,
    when,
)

from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch
from rosterspark.sources.extracts import Extract, MixedExtract
from rosterspark.uploads import admission, intake
from rosterspark.uploads.rules import UploadRules

# Bounded because a range's scratch tables all exist at once, and Spark tracks every output directory until commit.
UPLOADS_PER_RANGE = 100_000
MAX_BROADCAST_UPLOADS = 1_000_000
# Each approximate boundary is accurate to within 1 / _BOUNDARY_PRECISION of a range.
_BOUNDARY_PRECISION = 100


def iter_parsed_ranges(
    uploads: DataFrame, files: DataFrame, rules: UploadRules, scratch: Scratch
) -> Iterator[tuple[DataFrame, Extract]]:
    """Yield the uploads and parsed files for each ID range, or one empty range if there are no uploads.

    File contents are scanned once, regardless of the number of ranges or the table's sort order: they are parsed in
    place and written to a table partitioned by range. Uploads are partitioned the same way, so each range reads only
    its own rows.
    """
    uploads = scratch.table("uploads", uploads)
    upload_count, min_id, max_id = uploads.agg(
        count("*"), F.min("upload_id"), F.max("upload_id")
    ).first()
    boundaries = compute_range_boundaries(
        uploads, math.ceil(upload_count / UPLOADS_PER_RANGE)
    )
    range_no = range_number(boundaries)

    selected = intake.spread(
        files.filter(col("upload_id").between(min_id, max_id))
    ).withColumn("range_no", range_no)
    parsed = admission.parse_expected_files(
        selected, rules.profiles, rules.headers, "range_no"
    )
    if not boundaries:
        # A single range needs no partitioning, which avoids the sort required by a partitioned write.
        yield uploads, MixedExtract(scratch.table("parsed", parsed.rows), parsed.names)
        return

    staged_rows = scratch.table("parsed", parsed.rows, "range_no")
    staged_uploads = scratch.table(
        "placed",
        uploads.withColumn("range_no", range_no).hint("rebalance", "range_no"),
        "range_no",
    )
    for range_index in range(len(boundaries) + 1):
        in_range = col("range_no") == range_index
        yield staged_uploads.filter(in_range).drop("range_no"), MixedExtract(
            staged_rows.filter(in_range), parsed.names
        )


def compute_range_boundaries(uploads: DataFrame, num_ranges: int) -> list[int]:
    """Compute, in one pass, the sorted IDs (inclusive upper bounds) that split uploads into roughly equal ranges."""
    if num_ranges < 2:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        set(
            uploads.agg(
                percentile_approx(
                    "upload_id", quantiles, _BOUNDARY_PRECISION * num_ranges
                )
            ).first()[0]
        )
    )


def range_number(borders: Sequence[int]) -> Column:
    """Count the boundaries below ``upload_id`` using binary search. ``borders`` must be sorted ascending."""
    boundaries = lit(list(borders)).cast("array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(borders).bit_length()))]).cast(
        "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, index + step) < col("upload_id"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def prune_files(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``files`` to the given uploads, if a broadcast join can do so without shuffling file contents.

    This avoids parsing unrelated files. The export ignores them anyway, so pruning is skipped when there are too many
    uploads to broadcast.
    """
    ids = uploads.select("upload_id")
    return (
        lookup(files, broadcast(ids), ["upload_id"], "semi")
        if ids.count() <= MAX_BROADCAST_UPLOADS
        else files
    )
