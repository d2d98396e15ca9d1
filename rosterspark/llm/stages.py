"""Run pipeline stages in sequence with checkpoints, so that an interrupted run can resume.

Each stage attempt writes a new table to the work directory, then a small checkpoint file that references it. Tables are
only read through checkpoints, so partial output is never read and needs no cleanup. A checkpoint's file name is derived
from all of its stage's inputs, so a change to the inputs or to an upstream stage invalidates it.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bit_xor, count, lit, xxhash64
from pyspark.sql.types import StructType

from rosterspark.sources import folders

log = logging.getLogger(__name__)

_CHECKPOINT_BYTES = 1 << 16


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed ``stage``: the name, row count and schema of its output ``table``."""

    stage: str
    table: str
    rows: int
    schema: dict


def run_stages(
    df: DataFrame,
    stages: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
    work_dir: str,
    fingerprint: str,
) -> tuple[DataFrame, list[StageCheckpoint]]:
    """Run the stages that have no checkpoint, and return the last stage's output and all checkpoints.

    ``fingerprint`` must change whenever the results could.
    """
    spark = df.sparkSession
    checkpoints = []
    input_id = fingerprint
    for name, stage in stages:
        path = f"{work_dir}/{name}-{hashlib.sha256(input_id.encode()).hexdigest()[:16]}.json"
        if folders.exists(spark, path):
            checkpoint = StageCheckpoint(
                **json.loads(
                    b"".join(folders.read_chunks(spark, path, _CHECKPOINT_BYTES))
                )
            )
            log.info("%s was finished earlier, with %d rows", name, checkpoint.rows)
        else:
            checkpoint = _commit_stage(name, stage(df), work_dir, path)
            log.info("%s is finished, with %d rows", name, checkpoint.rows)
        checkpoints.append(checkpoint)
        input_id = checkpoint.table
        df = spark.read.schema(StructType.fromJson(checkpoint.schema)).parquet(
            f"{work_dir}/{checkpoint.table}"
        )
    return df, checkpoints


def compute_fingerprint(tables: Iterable[DataFrame], *settings: str) -> str:
    """Return a fingerprint of ``settings`` and the path, size and modification time of every file in ``tables``."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    table_hashes = (
        table.select(file_hash).distinct().agg(bit_xor("file")).first()[0]
        for table in tables
    )
    return json.dumps([*table_hashes, *settings])


def _commit_stage(
    name: str, result: DataFrame, work_dir: str, checkpoint_path: str
) -> StageCheckpoint:
    table = f"{name}-{uuid.uuid4().hex}"
    observation = Observation()
    result.observe(observation, count(lit(1)).alias("rows")).write.parquet(
        f"{work_dir}/{table}"
    )
    checkpoint = StageCheckpoint(
        name, table, observation.get["rows"], result.schema.jsonValue()
    )
    temp_path = f"{work_dir}/{table}/_receipt"
    folders.write_file(
        result.sparkSession, temp_path, json.dumps(asdict(checkpoint)).encode()
    )
    folders.replace(result.sparkSession, temp_path, checkpoint_path)
    return checkpoint
