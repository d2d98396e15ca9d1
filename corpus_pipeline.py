"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES OUTPUT [--work FOLDER]

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous stage's output, and all
but the last preserve the input schema. Intermediate results are written as Parquet tables on shared storage.
If they are persisted in a work folder, a restarted run skips the completed stages.

Every stage processes text without truncation, passes other columns through, and returns no rows for empty input.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from rosterspark.llm.near_duplicates import keep_one_per_class
from rosterspark.llm.packing import pack_documents
from rosterspark.llm.pseudonyms import pseudonymize, require_key, session_key
from rosterspark.llm.quality import filter_by_quality, learn_quality_rules
from rosterspark.llm.queries import BYTE_TOKENIZER
from rosterspark.llm.stages import compute_fingerprint, run_stages
from rosterspark.llm.tables import read_corpus_table
from rosterspark.llm.tokenizing import read_tokenizer_json, resolve_tokenizer_path
from rosterspark.llm.toxicity import filter_non_toxic, train_toxicity_model
from rosterspark.scratch import Scratch, resolve_output_folder
from rosterspark.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the toxicity labels. Keep all rows if either class has no labels.

    Null text is scored as empty, and very long text by its most toxic passage. Duplicates get the same outcome.
    """
    return filter_non_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that fail the rules learned from the quality labels.

    The rules use ratios, so long and short texts are evaluated alike. Duplicates get the same outcome.
    """
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row, the one with the lowest ID, per cluster of exact and near duplicates.

    Null and blank texts form one cluster, and null IDs sort last. Very long texts are aligned over their full length.
    """
    return keep_one_per_class(docs, Scratch(spark))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII throughout each text, regardless of length. No rows are dropped, and nulls are preserved.

    Replacing a month name can change the text length, in which case a numeric ``n_chars`` is adjusted to match.
    """

    def adjust_char_count(df: DataFrame, sign: int) -> DataFrame:
        if dict(df.dtypes).get("n_chars") not in ("int", "bigint"):
            return df
        return df.withColumn(
            "n_chars", col("n_chars") + sign * zeroifnull(length("text"))
        )

    return adjust_char_count(
        pseudonymize(adjust_char_count(docs, -1), session_key(spark)), 1
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs, token ID checksum and position in a 1,024-token sequence.

    Null or empty text yields only the end token, and very long text spans many sequences. Duplicates are not removed.
    """
    return pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    ``work`` is a checkpoint folder for each stage's table and row count. Later runs reuse these as long as the input
    files, the key and the tokenizer are unchanged.
    """
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    fingerprint = work and compute_fingerprint(
        [docs, labels],
        session_key(spark),
        read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)),
    )
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(
        docs, stages, resolve_output_folder(spark, work), fingerprint or ""
    )[0]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline with the session's pseudonymization key and write the result to a new Parquet table."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymize and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the packed pieces")
    parser.add_argument(
        "--work",
        help="a folder for the stages' tables, from which a later run can go on",
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterspark").setLevel(logging.INFO)
    spark = build_session()
    require_key(spark)
    run(spark, options.tables, options.work).write.parquet(options.output)


if __name__ == "__main__":
    main()
