"""Helpers for reading and normalizing the operators' input tables."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` as is, without converting empty strings to null."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )
