"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from rosterspark.llm.tables import select_texts

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null IDs have no label, so they are never held out."""
    return expr(f"coalesce(crc32(string(doc_id)) % {NUM_FOLDS} = 0, false)")


def sample_training_data(
    documents: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_per_class`` IDs from each class (0 and 1), sampled by hash.

    Excludes held-out documents, as well as labels that are null, conflicting or have no matching document.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    ).filter(col("doc_id").isNotNull() & col("label").isin(0, 1) & ~held_out())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("if(min(label) = max(label), min(label), NULL) AS label")
    )
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    negatives, positives = (
        doc_labels.filter(col("label") == label)
        .orderBy(draw(), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    # The broadcast side has at most 2 * max_per_class rows.
    return select_texts(documents).join(broadcast(negatives.union(positives)), "doc_id")


def draw() -> Column:
    """Return a deterministic pseudo-random number for each ``doc_id``."""
    return xxhash64("doc_id")
