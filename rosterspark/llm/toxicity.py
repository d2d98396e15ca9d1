"""Score documents for toxicity with a subword model trained on the corpus's own labels."""

import io
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from rosterspark.llm.batches import slices
from rosterspark.llm.labels import draw, sample_training_data
from rosterspark.llm.ordering import numbers
from rosterspark.llm.subword_model import (
    SubwordModel,
    TrainingConfig,
    fit_subword_model,
)
from rosterspark.scratch import Scratch

log = logging.getLogger(__name__)

THRESHOLD = 0.5
SAMPLE_PER_CLASS = 3000
SAMPLE_BYTES = 32 << 20


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = SAMPLE_PER_CLASS,
    max_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model to predict ``labels.toxic`` from text alone, excluding held-out documents.

    Training runs in a single task on the output of :func:`bounded_sample`. If either class has no examples, as with
    an empty table, a warning is logged and the model scores every text as 0.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_subword_model(list(slices(batches, "text")), config)
        buffer = io.BytesIO()
        np.savez(buffer, **vars(model))
        yield pa.record_batch({"arrays": [buffer.getvalue()]})

    with Scratch(documents.sparkSession) as scratch:
        sample_df = bounded_sample(documents, labels, scratch, max_per_class, max_bytes)
        model_rows = (
            sample_df.coalesce(1)
            .sortWithinPartitions("draw")
            .mapInArrow(fit_partition, "arrays binary")
            .collect()
        )
    model = (
        SubwordModel(**np.load(io.BytesIO(model_rows[0].arrays)))
        if model_rows
        else fit_subword_model([], config)
    )
    if not len(model.buckets):
        log.warning(
            "The labelled texts do not tell toxic from clean, so no document counts as toxic"
        )
    return model


def bounded_sample(
    documents: DataFrame,
    labels: DataFrame,
    scratch: Scratch,
    max_per_class: int,
    max_bytes: int,
) -> DataFrame:
    """Return a deduplicated ``text, label, draw`` sample of untruncated texts.

    The sample is capped at ``max_per_class`` texts per label and ``max_bytes`` in total.
    """
    grouped = sample_training_data(documents, labels, "toxic", max_per_class).groupBy(
        "text", "label"
    )
    sample_df = scratch.table(
        "sample", grouped.agg(F.min(xxhash64(draw(), "text")).alias("draw"))
    )
    selected_keys = []
    for sample_key, num_bytes in (
        sample_df.select("draw", octet_length("text"))
        .orderBy("draw")
        .head(2 * max_per_class)
    ):
        if num_bytes <= max_bytes:
            selected_keys.append(sample_key)
            max_bytes -= num_bytes
    return sample_df.filter(array_contains(numbers(selected_keys), col("draw")))


def toxicity_score(model: SubwordModel, text: Column) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts are scored by the model's bias."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(model.probabilities(batch["text"]) for batch in batches),
                ]
            )
        )

    # Mark the UDF nondeterministic so that Spark neither re-evaluates it for each reference nor pushes it down.
    return score.asNondeterministic()(coalesce(text, lit("")))


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, including duplicates and rows with null IDs.

    Null text is treated as empty, and a long text gets the score of its most toxic passage. Other columns are
    ignored, and empty input produces an empty result.
    """
    scored_df = documents.select(
        "doc_id", toxicity_score(model, col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def filter_non_toxic(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Keep the rows that score below the toxicity threshold, preserving all columns."""
    return documents.filter(toxicity_score(model, col("text")) < THRESHOLD)
