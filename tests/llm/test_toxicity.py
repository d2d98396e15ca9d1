"""All insults in these tests are made-up words."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rosterspark.llm import subword_model
from rosterspark.llm.queries import toxicity_scores
from rosterspark.llm.subword_model import TrainingConfig, fit_subword_model
from rosterspark.llm.toxicity import (
    bounded_sample,
    filter_non_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import documents, edge_case_documents, prose
from tests.support import assert_same_rows, make_df, rows

INSULTS = ("grumblewick", "snorflax", "quibbleroth")
LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def insulting(chance, words, insults=INSULTS):
    tokens = prose(chance, words).split() + chance.choices(insults, k=2 + words // 40)
    return " ".join(chance.sample(tokens, len(tokens)))


def reference_score(model, text):
    def hash_to_bucket(ngram):
        hash_value = 0
        for character in ngram:
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return hash_value >> 42

    def score_window(words):
        padded_words = [f"<{word}>" for word in words]
        ngrams = [
            word[i : i + size]
            for word in padded_words
            for size in range(3, 7)
            for i in range(len(word) - size + 1)
        ]
        embedding_sum = sum(
            (embedding_by_bucket.get(hash_to_bucket(ngram), 0) for ngram in ngrams),
            np.zeros(len(model.weights)),
        )
        clean_logit, toxic_logit = (
            100 * embedding_sum / max(len(ngrams), 1) @ model.weights + model.bias
        )
        return 1 / (1 + math.exp(clean_logit - toxic_logit))

    embedding_by_bucket = dict(
        zip(model.buckets.tolist(), model.embeddings, strict=True)
    )
    words = [word.strip(".,!").lower() for word in text.split()]
    max_start = max(len(words) - 192, 0)
    steps = math.ceil(max_start / 96)
    return max(
        score_window(words[step * max_start // max(steps, 1) :][:192])
        for step in range(steps + 1)
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    texts = [
        (insulting if doc_id % 6 == 0 else prose)(rng, rng.randint(20, 400))
        for doc_id in range(500)
    ]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id % 6 == 0)) for doc_id in range(500)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_toxicity_model(
        documents(spark, labelled[0]), make_df(spark, LABELS_SCHEMA, labelled[1])
    )


def test_classifies_held_out_documents_and_unseen_misspellings(spark, labelled, model):
    assert_same_rows(
        score_toxicity(documents(spark, labelled[0]), model).drop("score"), labelled[1]
    )
    rng = random.Random(2)
    misspelled_texts = [
        insulting(rng, 60, [word])
        for word in ("grumblewik", "SNORFLAXXX!!", "qu1bbleroth")
    ]
    assert model.probabilities(pa.array(misspelled_texts)).min() > 0.5


def test_scores_match_reference_implementation(labelled, model):
    texts = ["", "Zoë!", *(text for _, text in labelled[0][:30])]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


def test_gradients_match_finite_differences(labelled, monkeypatch):
    texts, labels = (np.array([value for _, value in pairs[:60]]) for pairs in labelled)
    captured_args = []
    monkeypatch.setattr(
        subword_model, "_descend", lambda *args: captured_args.extend(args[:-1])
    )
    model = fit_subword_model([pa.record_batch({"text": texts, "label": labels})])

    def compute_perturbed_loss(parameter, step):
        parameter += step
        toxic_probs = model.probabilities(pa.array(texts))
        l2_penalty = 0.01 * ((model.embeddings**2).sum() + (model.weights**2).sum())
        parameter -= step
        return (
            l2_penalty
            - np.log(toxic_probs[labels == 1]).mean()
            - np.log1p(-toxic_probs[labels == 0]).mean()
        ) / 2

    parameters = (model.embeddings, model.weights, model.bias)
    for parameter, gradient in zip(
        parameters, subword_model._compute_gradients(*captured_args, 0.01), strict=True
    ):
        step = 1e-7 * np.random.default_rng(1).standard_normal(parameter.shape)
        loss_delta = compute_perturbed_loss(parameter, step) - compute_perturbed_loss(
            parameter, -step
        )
        assert loss_delta / 2e-7 == pytest.approx(
            (gradient * step).sum() / 1e-7, rel=1e-4
        )


def test_every_discriminative_ngram_gets_an_embedding():
    rng = random.Random(4)
    texts = [
        " ".join(f"{rng.getrandbits(64):x}" for _ in range(1500)) for _ in range(2)
    ]
    examples = pa.record_batch({"text": texts * 20, "label": [0, 1] * 20})
    assert len(fit_subword_model([examples], TrainingConfig(steps=1)).buckets) > 50_000


def test_detects_short_toxic_span_anywhere_in_long_text(model):
    clean_text = prose(random.Random(3), 100_000)
    toxic_span = "snorflax " * 6
    texts = [
        clean_text,
        f"{clean_text} {toxic_span}",
        toxic_span + clean_text,
        f"{clean_text} {toxic_span}{clean_text}",
    ]
    clean_score, *toxic_scores = model.probabilities(pa.array(texts))
    assert clean_score < 0.5 < min(toxic_scores)


def test_model_is_unaffected_by_held_out_labels_invalid_labels_and_partitioning(
    spark, labelled, model
):
    records, labels = labelled
    flipped_labels = [
        (doc_id, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in labels
    ]
    dirty_labels = [(None, 1), (1001, None), (1002, 0), (1002, 1), *flipped_labels[:9]]
    docs_df = documents(
        spark, [*records[::-1], *records[:9], (1001, "snorflax"), (1002, "snorflax")], 7
    )
    retrained_model = train_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, flipped_labels + dirty_labels)
    )
    assert retrained_model.embeddings == pytest.approx(model.embeddings)


def test_sample_respects_row_and_text_size_limits(spark, scratch, labelled):
    input_dfs = documents(spark, labelled[0]), make_df(
        spark, LABELS_SCHEMA, labelled[1]
    )
    assert_same_rows(
        bounded_sample(*input_dfs, scratch, 20, 10**9).groupBy("label").count(),
        [(0, 20), (1, 20)],
    )
    assert (
        4000
        < sum(
            len(row.text)
            for row in bounded_sample(*input_dfs, scratch, 500, 5000).collect()
        )
        <= 5000
    )


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = documents(spark, edge_case_documents())
    scores = rows(score_toxicity(docs_df, model))
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score < 0.5 for _, score, _ in scores
    )
    assert_same_rows(
        filter_non_toxic(
            docs_df.unionByName(documents(spark, [(1, "a snorflax")])), model
        ),
        docs_df,
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_missing_label_class_logs_warning_and_predicts_non_toxic(spark, labels, caplog):
    docs_df = documents(spark, [(1, "snorflax"), (2, None)])
    scores_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert_same_rows(scores_df, [(1, 0.0, 0), (2, 0.0, 0)])
    assert "no document counts as toxic" in caplog.text


def test_held_out_recall_meets_threshold_for_each_class(spark, medium_tables):
    scored_df = toxicity_scores(spark, medium_tables).join(
        spark.read.parquet(f"{medium_tables}/labels.parquet"), "doc_id"
    )
    results = rows(scored_df.select("doc_id", "held_out", "predicted", "toxic"))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in results)
    for label in (0, 1):
        is_correct = [
            predicted == label
            for _, held_out, predicted, toxic in results
            if held_out and toxic == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
