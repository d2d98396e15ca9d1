"""A text classifier over bags of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is wrapped as ``<word>`` and split into character n-grams. A passage is represented by the mean of its
n-gram embeddings, which a linear softmax layer maps to two class probabilities. A misspelt or inflected word
shares most of its n-grams with the form seen in training, so it gets a similar representation.

Mean pooling over a long text would dilute a few discriminative words. Long texts are therefore split into
overlapping passages, and both training and inference use the passage with the highest class 1 probability.
To limit overfitting, only n-grams that are significantly more frequent in one class get an embedding.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rosterspark.llm.batches import lengths_to_offsets, concat_ranges
from rosterspark.llm.words import Words, split_words

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22
PASSAGE_WORDS = 192
# Scale the means by 100 so that embeddings reach useful values within a few steps of initialization.
_FEATURE_SCALE = 100
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    An n-gram is selected if it is more than ``min_ratio`` times as frequent in one class as in the other, with a
    log-likelihood ratio of at least ``min_evidence``.
    """

    dimensions: int = 8
    min_ratio: float = 4.0
    min_evidence: float = 3.0
    steps: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 0


class _NgramBags(NamedTuple):
    """Sparse COO matrix: ``share`` is the scaled fraction of a ``passage``'s n-grams that map to an ``embedding``."""

    passage: np.ndarray
    embedding: np.ndarray
    share: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """Model parameters: one ``embeddings`` row per entry in ``buckets``, plus the softmax ``weights`` and ``bias``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        passages, passage_counts = _split_passages(split_words(texts))
        passage_idx, embedding_idx, freqs = _build_ngram_bags(passages, self.buckets)
        means = np.stack(
            [
                np.bincount(
                    passage_idx, freqs * column[embedding_idx], passage_counts.sum()
                )
                for column in self.embeddings.T
            ],
            1,
        )
        return np.maximum.reduceat(
            _softmax(means @ self.weights + self.bias)[:, 1],
            lengths_to_offsets(passage_counts)[:-1],
        )


def fit_subword_model(
    examples: Sequence[pa.RecordBatch], config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer on ``text, label`` batches, with Adam and balanced class weights.

    If no n-gram is discriminative (for example, when a class has no examples), the model always predicts class 0.
    """
    words = [split_words(batch["text"]) for batch in examples]
    labels = [batch["label"].to_numpy() for batch in examples]
    buckets = _select_discriminative_buckets(words, labels, config)
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    if not len(buckets):
        return SubwordModel(buckets, embeddings, weights, np.array([0.0, -np.inf]))

    bag_batches, offsets = [], np.zeros(1, np.int64)
    for passages, passage_counts in map(_split_passages, words):
        bags = _build_ngram_bags(passages, buckets)
        bag_batches.append(bags._replace(passage=bags.passage + offsets[-1]))
        offsets = np.append(offsets, offsets[-1] + passage_counts.cumsum())
    model = SubwordModel(buckets, embeddings, weights, np.zeros(2))
    _descend(
        model,
        _NgramBags(*map(np.concatenate, zip(*bag_batches, strict=True))),
        offsets,
        np.concatenate(labels),
        config,
    )
    return model


def _descend(
    model: SubwordModel,
    bags: _NgramBags,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    parameters = (model.embeddings, model.weights, model.bias)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, config.steps + 1):
        gradients = _compute_gradients(
            model, bags, offsets, labels, config.weight_decay
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
            parameter -= (
                config.learning_rate * first_moment / (1 - 0.9**step) / denominator
            )


def _compute_gradients(
    model: SubwordModel,
    bags: _NgramBags,
    offsets: np.ndarray,
    labels: np.ndarray,
    weight_decay: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the loss gradients for the embeddings, weights and bias. ``offsets`` delimit each text's passages.

    Mean pooling and the output projection are both linear, so the projection is applied first, to fewer rows.
    """

    def sparse_matmul(
        values: np.ndarray,
        source_idx: np.ndarray,
        target_idx: np.ndarray,
        num_rows: int,
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(target_idx, bags.share * column[source_idx], num_rows)
                for column in values.T
            ],
            axis=1,
        )

    text_idx = np.repeat(np.arange(len(labels)), np.diff(offsets))
    logits = (
        sparse_matmul(
            model.embeddings @ model.weights,
            bags.embedding,
            bags.passage,
            len(text_idx),
        )
        + model.bias
    )
    top_passages = np.lexsort((logits[:, 0] - logits[:, 1], text_idx))[offsets[:-1]]
    logit_grads = np.zeros_like(logits)
    logit_grads[top_passages] = (_softmax(logits[top_passages]) - np.eye(2)[labels]) * (
        0.5 / np.bincount(labels)
    )[labels, None]
    bucket_grads = sparse_matmul(
        logit_grads, bags.passage, bags.embedding, len(model.buckets)
    )
    return (
        bucket_grads @ model.weights.T + weight_decay * model.embeddings,
        model.embeddings.T @ bucket_grads + weight_decay * model.weights,
        logit_grads.sum(axis=0),
    )


def _select_discriminative_buckets(
    words: Sequence[Words], labels: Sequence[np.ndarray], config: TrainingConfig
) -> np.ndarray:
    """Select the n-gram hash buckets that are significantly more frequent in one class.

    Each word is counted once per text, so a single repetitive text cannot skew the frequencies of its class.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for batch_words, batch_labels in zip(words, labels, strict=True):
        text_idx, word_idx, _ = _count_words(
            batch_words, np.ones(len(batch_words.distinct), bool)
        )
        doc_freqs = [
            np.bincount(
                word_idx[batch_labels[text_idx] == label],
                minlength=len(batch_words.distinct),
            )
            for label in (0, 1)
        ]
        for ngram_word_idx, bucket_ids in _hash_ngrams(batch_words.distinct):
            for label in (0, 1):
                np.add.at(
                    counts[label],
                    bucket_ids,
                    doc_freqs[label][ngram_word_idx].astype(np.float32),
                )

    seen_buckets = np.flatnonzero(counts.sum(axis=0))
    counts = counts[:, seen_buckets].astype(np.float64)
    evidence = np.zeros(len(seen_buckets))
    if not counts.sum(axis=1).all():
        return seen_buckets[:0]
    for class_counts, other_counts in (counts, counts[::-1]):
        odds = config.min_ratio * class_counts.sum() / other_counts.sum()
        expected_counts = (class_counts + other_counts) * odds / (1 + odds)
        count_pairs = (
            (class_counts, expected_counts),
            (other_counts, expected_counts / odds),
        )
        log_likelihood_ratio = sum(
            observed * np.log(np.maximum(observed, 1) / expected)
            for observed, expected in count_pairs
        )
        evidence += np.where(class_counts > expected_counts, log_likelihood_ratio, 0)
    return seen_buckets[evidence >= config.min_evidence]


def _split_passages(words: Words) -> tuple[Words, np.ndarray]:
    """Return passages that fully cover each text with at least 50% overlap, and the passage count per text."""
    lengths = np.diff(words.offsets)
    max_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
    counts = 1 + np.ceil(2 * max_starts / PASSAGE_WORDS).astype(np.int64)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = words.offsets[text_idx] + concat_ranges(0, counts) * max_starts[
        text_idx
    ] // np.maximum(counts[text_idx] - 1, 1)
    sizes = (lengths - max_starts)[text_idx]
    return (
        Words(
            words.distinct,
            words.places[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes),
        ),
        counts,
    )


def _build_ngram_bags(words: Words, buckets: np.ndarray) -> _NgramBags:
    has_embedding = np.zeros(1 << BUCKET_BITS, bool)
    has_embedding[buckets] = True
    ngram_counts = np.zeros(len(words.distinct), np.int64)
    matches = []
    for ngram_word_idx, bucket_ids in _hash_ngrams(words.distinct):
        ngram_counts += np.bincount(ngram_word_idx, minlength=len(ngram_counts))
        selected = np.flatnonzero(has_embedding[bucket_ids])
        matches.append(
            (ngram_word_idx[selected], np.searchsorted(buckets, bucket_ids[selected]))
        )
    ngram_word_idx, embedding_idx = map(np.concatenate, zip(*matches, strict=True))
    embedding_idx = embedding_idx[np.argsort(ngram_word_idx, kind="stable")]
    match_counts = np.bincount(ngram_word_idx, minlength=len(ngram_counts))

    passage_idx, word_idx, word_counts = _count_words(words, match_counts > 0)
    bag_sizes = np.add.reduceat(ngram_counts[words.places], words.offsets[:-1])
    repeats = match_counts[word_idx]
    match_idx = concat_ranges(lengths_to_offsets(match_counts)[word_idx], repeats)
    return _NgramBags(
        np.repeat(passage_idx, repeats),
        embedding_idx[match_idx],
        np.repeat(_FEATURE_SCALE * word_counts / bag_sizes[passage_idx], repeats),
    )


def _count_words(
    words: Words, vocab_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the words selected by ``vocab_mask`` in each text. Return text indices, word indices and counts."""
    positions = np.flatnonzero(vocab_mask[words.places])
    text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
    pair_keys, counts = np.unique(
        text_idx * len(vocab_mask) + words.places[positions], return_counts=True
    )
    return *np.divmod(pair_keys, len(vocab_mask)), counts


def _hash_ngrams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word index and hash bucket of every n-gram."""
    code_points = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), "<u4")
    word_idx = np.repeat(
        np.arange(len(words), dtype=np.int32),
        np.fromiter(map(len, words), np.int64) + 2,
    )
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                word_idx[: len(hashes)] == word_idx[length - 1 :]
            )
            yield word_idx[valid_starts], (
                hashes[valid_starts] >> (64 - BUCKET_BITS)
            ).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
