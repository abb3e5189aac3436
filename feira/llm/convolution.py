"""A convolutional text classifier over hashed word embeddings, in NumPy.

A word's embedding is the sum of the embeddings for its hash and its stem's hash. Convolution
filters of several widths are followed by global max pooling and a linear output layer, so a
discriminative phrase counts as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from feira.llm.arrays import hash_rows, mix64
from feira.llm.corpus import CHUNK_BYTES
from feira.llm.learning import Adam, Weights, normal, sigmoid
from feira.llm.texts import ALPHANUMERIC, Texts, Words, hash_slices

_STEM_BYTES = 6
_BATCH_SIZE = 32
_NUM_FOLDS = 8

# Number of words convolved at a time, which bounds memory use on very long texts.
_CONV_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class ConvolutionalClassifier:
    """A binary text classifier, holding its vocabulary of hash buckets and its weights.

    Words are hashed into 2^32 buckets, so a neutral word rarely collides with a discriminative
    one. Only buckets seen in at least two training texts are stored; the rest map to row 0, which
    is all zeros.
    """

    buckets: pd.Index
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: Texts,
        labels: np.ndarray,
        kernel_sizes: Sequence[int],
        num_filters: int,
        embedding_dim: int,
        num_steps: int,
        seed: int,
    ) -> ConvolutionalClassifier:
        """Train on whole texts with 0/1 labels, using ``num_filters`` filters per kernel size."""
        rng = np.random.default_rng(seed)
        hashed_texts = [
            hashes
            for chunk in texts.portions(CHUNK_BYTES)
            for hashes in _hash_words(chunk)
        ]
        buckets, counts = _count_document_frequencies(hashed_texts, labels)
        association = _compute_label_association(counts.sum(axis=0))
        weights = init_weights(
            rng, association, kernel_sizes, num_filters, embedding_dim
        )
        if not hashed_texts:
            return cls(buckets, {name: 0 * value for name, value in weights.items()})

        # Train on out-of-fold association scores, so each text is scored like an unseen one.
        fold_deltas = [
            _compute_label_association(counts.sum(axis=0) - fold_counts) - association
            for fold_counts in counts[: len(hashed_texts)]
        ]
        model = cls(buckets, weights)
        embeddings = weights["embeddings"]
        optimizer = Adam(weights)
        filter_mask = weights["filters"] != 0
        for step in range(num_steps):
            fold = step % len(fold_deltas)
            batch_indices = rng.choice(
                np.arange(fold, len(hashed_texts), _NUM_FOLDS), _BATCH_SIZE
            )
            input_ids = [model._rows(hashed_texts[i]) for i in batch_indices]
            embeddings[1:, 0] += fold_deltas[fold]
            _, gradients, active_ids = loss_and_gradients(
                weights, input_ids, labels[batch_indices]
            )
            embeddings[1:, 0] -= fold_deltas[fold]
            lr = 0.02 * (1 - step / num_steps)
            # Plain SGD keeps embedding updates proportional to the error; Adam overfits rare words.
            embeddings[active_ids] -= lr * gradients.pop("embeddings")
            optimizer.step(
                {**gradients, "filters": gradients["filters"] * filter_mask}, lr
            )
        return model

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = np.array(
            [
                _conv_max_pool(self.weights, self._rows(hashes))[0]
                for hashes in _hash_words(texts)
            ]
        )
        return sigmoid(_forward_dense(self.weights, pooled.astype(float))[1])

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return a text's embedding indices (word, part), padded so a filter fits at every word."""
        input_ids = np.zeros((len(hashes) + len(self.weights["filters"]), 2), np.intp)
        input_ids[: len(hashes)] = (
            self.buckets.get_indexer(hashes.ravel()).reshape(-1, 2) + 1
        )
        return input_ids


def init_weights(
    rng: np.random.Generator,
    association: np.ndarray,
    kernel_sizes: Sequence[int],
    num_filters: int,
    embedding_dim: int,
) -> Weights:
    """Initialize random weights, with each word's label association in embedding dimension 0.

    Filters are biased to propagate that dimension. Max pooling only passes gradients to the words
    it selects, so discriminative words must be selected from the start.
    Filters have shape (offset, dimension, filter) and are zero beyond their kernel size.
    """
    embeddings = normal(rng, 0.01, len(association) + 1, embedding_dim)
    embeddings[1:, 0], embeddings[0] = association, 0
    total_filters = len(kernel_sizes) * num_filters
    kernels = normal(rng, 0.1, max(kernel_sizes), embedding_dim, total_filters)
    kernels[:, 0] += 1
    kernels *= (
        np.arange(max(kernel_sizes))[:, None] < np.repeat(kernel_sizes, num_filters)
    )[:, None]
    return {
        "embeddings": embeddings,
        "filters": kernels,
        "filter_bias": -rng.random(total_filters, np.float32),
        "output": np.full(total_filters, 0.2, np.float32),
        "output_bias": np.full(1, -2, np.float32),
    }


def loss_and_gradients(
    weights: Weights, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the mean log loss, its gradients, and the row indices of the embedding gradients."""
    pool_results = [_conv_max_pool(weights, input_ids) for input_ids in texts]
    hidden, logits = _forward_dense(
        weights, np.array([pooled for pooled, _ in pool_results])
    )
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    grad_pooled = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    offsets = np.arange(len(weights["filters"]))
    argmax_ids = np.array(
        [
            input_ids[positions[:, None] + offsets]
            for input_ids, (_, positions) in zip(texts, pool_results)
        ]
    )
    grad_words = np.einsum("tf,odf->tfod", grad_pooled, weights["filters"])
    active_ids, inverse = np.unique(argmax_ids, return_inverse=True)
    grad_embeddings = np.zeros(
        (len(active_ids), grad_words.shape[-1]), grad_words.dtype
    )
    np.add.at(
        grad_embeddings, inverse.reshape(argmax_ids.shape), grad_words[:, :, :, None]
    )
    gradients = {
        "embeddings": grad_embeddings * (active_ids > 0)[:, None],
        "filters": np.einsum(
            "tf,tfopd->odf", grad_pooled, weights["embeddings"][argmax_ids]
        ),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": grad_logits @ hidden,
        "output_bias": grad_logits.sum(keepdims=True),
    }
    return (
        float(np.mean(np.logaddexp(0, logits) - labels * logits)),
        gradients,
        active_ids,
    )


def _hash_words(texts: Texts) -> list[np.ndarray]:
    """Return each text's word and stem hash buckets as an array of shape (word, part)."""
    words = Words.of(texts, ALPHANUMERIC)
    stem_lengths = np.minimum(words.ends - words.starts, _STEM_BYTES)
    stem_hashes = mix64(hash_slices(texts.data.lower(), words.starts, stem_lengths))
    return np.split(
        np.column_stack([words.hashes, stem_hashes]).astype(np.uint32),
        words.bounds[1:-1],
    )


def _count_document_frequencies(
    hashed_texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the buckets seen in at least two texts, and document counts by (fold, label, bucket).

    An n-gram shared by positive texts is counted once; otherwise every rare word in a text with
    near-duplicates would appear discriminative.
    """
    doc_buckets, seen_ngrams = [], set()
    for hashes, label in zip(hashed_texts, labels):
        if label:
            ngrams = hash_rows(
                np.roll(hashes[:, 0], shift) for shift in range(-2, 3)
            ).tolist()
            hashes = hashes[
                np.array([ngram not in seen_ngrams for ngram in ngrams], bool)
            ]
            seen_ngrams.update(ngrams)
        doc_buckets.append(pd.unique(hashes.ravel()))
    buckets, doc_freqs = np.unique(
        np.concatenate([np.zeros(0, np.uint32), *doc_buckets]), return_counts=True
    )
    buckets = pd.Index(buckets[doc_freqs > 1])
    counts = np.zeros((_NUM_FOLDS, 2, len(buckets) + 1), np.int32)
    for i, (hashes, label) in enumerate(zip(doc_buckets, labels)):
        counts[i % _NUM_FOLDS, int(label), buckets.get_indexer(hashes)] += 1
    return buckets, counts[:, :, :-1]


def _compute_label_association(counts: np.ndarray) -> np.ndarray:
    """Score each bucket's label association from -1 to 1, given document counts (label, bucket).

    The score is based on the log-likelihood ratio of the bucket's label distribution, scaled by
    the largest ratio expected by chance for this number of buckets.
    """
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = priors * np.maximum(counts.sum(axis=0), 1)
    llr = np.sum(counts * np.log(np.maximum(counts, 1) / expected), axis=0)
    return np.sign(counts[1] - expected[1]) * np.tanh((llr / np.log(len(llr) + 2)) ** 2)


def _conv_max_pool(
    weights: Weights, input_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation over a text and the word position where it starts."""
    kernels = weights["filters"].transpose(0, 2, 1)
    pooled = np.full(kernels.shape[1], -np.inf, kernels.dtype)
    positions = np.zeros(len(pooled), int)
    for start in range(0, len(input_ids) - len(kernels) + 1, _CONV_CHUNK_SIZE):
        chunk = input_ids[start : start + _CONV_CHUNK_SIZE + len(kernels) - 1]
        word_vectors, stem_vectors = weights["embeddings"].take(chunk.T, axis=0)
        embedded = (word_vectors + stem_vectors).T
        num_windows = embedded.shape[1] - len(kernels) + 1
        activations = sum(
            kernel @ embedded[:, i : i + num_windows]
            for i, kernel in enumerate(kernels)
        )
        chunk_argmax = activations.argmax(axis=1)
        chunk_max = activations[np.arange(len(chunk_argmax)), chunk_argmax]
        positions = np.where(chunk_max > pooled, start + chunk_argmax, positions)
        pooled = np.maximum(pooled, chunk_max)
    return pooled, positions


def _forward_dense(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + weights["filter_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]
