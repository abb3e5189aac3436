"""Quality classifier: a two-layer network over pooled word vectors, with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from feira.llm.corpus import CHUNK_BYTES, share, with_computed_columns
from feira.llm.learning import (
    Adam,
    Weights,
    fit_temperature,
    normal,
    sigmoid,
    training_sample,
)
from feira.llm.texts import Texts
from feira.llm.word_vectors import feature_group_sizes, pool_word_vectors

_BATCH_SIZE = 256

# Every Nth sampled text is held out from training and used to fit the temperature.
_CALIBRATION_EVERY = 5

# Noise added to the standardised inputs prevents overfitting on a small sample.
_INPUT_NOISE = 0.15


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, network weights and calibration temperature of a quality classifier."""

    vectors: np.ndarray
    weights: Weights
    temperature: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is high quality."""
        logits = _forward(
            self.weights, pool_word_vectors(self.vectors, texts).astype(float)
        )[1]
        return sigmoid(logits / self.temperature)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray,
    *,
    hidden_size: int = 32,
    steps: int = 2000,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train on documents (doc_id, text) and ``labels`` (doc_id, label), where 1 is good and 0 bad.

    ``vectors`` come from ``learn_word_vectors``. Training uses a sample of at most
    ``max_documents`` untruncated texts, totalling at most ``max_bytes``. Null labels, labels
    without a document and empty texts are ignored; with no training data, every text scores 0.5.
    """
    texts, sample_labels = training_sample(docs, labels, max_documents, max_bytes)
    pooled = [
        pool_word_vectors(vectors, chunk) for chunk in texts.portions(CHUNK_BYTES)
    ]
    features = np.concatenate(pooled or [pool_word_vectors(vectors, texts)])
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng, features.shape[1], hidden_size)
    if not sample_labels:
        return QualityModel(
            vectors, {name: 0 * value for name, value in weights.items()}, 1.0
        )

    mean = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) * np.sqrt(feature_group_sizes(vectors))
    inputs = (features - mean) / scale
    targets = (np.array(sample_labels) == 1).astype(np.float32)
    is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_EVERY == 0
    optimiser = Adam(weights, decay=0.1)
    for step in range(steps):
        batch_indices = rng.choice(np.flatnonzero(~is_holdout), _BATCH_SIZE)
        noisy_inputs = inputs[batch_indices] + normal(
            rng, _INPUT_NOISE, _BATCH_SIZE, inputs.shape[1]
        )
        _, gradients = loss_and_gradients(weights, noisy_inputs, targets[batch_indices])
        optimiser.step(gradients, 0.01 * (1 - step / steps))
    temperature = fit_temperature(
        _forward(weights, inputs[is_holdout])[1], targets[is_holdout]
    )
    # Fold the standardisation into the first layer so that inference can use raw features.
    weights["first"] = weights["first"].astype(float) / scale[:, None]
    weights["first_bias"] = weights["first_bias"] - mean @ weights["first"]
    return QualityModel(vectors, weights, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the full text is high quality.

    Texts that are null or have no words pool to a zero vector and all get the same score. No
    shuffle is required.
    """
    get_model = share(docs.sparkSession, model)
    return with_computed_columns(
        docs, lambda texts: [get_model().probabilities(texts)], "score double"
    )


def initial_weights(rng: np.random.Generator, inputs: int, hidden_size: int) -> Weights:
    """Initialise both layers with random weights and zero biases."""
    return {
        "first": normal(rng, inputs**-0.5, inputs, hidden_size),
        "first_bias": np.zeros(hidden_size, np.float32),
        "second": normal(rng, hidden_size**-0.5, hidden_size),
        "second_bias": np.zeros(1, np.float32),
    }


def loss_and_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean log loss of a batch and its gradients."""
    activations, logits = _forward(weights, inputs)
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, weights["second"]) * (activations > 0)
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), {
        "first": inputs.T @ grad_hidden,
        "first_bias": grad_hidden.sum(axis=0),
        "second": grad_logits @ activations,
        "second_bias": grad_logits.sum(keepdims=True),
    }


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    activations = np.maximum(inputs @ weights["first"] + weights["first_bias"], 0)
    return activations, activations @ weights["second"] + weights["second_bias"]
