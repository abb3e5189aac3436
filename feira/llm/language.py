"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for each byte, which are mean-pooled per document.
Texts are split into segments and processed in large batches, so each time step takes only a few
array operations and predictions do not depend on the other rows in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feira.llm.arrays import concat_ranges, find_run_offsets
from feira.llm.corpus import with_computed_columns
from feira.llm.learning import Adam, Weights, normal, sigmoid, training_sample
from feira.llm.texts import Texts

UNDETERMINED = "und"

# Segment length in bytes and batch size in segments, for inference and for training.
_SEGMENT, _LANES = 128, 1024
_TRAINING_SEGMENT, _TRAINING_LANES = 48, 128


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier's language labels and network weights."""

    languages: tuple[str, ...]
    weights: Weights

    def pool(self, texts: Texts) -> np.ndarray:
        """Mean-pool the language probabilities over each text's bytes; empty texts get 0."""
        totals = np.zeros((texts.size, len(self.languages)))
        for text_ids, _, mask, probabilities in self._label(texts):
            probabilities *= mask[:, None]
            np.add.at(totals, text_ids, probabilities.sum(axis=0).T)
        return np.minimum(totals / np.maximum(np.diff(texts.bounds), 1)[:, None], 1.0)

    def spans(self, texts: Texts) -> list[list[tuple[int, int, str]]]:
        """Return each text's maximal single-language byte spans as (start, end, language)."""
        labels = np.zeros(len(texts.data), np.int16)
        for _, positions, mask, probabilities in self._label(texts):
            labels[positions[mask]] = probabilities.argmax(axis=1)[mask]
        spans_by_text = []
        for text_labels in np.split(labels, texts.bounds[1:-1]):
            offsets = find_run_offsets(text_labels).tolist()
            spans_by_text.append(
                [
                    (start, end, self.languages[text_labels[start]])
                    for start, end in zip(offsets, offsets[1:])
                ]
            )
        return spans_by_text

    def _label(self, texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, byte positions, a validity mask and probabilities per segment batch."""
        data = np.frombuffer(texts.data, np.uint8)
        segment_counts = -(-np.diff(texts.bounds) // _SEGMENT)
        text_ids = np.repeat(np.arange(texts.size), segment_counts)
        starts = texts.bounds[text_ids] + _SEGMENT * concat_ranges(0, segment_counts)
        for batch_start in range(0, len(starts), _LANES):
            batch = slice(batch_start, batch_start + _LANES)
            positions = starts[batch] + np.arange(_SEGMENT)[:, None]
            mask = positions < texts.bounds[text_ids[batch] + 1]
            states = _compute_hidden_states(
                self.weights, _gather_padded_bytes(data, positions, mask)
            )
            yield text_ids[batch], positions, mask, _compute_language_probabilities(
                self.weights, states
            )


def fit_language_model(
    docs: DataFrame,
    *,
    hidden: int = 8,
    steps: int = 400,
    max_per_language: int = 1000,
    max_documents: int = 50_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns using backpropagation through time.

    The sample is capped at ``max_per_language`` texts per language, and at ``max_documents`` texts
    and ``max_bytes`` overall. Rows missing ``doc_id``, text or language are ignored. ``hidden`` is
    the hidden size per direction; increase it and ``steps`` for more than about ten languages.
    """
    texts, language_names = training_sample(
        docs, "lang", max_documents, max_bytes, max_per_language
    )
    if not language_names:
        return LanguageModel((), {})
    languages, labels, counts = np.unique(
        language_names, return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    weights = init_weights(rng, hidden, len(languages))
    optimiser = Adam(weights)
    data = np.frombuffer(texts.data, np.uint8)
    sampling_probs = 1 / (counts[labels] * len(languages))
    for step in range(steps):
        batch_indices = rng.choice(texts.size, _TRAINING_LANES, p=sampling_probs)
        starts = texts.bounds[batch_indices]
        ends = texts.bounds[batch_indices + 1]
        starts = rng.integers(starts, np.maximum(ends - _TRAINING_SEGMENT, starts) + 1)
        positions = starts + np.arange(_TRAINING_SEGMENT)[:, None]
        mask = positions < ends
        _, gradients = loss_and_gradients(
            weights,
            _gather_padded_bytes(data, positions, mask),
            mask,
            labels[batch_indices],
        )
        optimiser.step(gradients, 0.04 * min(1.0, 2 * (1 - step / steps)))
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get "und" and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. This does not trigger a shuffle.
    """

    def predict_batch(texts: Texts, letter_flags: pa.Array) -> tuple:
        if not model.languages:
            return [UNDETERMINED] * texts.size, np.zeros(texts.size)
        contains_letter = letter_flags.fill_null(False).to_numpy(zero_copy_only=False)
        probabilities = model.pool(texts)
        predictions = np.array(model.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(contains_letter, predictions, UNDETERMINED),
            probabilities.max(axis=1) * contains_letter,
        )

    return with_computed_columns(
        docs, predict_batch, "lang_pred string, score double", has_letter()
    )


def has_letter() -> Column:
    """Check whether ``text`` contains a Unicode letter, which is required to assign a language."""
    return col("text").rlike(r"\p{L}")


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, byte ranges labelled with their language, for mixed-language texts.

    The array is empty for null or empty texts, and for all texts if the model has no languages.
    """
    return with_computed_columns(
        docs,
        lambda texts: [model.spans(texts) if model.languages else [[]] * texts.size],
        "lang_spans array<struct<start: int, end: int, lang: string>>",
    )


def init_weights(rng: np.random.Generator, hidden: int, n_languages: int) -> Weights:
    """Initialise the weights, indexed by direction and then by gate (update, reset, candidate)."""
    input_weights = normal(rng, 0.1, 2, 3, 256, hidden)
    input_weights[:, 0] -= 1
    return {
        "input": input_weights,
        "recurrent": normal(rng, hidden**-0.5, 2, 3, hidden, hidden),
        "output": normal(rng, hidden**-0.5, 2, n_languages, hidden),
    }


def loss_and_gradients(
    weights: Weights, data: np.ndarray, inside: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean log loss and its gradients for segments (step, batch), ignoring padding."""
    caches: tuple[list, list] = ([], [])
    states = _compute_hidden_states(weights, data, caches)
    errors = _compute_language_probabilities(weights, states)
    batch_indices = np.arange(data.shape[1])
    loss = -np.log(errors[:, labels, batch_indices][inside] + 1e-30).mean()
    errors[:, labels, batch_indices] -= 1
    errors *= (inside / inside.sum())[:, None]
    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    for direction, cache in enumerate(caches):
        time_order = slice(None, None, -1 if direction else 1)
        gradients["output"][direction] = (errors @ states[direction]).sum(axis=0)
        grad_output = (errors.transpose(0, 2, 1) @ weights["output"][direction])[
            time_order
        ]
        recurrent_transposed = weights["recurrent"][direction].transpose(0, 2, 1)
        grad_input = np.empty((3, *grad_output.shape), grad_output.dtype)
        grad_state = np.zeros_like(grad_output[0])
        for step in reversed(range(len(cache))):
            prev_state, update, reset, hidden_proj, candidate = cache[step]
            grad_state += grad_output[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input[:, step] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            gradients["recurrent"][direction] += prev_state.T @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        input_bytes = data[time_order].ravel()
        for gate, unit in np.ndindex(3, grad_state.shape[1]):
            grad_unit = grad_input[gate, :, :, unit].ravel()
            gradients["input"][direction, gate, :, unit] = np.bincount(
                input_bytes, grad_unit, 256
            )
    return float(loss), gradients


def _gather_padded_bytes(
    data: np.ndarray, positions: np.ndarray, inside: np.ndarray
) -> np.ndarray:
    """Gather each segment's bytes, padding with spaces past the end of its text."""
    return np.where(inside, data.take(positions, mode="clip"), ord(" ")).astype(np.intp)


def _compute_hidden_states(
    weights: Weights, data: np.ndarray, caches: tuple | None = None
) -> np.ndarray:
    """Return states (direction, step, batch, unit), saving activations to ``caches`` for backprop."""
    recurrent = weights["recurrent"]
    states = np.empty((2, *data.shape, recurrent.shape[-1]), recurrent.dtype)
    for direction, steps in enumerate([range(len(data)), reversed(range(len(data)))]):
        state = np.zeros_like(states[direction, 0])
        for step in steps:
            input_proj = weights["input"][direction].take(
                data[step], axis=1, mode="clip"
            )
            hidden_proj = state @ recurrent[direction]
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if caches:
                caches[direction].append(
                    (state, update, reset, hidden_proj[2], candidate)
                )
            state = np.add(
                state, update * (candidate - state), out=states[direction, step]
            )
    return states


def _compute_language_probabilities(weights: Weights, states: np.ndarray) -> np.ndarray:
    """Return the softmax over languages, shaped (step, language, batch)."""
    scores = weights["output"][0] @ states[0].transpose(0, 2, 1)
    scores += weights["output"][1] @ states[1].transpose(0, 2, 1)
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
