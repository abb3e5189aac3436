"""Shared classifier utilities: bounded training samples, an optimiser and calibration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from feira.llm.corpus import join_annotations, persist_to_storage
from feira.llm.texts import Texts
from feira.operators.frames import create_small_dataframe
from feira.sources.parquet import materialize

Weights = dict[str, np.ndarray]


def training_sample(
    docs: DataFrame,
    labels: DataFrame | str,
    max_documents: int,
    max_bytes: int,
    max_per_label: int | None = None,
) -> tuple[Texts, list]:
    """Sample whole texts and their labels in random order, capped by count and total bytes.

    ``labels`` is a DataFrame of ``doc_id`` and ``label``, or the name of a column in ``docs``. Rows
    with a null id, a null label or empty text are dropped, and texts are deduplicated per label.
    Sampling is by text hash, so the result is independent of ids and partitioning.
    """
    text_hash = xxhash64("text").alias("draw")
    size = octet_length("text").alias("size")
    if isinstance(labels, str):
        labelled_df = docs.select("doc_id", text_hash, size, col(labels).alias("label"))
    else:
        labels_df = labels.select("doc_id", "label").distinct()
        labelled_df = (
            docs.select("doc_id", text_hash, size).distinct().join(labels_df, "doc_id")
        )
    hashed_df = labelled_df.dropna().filter("size > 0").drop("doc_id").distinct()
    sampled_rows = []
    remaining_bytes = max_bytes
    label_counts = Counter()
    candidates_df = _prefilter_sample_candidates(
        hashed_df, max_documents, max_per_label
    ).orderBy("turn", "draw", "label")
    for row in candidates_df.take(max_documents):
        if row.size <= remaining_bytes and label_counts[row.label] != max_per_label:
            sampled_rows.append(row)
            remaining_bytes -= row.size
            label_counts[row.label] += 1
    sampled_hashes_df = create_small_dataframe(
        docs.sparkSession, [(row.draw,) for row in sampled_rows], "draw bigint"
    )
    matched_df = docs.select(text_hash, "text").join(
        broadcast(sampled_hashes_df), "draw", "left_semi"
    )
    table = persist_to_storage(matched_df.dropDuplicates(["draw"])).toArrow()
    index_by_hash = {value: i for i, value in enumerate(table["draw"].to_pylist())}
    texts = table["text"].take(
        pa.array([index_by_hash[row.draw] for row in sampled_rows], pa.int64())
    )
    return Texts.of(texts.combine_chunks()), [row.label for row in sampled_rows]


def estimate_rank_from_hash(hash_col: Column, row_count: Column | int) -> Column:
    """Estimate a row's rank by ``hash_col`` among ``row_count`` rows, assuming uniform hashes."""
    return (hash_col / 2.0**64 + 0.5) * row_count


def may_rank_in_top_n(estimated_rank: Column, n: int) -> Column:
    """Return whether a row could rank in the top ``n``, with a wide margin for estimation error.

    A top-N query collects N rows from every task. Applying this filter first reduces the total
    across all tasks to little more than N.
    """
    return estimated_rank <= n + 8 * n**0.5 + 32


def _prefilter_sample_candidates(
    hashed_df: DataFrame, max_documents: int, max_per_label: int | None
) -> DataFrame:
    """Return the (draw, label) rows that could be sampled, with estimated ranks in ``turn``."""
    materialized = materialize(hashed_df)
    if max_per_label:
        counted_df = join_annotations(
            materialized.read(), materialized.read().groupBy("label").count(), "label"
        )
    else:
        counted_df = materialized.read().withColumn("count", lit(materialized.rows))
    ranked_df = counted_df.withColumn(
        "turn", estimate_rank_from_hash(col("draw"), col("count"))
    )
    return ranked_df.filter(
        may_rank_in_top_n(
            col("turn"), min(max_documents, max_per_label or max_documents)
        )
    )


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(self, weights: Weights, decay: float = 0.0) -> None:
        self.weights = weights
        self.decay = decay
        self.steps = 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(
        self,
        gradients: Weights,
        learning_rate: float,
        sparse_rows: Mapping[str, np.ndarray] | None = None,
    ) -> None:
        """Apply one update. Gradients of weights named in ``sparse_rows`` cover only those rows."""
        self.steps += 1
        bias_correction = (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            rows = (sparse_rows or {}).get(name, slice(None))
            first_moment = self.means[name][rows] = (
                0.9 * self.means[name][rows] + 0.1 * gradient
            )
            second_moment = self.squares[name][rows] = (
                0.999 * self.squares[name][rows] + 0.001 * gradient**2
            )
            update = bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
            self.weights[name][rows] -= learning_rate * (
                update + self.decay * self.weights[name][rows]
            )


def normal(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample initial weights from a normal distribution with standard deviation ``scale``."""
    return scale * rng.standard_normal(shape, np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises log loss on held-out labels.

    Targets are Laplace-smoothed so that a small, perfectly classified sample does not drive the
    temperature to zero. Returns 1 unless both classes are present.
    """
    num_positive = np.sum(labels == 1)
    num_negative = np.sum(labels == 0)
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    candidates = np.geomspace(0.1, 10, 201)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t) for t in candidates
    ]
    return float(candidates[np.argmin(losses)])
