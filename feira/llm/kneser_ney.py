"""Perplexity scoring using an n-gram model with interpolated modified Kneser-Ney smoothing."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from feira.llm.corpus import join_annotations, text_digest, with_computed_columns
from feira.llm.ngram_counts import count_ngrams
from feira.llm.ngram_excerpts import apply_with_distributed_lookup
from feira.llm.ngram_tables import NGRAM_PORTION_BYTES, ShardLayout, NgramTables
from feira.llm.parcels import RECORDS_PER_SHARD
from feira.llm.texts import Texts
from feira.operators.frames import unique_column_name
from feira.sources.folders import Folder, create_scratch_folder

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "perplexity")
_SCORE_DDL = "{} bigint, {} bigint, {} double, {} double, {} double".format(
    *_SCORE_COLUMNS
)


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: tables on shared storage, training token count and per-order statistics."""

    layout: ShardLayout
    tokens: int
    tallies: list[list[int]]

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return self.tallies[0][4]


def fit_ngram_model(
    docs: DataFrame,
    *,
    order: int = 3,
    folder: str | os.PathLike | None = None,
    shard_records: int = RECORDS_PER_SHARD,
    mapped_bytes: int = 4 << 30,
) -> NgramModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens, without pruning.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Null texts
    are treated as empty, and rows are not deduplicated. Tables are written to a new subfolder of
    ``folder``, which all executors must share; if omitted, they last only as long as the
    application. ``shard_records`` limits task memory and does not affect the model.

    Every worker memory-maps the tables if they fit in ``mapped_bytes``. For larger tables, lookups
    are shuffled to the shards instead, which is slower but gives the same results.
    """
    if order < 1:
        raise ValueError("an n-gram has at least one token")
    spark = docs.sparkSession
    parent_folder = (
        create_scratch_folder(spark) if folder is None else Folder(spark, folder)
    )
    model_folder = parent_folder.new_child("model")
    model_fields = count_ngrams(
        docs.select("text"), model_folder.url, order, shard_records, mapped_bytes
    )
    return NgramModel(*model_fields)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add each text's total log10 probability as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``; ``n_known``, the in-vocabulary token count; and ``base_score``, the
    log10 probability under an add-one smoothed unigram baseline. A null or empty text has only an
    end token. Out-of-vocabulary words share one extra vocabulary entry, so a model fitted on an
    empty corpus gives every text probability 1. Texts are shuffled only if the model is too large
    to memory-map on every worker.
    """
    if not model.layout.mapped_whole:
        return _score_with_distributed_lookup(docs, model)
    cached_tables: list[NgramTables] = []

    def score_batch(texts: Texts) -> tuple:
        if not cached_tables:
            cached_tables.append(NgramTables(model.layout))
        return _compute_scores(model, cached_tables[0], texts)

    return with_computed_columns(
        docs, score_batch, _SCORE_DDL, portion=NGRAM_PORTION_BYTES
    )


def compute_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if not all(counts_of_counts):
        return np.array(_FALLBACK_DISCOUNTS)
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return np.array([0.0, *estimates] if min(estimates) > 0 else _FALLBACK_DISCOUNTS)


def _score_with_distributed_lookup(docs: DataFrame, model: NgramModel) -> DataFrame:
    def score_batch(
        tables: NgramTables, texts: Texts, keys: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [keys, *_compute_scores(model, tables, texts)], ["key", *_SCORE_COLUMNS]
        )

    join_key = unique_column_name(docs, "text_key")
    scores_col = unique_column_name(docs, "figures")
    keyed_docs = docs.withColumn(join_key, coalesce(text_digest(), lit(b"")))
    word_lookups = [] if model.layout.mapped_words else [NgramTables.words_needed]
    lookups = [*word_lookups, NgramTables.ngrams_needed]
    output_schema = f"key binary, {_SCORE_DDL}"
    scores = apply_with_distributed_lookup(
        keyed_docs, model.layout, lookups, score_batch, output_schema, join_key
    )
    scores_by_text = (
        scores.dropDuplicates(["key"])
        .select("key", struct(*_SCORE_COLUMNS))
        .toDF(join_key, scores_col)
    )
    joined = join_annotations(keyed_docs, scores_by_text, join_key, "left").drop(
        join_key
    )
    return joined.withColumns(
        {field: col(scores_col)[field] for field in _SCORE_COLUMNS}
    ).drop(scores_col)


def _compute_scores(
    model: NgramModel, tables: NgramTables, texts: Texts
) -> tuple[np.ndarray, ...]:
    token_ids, counts, offsets = tables.tokenise(texts)
    base_scores = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
    token_scores = np.log10(_compute_token_probabilities(model, tables, token_ids))
    n_known, base_scores, scores = (
        np.add.reduceat(values, offsets[:-1])
        for values in (np.sign(counts), base_scores, token_scores)
    )
    return (
        np.diff(offsets),
        n_known,
        base_scores,
        scores,
        10 ** (-scores / np.diff(offsets)),
    )


def _compute_token_probabilities(
    model: NgramModel, tables: NgramTables, token_ids: np.ndarray
) -> np.ndarray:
    """Interpolate each token's probability from a uniform base up to its longest known context."""
    probabilities = np.full(token_ids.shape[1], 1 / (model.vocabulary + 1))
    rows = np.arange(token_ids.shape[1] if model.tokens else 0)
    for order, (*counts_of_counts, n_distinct, total) in enumerate(model.tallies, 1):
        discounts = compute_discounts(counts_of_counts)
        if order == 1:
            backoff_mass = discounts[1:] @ [
                *counts_of_counts[:2],
                n_distinct - sum(counts_of_counts[:2]),
            ]
        else:
            context_stats = tables.values("contexts", token_ids[-order:-1]).take(
                rows, axis=1
            )
            has_context = context_stats[0] > 0
            rows = rows[has_context]
            total = context_stats[0, has_context]
            backoff_mass = (discounts[1:] @ context_stats[1:])[has_context]
        (counts,) = tables.values("grams", token_ids[-order:]).take(rows, axis=1)
        discounted_counts = counts - discounts[np.minimum(counts, 3)]
        probabilities[rows] = (
            discounted_counts + backoff_mass * probabilities[rows]
        ) / total
    return probabilities
