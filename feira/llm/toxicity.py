"""Document toxicity scoring and flagging with per-language thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    sha2,
)

from feira.llm.convolution import ConvolutionalClassifier
from feira.llm.corpus import share, persist_to_storage, with_computed_columns
from feira.llm.learning import training_sample
from feira.operators.frames import create_small_dataframe
from feira.operators.joins import join_lookup

DEFAULT_THRESHOLD = 0.5

# Hold out one in N texts from training, so that even a small corpus has calibration data.
_CALIBRATION_EVERY = 8

# Candidate thresholds are spaced 1 / _THRESHOLD_STEPS apart.
_THRESHOLD_STEPS = 100

# Regularization: moving a threshold to 0 or 1 must avoid this many errors, limiting one row's effect.
_MIN_ERROR_REDUCTION = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier and the SHA-256 digests of its training texts (``seen``)."""

    network: ConvolutionalClassifier
    seen: frozenset[str]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    widths: Sequence[int] = (1, 2, 3),
    filters: int = 8,
    dimensions: int = 8,
    steps: int = 600,
    max_documents: int = 12_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, label); 1 is toxic.

    Training uses a sample of untruncated texts, capped at ``max_documents`` and ``max_bytes`` in
    total. The rest are held out for ``calibrate_thresholds``. Null labels, unmatched labels and
    empty texts are ignored. With no training data, every text scores 0.5.
    """
    texts, train_labels = training_sample(
        docs.filter(~_is_calibration_text()), labels, max_documents, max_bytes
    )
    targets = (np.array(train_labels) == 1).astype(np.float32)
    network = ConvolutionalClassifier.fit(
        texts, targets, widths, filters, dimensions, steps, seed
    )
    return ToxicityModel(
        network, frozenset(sha256(text).hexdigest() for text in texts.each())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability of the full text, using no other columns.

    Null texts and texts without words get the model's minimum score. Scoring does not require a
    shuffle.
    """
    get_network = share(docs.sparkSession, model.network)
    return with_computed_columns(
        docs, lambda texts: [get_network().probabilities(texts)], "score double"
    )


def calibrate_thresholds(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that minimizes errors on all held-out labelled rows.

    Only training texts and their duplicates are excluded, because the model is overconfident on
    them. A language with few training examples gets underconfident scores and thus a lower
    threshold. Ties go to the threshold closest to 0.5, then to the lower one.
    """
    train_digests_df = create_small_dataframe(
        docs.sparkSession, [(digest,) for digest in model.seen], "digest string"
    )
    valid_df = docs.select("doc_id", "lang", "text").dropna()
    holdout_df = valid_df.join(
        broadcast(train_digests_df), sha2("text", 256) == col("digest"), "left_anti"
    )
    valid_labels_df = labels.select("doc_id", "label").dropna().distinct()
    scored_df = (
        score_toxicity(holdout_df, model).drop("text").join(valid_labels_df, "doc_id")
    )
    return best_thresholds(scored_df)


def best_thresholds(scored_df: DataFrame) -> DataFrame:
    """Select the lowest-cost threshold for each language from (lang, score, label) rows."""
    score_bucket = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    toxic_count = expr("count_if(label = 1) AS toxic")
    clean_count = expr("count_if(label <> 1) AS clean")
    histogram_df = scored_df.groupBy("lang", score_bucket).agg(toxic_count, clean_count)
    candidates_df = histogram_df.withColumn(
        "border", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    errors_df = candidates_df.groupBy(
        "lang", (col("border") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(expr("sum(if(step < border, toxic, clean)) AS errors"))
    cost = col("errors") + 2 * _MIN_ERROR_REDUCTION * F.abs(
        col("threshold") - DEFAULT_THRESHOLD
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(cost, "threshold"))
    return persist_to_storage(
        errors_df.withColumn("rank", rank)
        .filter("rank = 1")
        .select("lang", "threshold")
    )


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang``, and ``flagged`` (``score >= threshold``).

    The threshold defaults to 0.5 for null or uncalibrated languages.
    """
    joined_df = join_lookup(scored_df.drop("threshold"), thresholds_df, "lang", "left")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _is_calibration_text() -> Column:
    """Return the holdout predicate. Hashing the text keeps duplicates in the same split."""
    return crc32(col("text").cast("binary")) % _CALIBRATION_EVERY == 0
