"""Queries that run each operator on the tables of a corpus folder and return a compact report.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
Queries that train a model mark one fold of the documents as ``held_out`` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from feira.llm import toxicity
from feira.llm.batching import load_tokenizer, plan_batches
from feira.llm.decontamination import find_contamination
from feira.llm.jaccard import group_near_duplicates
from feira.llm.kneser_ney import fit_ngram_model, score_texts
from feira.llm.language import fit_language_model, identify_language
from feira.llm.neighbours import build_index, search
from feira.llm.quality import fit_quality_model, score_quality
from feira.llm.repeats import remove_repeats
from feira.llm.sanitisation import PATTERNS, sanitise
from feira.llm.word_vectors import learn_word_vectors

__all__ = [
    "benchmark_overlap",
    "jaccard_groups",
    "language_id",
    "length_batches",
    "nearest_neighbours",
    "ngram_perplexity",
    "personal_data",
    "quality_scores",
    "repeated_strings",
    "toxicity_scores",
]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's entity counts by kind and all spans redacted by sanitisation."""
    sanitised = sanitise(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitised.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        size(filter_spans("term")).cast("bigint").alias("n_terms"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = _read_docs_with_holdout(spark, folder, 4, 2)
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, the words covered by benchmark 10-grams and the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, n) for n in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on 75% of them; 0.7 or higher counts as good."""
    docs = _read_docs_with_holdout(spark, folder, 4, 2)
    labels = read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_model(
        docs.filter("NOT held_out"), labels, learn_word_vectors(docs)
    )
    scored = score_quality(docs, model)
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.7D) AS predicted"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the documents.

    ``predicted`` uses a fixed threshold of 0.5, and ``flagged`` the per-language ``threshold``.
    """
    docs = _read_docs_with_holdout(spark, folder, 5, 0)
    labels = read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    train_docs = docs.filter("NOT held_out")
    model = toxicity.fit_toxicity_model(train_docs, labels)
    thresholds = toxicity.calibrate_thresholds(train_docs, labels, model)
    return toxicity.flag_toxic(
        toxicity.score_toxicity(docs, model), thresholds
    ).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5D) AS predicted",
        "threshold",
        "flagged",
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing the 400-byte substrings that repeat in the corpus.

    ``n_passage_bytes`` counts the bytes in repeated passages of at least 50 words, whether or not
    they are long enough to be removed.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return remove_repeats(docs, passage_words=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passage_spans, 0L, (n, span) -> n + span.end - span.start) AS n_passage_bytes",
    )


def ngram_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the documents."""
    docs = _read_docs_with_holdout(spark, folder, 7, 2)
    model = fit_ngram_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    score_cols = ("base_score", "score", "perplexity")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, *score_cols
    )


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sequence of the documents with its tokens, length bucket and batch."""
    docs = read_corpus_table(spark, folder, "documents")
    return plan_batches(docs, load_tokenizer(), with_tokens=True)


def _read_docs_with_holdout(
    spark: SparkSession, folder: str, folds: int, held_out: int
) -> DataFrame:
    """Read the documents, assign folds by the CRC32 of their id, and flag the ``held_out`` fold."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    docs = read_corpus_table(spark, folder, "documents")
    return docs.withColumn("held_out", fold.eqNullSafe(held_out))
