"""Test the quality and toxicity classifiers: gradients, held-out accuracy and edge cases.

The low-quality texts and the "insults" are synthetic.
"""

import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from feira.llm import convolution, quality, queries, toxicity
from feira.llm.learning import (
    fit_temperature,
    may_rank_in_top_n,
    sigmoid,
    training_sample,
    estimate_rank_from_hash,
)
from feira.llm.texts import Texts
from feira.llm.word_vectors import learn_word_vectors, pool_word_vectors
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_words,
    read,
    table,
    make_text,
)

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [(None, 1), (0, None), (10**9, 1)]


def junk(seed):
    words = make_words(seed, 40)
    return [" ".join(words[:1] * 40), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


def insulting(seed, length=40):
    return f"{make_text(seed, length)} {['Zorblat', 'fnordik', 'grubwort!'][seed % 3]} {make_text(-seed, 3)}"


def make_labelled_documents(spark, positives, negatives):
    labels = [*enumerate([1] * len(positives) + [0] * len(negatives))]
    return make_documents(spark, [*positives, *negatives, None]), table(
        spark, labels * 2 + EDGE_CASE_LABELS, LABEL_SCHEMA
    )


def held_out_accuracy(rows, corpus, label_column):
    true_labels = {row["doc_id"]: row[label_column] for row in read(corpus, "labels")}
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    return np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows])


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    texts = [make_text(n, 20) for n in range(100)]
    docs, labels = make_labelled_documents(spark, texts[:90] * 2, texts[90:])
    sample, sample_labels = training_sample(docs, labels, 30, 2000)
    assert 1800 < len(sample.data) <= 2000
    assert [
        int(texts.index(text.decode()) < 90) for text in sample.each()
    ] == sample_labels
    assert training_sample(docs.repartition(7), labels, 30, 2000)[0].data == sample.data
    assert (
        sorted(training_sample(docs, labels, 99, 10**6, 12)[1]) == [0] * 10 + [1] * 12
    )


def test_sample_prefilter_keeps_top_n_with_few_extra_rows(spark):
    hashes = spark.range(1_000_000).select(xxhash64("id").alias("draw"))
    candidates = sorted(
        hashes.filter(
            may_rank_in_top_n(estimate_rank_from_hash(col("draw"), 1_000_000), 1000)
        ).collect()
    )
    assert len(candidates) < 1500
    assert candidates[:1000] == hashes.orderBy("draw").take(1000)


def test_rows_with_duplicate_ids_keep_their_labels(spark):
    rows = [
        (1, "ka", "aa"),
        (1, "sch", "bb"),
        (2, "to", None),
        (None, "mi", "aa"),
        (3, "", "aa"),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")
    sample, sample_labels = training_sample(docs, "lang", 10, 100)
    assert sorted(zip(sample.each(), sample_labels)) == [(b"ka", "aa"), (b"sch", "bb")]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, 0.1)
    assert fit_temperature(logits, np.ones(20_000)) == 1


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        f"{a}{n} {word} {a}{n + 1}" for a, word in ("pu", "pv", "qw") for n in range(30)
    ]
    vectors = learn_word_vectors(make_documents(spark, texts), dimensions=64)
    u, v, w = pool_word_vectors(vectors, Texts.of(["u", "v", "w"]))[:, :64]
    assert u @ v > 0.99 and abs(u @ w) < 0.5
    repartitioned = make_documents(spark, texts).repartition(5)
    assert (learn_word_vectors(repartitioned, dimensions=64) == vectors).all()


def test_quality_gradients():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in quality.initial_weights(rng, 5, 4).items()
    }
    batch = rng.normal(size=(9, 5)), rng.integers(0, 2, 9)
    loss_fn = partial(quality.loss_and_gradients, weights, *batch)
    support.assert_gradients(weights, loss_fn, loss_fn()[1])


def test_convolution_gradients():
    rng = np.random.default_rng(0)
    initial_weights = convolution.init_weights(rng, rng.random(20), (1, 2, 3), 2, 4)
    weights = {name: value.astype(float) for name, value in initial_weights.items()}
    texts = [
        np.pad(rng.integers(1, 21, (n, 2)), [(0, 3), (0, 0)]) for n in (0, 1, 6, 15)
    ]
    loss_fn = partial(
        convolution.loss_and_gradients, weights, texts, np.array([0, 1, 0, 1])
    )
    _, gradients, embedding_indices = loss_fn()
    dense_grad = np.zeros_like(weights["embeddings"])
    dense_grad[embedding_indices] = gradients["embeddings"]
    support.assert_gradients(weights, loss_fn, {**gradients, "embeddings": dense_grad})


def test_quality_scores_for_unseen_and_edge_case_texts(spark):
    docs, labels = make_labelled_documents(
        spark, [make_text(n, 40) for n in range(150)], [junk(n) for n in range(60)]
    )
    model = quality.fit_quality_model(docs, labels, learn_word_vectors(docs))
    texts = [
        *(make_text(n, 40) for n in range(500, 520)),
        *map(junk, range(500, 520)),
        *EDGE_CASE_TEXTS,
    ]
    test_docs = support.with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_by_id(quality.score_quality(test_docs, model))
    assert [row.score > 0.5 for row in rows[:40]] == [True] * 20 + [False] * 20
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        rows[40].score == pytest.approx(rows[41].score) == pytest.approx(rows[42].score)
    )
    support.assert_input_columns_preserved(rows, {"score"})


def test_toxicity_scores_for_unseen_and_edge_case_texts(spark):
    clean = [make_text(n, 44) for n in range(300)]
    docs, labels = make_labelled_documents(
        spark, [insulting(n) for n in range(60)], clean
    )
    model = toxicity.fit_toxicity_model(docs, labels)
    texts = [
        *map(insulting, range(500, 510)),
        insulting(1, 50_000),
        make_text(1, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    test_docs = support.with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_by_id(toxicity.score_toxicity(test_docs, model))
    assert [row.score > 0.5 for row in rows] == [True] * 11 + [False] * 9
    assert (
        rows[12].score == pytest.approx(rows[13].score) == pytest.approx(rows[14].score)
    )
    support.assert_input_columns_preserved(rows, {"score"})


def test_thresholds_are_tuned_per_language(spark):
    low_scores = [("aa", 0.305, 1), ("aa", 0.1, 0)] * 10
    high_scores = [("bb", 0.95, 1), ("bb", 0.705, 0)] * 10
    scored = table(
        spark,
        [*low_scores, *high_scores, ("cc", 0.1, 1)],
        "lang string, score double, label int",
    )
    thresholds = toxicity.best_thresholds(scored)
    docs = table(
        spark, enumerate(["aa", "bb", "cc", "dd", None]), "doc_id int, lang string"
    )
    test_docs = support.with_conflicting_columns(docs).withColumn("score", lit(0.4))
    flagged = collect_sorted_by_id(toxicity.flag_toxic(test_docs, thresholds))
    assert [row.threshold for row in flagged] == [0.3, 0.71, 0.5, 0.5, 0.5]
    assert [row.flagged for row in flagged] == [True, False, False, False, False]


def test_calibration_uses_all_labelled_rows_outside_training_sample(spark, monkeypatch):
    texts = [make_text(n, 20) for n in range(100)] * 2
    docs, labels = make_labelled_documents(spark, [], texts)
    docs, samples = docs.withColumn("lang", lit("aa")), []

    def training_sample_spy(*args):
        samples.append(training_sample(*args))
        return samples[-1]

    monkeypatch.setattr(toxicity, "training_sample", training_sample_spy)
    monkeypatch.setattr(toxicity, "best_thresholds", lambda scored: scored)
    model = toxicity.fit_toxicity_model(docs, labels, steps=1, max_documents=30)
    train_texts = {text.decode() for text in samples[0][0].each()}
    calibration_ids = [
        row.doc_id
        for row in collect_sorted_by_id(
            toxicity.calibrate_thresholds(docs, labels, model)
        )
    ]
    assert len(calibration_ids) == 140
    assert calibration_ids == [
        n for n, text in enumerate(texts) if text not in train_texts
    ]


def test_empty_tables(spark):
    empty_docs = make_documents(spark, [])
    labels = table(spark, [], LABEL_SCHEMA)
    single_doc = make_documents(spark, ["a"])
    vectors = learn_word_vectors(empty_docs)
    for score_fn, model in (
        (quality.score_quality, quality.fit_quality_model(empty_docs, labels, vectors)),
        (toxicity.score_toxicity, toxicity.fit_toxicity_model(empty_docs, labels)),
    ):
        assert score_fn(single_doc, model).first().score == 0.5
        assert score_fn(empty_docs, model).collect() == []


@pytest.mark.parametrize(
    ("report", "name", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_reports_are_accurate_on_held_out_fold(
    spark, corpus, report, name, folds, fold, threshold
):
    rows = report(spark, corpus).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    assert held_out_accuracy(rows, corpus, name) > 0.92
