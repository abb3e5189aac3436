"""Test the n-gram model against a recursive, dictionary-based Kneser-Ney reference."""

import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from feira.llm import hash_arrays, ngram_counts, ngram_excerpts, ngram_tables, queries
from feira.llm.hash_arrays import HashArray
from feira.llm.kneser_ney import compute_discounts, fit_ngram_model, score_texts
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    read,
    make_text,
)
from tests.support.running import own_scratch


def tokens(text):
    return (*(text or "").encode().lower().split(), "end")


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        discounts = [
            compute_discounts([count_of_counts[n, k] for k in (1, 2, 3, 4)])
            for n in range(order + 1)
        ]
        self.kept = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for ngram, count in counts.items():
            self.kept[ngram] = count - discounts[len(ngram)][min(count, 3)]
            self.total[ngram[:-1]] += count
            self.freed[ngram[:-1]] += count - self.kept[ngram]

    def grams(self, text):
        padded = ("begin", *tokens(text))
        return [
            padded[max(end - self.order, 0) : end] for end in range(2, len(padded) + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.words) + 1)
        )
        if not self.total[ngram[:-1]]:
            return lower_order_prob
        return (
            self.kept.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]

    def figures(self, text):
        counts = [self.words[token] for token in tokens(text)]
        smoothed_total = self.words.total() + len(self.words)
        base_score = sum(log10((count + 1) / (smoothed_total + 1)) for count in counts)
        score = sum(log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), np.count_nonzero(counts), base_score, score


def assert_scores(rows, reference, texts):
    actual = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    np.testing.assert_allclose(
        actual, [reference.figures(text) for text in texts], rtol=1e-9
    )


def test_discounts():
    np.testing.assert_allclose(compute_discounts([100, 50, 30, 15]), [0, 0.5, 1.1, 2])
    assert (
        compute_discounts([3, 0, 1, 1]).tolist()
        == compute_discounts([9, 1, 9, 1]).tolist()
        == [0, 0.5, 1, 1.5]
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey([make_text(n, 40) for n in range(60)], 3)
    for context in [("begin",), ("begin", b"ka"), (b"ka", b"to"), (b"never", b"seen")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_hash_array_write_and_mmap_round_trip(tmp_path, key_type):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    values = rng.integers(1, 30, (2, 20_000))
    values[:, 10_000:] = 0
    original = HashArray.of(hashes[:10_000], values[:, :10_000], key_type)
    original.write(f"file://{tmp_path}/new/array")
    mapped = HashArray.map(f"{tmp_path}/new/array")
    assert not mapped.keys.flags.owndata
    assert (mapped.values_at(mapped.find(hashes), 2) == values).all()


@pytest.mark.parametrize(
    ("order", "shard_records"), [(1, 500), (2, 500), (3, 1 << 20), (4, 500)]
)
def test_scores_match_reference(spark, tmp_path, monkeypatch, order, shard_records):
    monkeypatch.setattr(ngram_tables, "_RANKED_WORDS", 20)
    train_texts = [
        *(make_text(n % 150, n % 70) for n in range(240)),
        *EDGE_CASE_TEXTS[:-1],
        "KA ka " * 400,
    ]
    texts = [
        *train_texts[::5],
        *(make_text(f"new{n}", n) for n in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_ngram_model(
        make_documents(spark, train_texts),
        order=order,
        folder=tmp_path,
        shard_records=shard_records,
    )
    rows = collect_sorted_by_id(
        score_texts(
            support.with_conflicting_columns(make_documents(spark, texts)), model
        )
    )
    assert_scores(rows, ReferenceKneserNey(train_texts, order), texts)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in rows
    )
    support.assert_input_columns_preserved(rows, {"score", "n_tokens"})


def test_spark_distributes_tables_when_storage_is_not_mounted(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "mounted_path", lambda url: None)
    texts = [make_text(n, 20) for n in range(10)]
    docs = make_documents(spark, texts)
    assert_scores(
        collect_sorted_by_id(score_texts(docs, fit_ngram_model(docs))),
        ReferenceKneserNey(texts, 3),
        texts,
    )


def test_model_too_large_to_mmap_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(ngram_excerpts, "NGRAM_PORTION_BYTES", 40_000)
    train_texts = [
        *(make_text(n % 150, n % 70) for n in range(240)),
        *EDGE_CASE_TEXTS[:-1],
        *["ka to"] * 150,
    ]
    texts = [
        *train_texts[::5],
        *(make_text(f"new{n}", n) for n in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_ngram_model(
        make_documents(spark, train_texts), shard_records=1000, mapped_bytes=0
    )
    rows = collect_sorted_by_id(
        score_texts(
            support.with_conflicting_columns(make_documents(spark, texts)), model
        )
    )
    assert not model.layout.mapped_whole
    assert_scores(rows, ReferenceKneserNey(train_texts, 3), texts)
    support.assert_input_columns_preserved(rows, {"score", "n_tokens"})
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_only_vocabulary_is_distributed_when_ngrams_exceed_mmap_limit(
    spark, monkeypatch
):
    for module in (ngram_tables, hash_arrays):
        monkeypatch.setattr(module, "mounted_path", lambda url: None)
    texts = [make_text(n, 200) for n in range(100)]
    docs = make_documents(spark, texts)
    model = fit_ngram_model(docs, mapped_bytes=120_000)
    distributed_files = [
        url for url in spark.sparkContext.listFiles if model.layout.folder in url
    ]
    assert [url.rstrip("/").rpartition("-")[2] for url in distributed_files] == [
        "words"
    ]
    assert_scores(
        collect_sorted_by_id(score_texts(docs, model)),
        ReferenceKneserNey(texts, 3),
        texts,
    )


def test_large_model_fits_and_scores_in_batches_and_removes_intermediate_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngram_excerpts, "NGRAM_PORTION_BYTES", 100_000)
    monkeypatch.setattr(ngram_excerpts, "_PORTIONS_PER_WAVE", 2)
    monkeypatch.setattr(ngram_counts, "_SHARDS_PER_WAVE", 2)
    texts = [*(make_text(n % 50, 900) for n in range(60)), None, ""]
    docs = make_documents(spark, texts)
    with own_scratch(spark, tmp_path) as scratch_bytes:
        model = fit_ngram_model(docs, shard_records=15_000, mapped_bytes=200_000)
        rows = collect_sorted_by_id(score_texts(docs, model))
    assert model.layout.mapped_words and not model.layout.mapped_whole
    assert scratch_bytes() < sum(map(len, texts[:-2])) / 4
    assert_scores(rows, ReferenceKneserNey(texts, 3), texts)


def test_empty_tables(spark):
    model = fit_ngram_model(make_documents(spark, []))
    assert score_texts(make_documents(spark, ["a b"]), model).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_report_matches_reference(spark, corpus):
    docs = read(corpus, "documents")
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    model = ReferenceKneserNey(
        [doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out], 3
    )
    rows = collect_sorted_by_id(queries.ngram_perplexity(spark, corpus))
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {model.words.total()}
    assert_scores(rows, model, [doc["text"] for doc in docs])
