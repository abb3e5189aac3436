"""Tests for the language identification RNN: gradients, held-out accuracy and edge cases."""

import zlib
from functools import partial

import numpy as np
import pytest

from feira.llm import language, queries
from feira.llm.texts import Texts
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    read,
    table,
    make_text,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text(n, 30, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        rows[0],
        (None, "a", "zz"),
        (100, None, "zz"),
        (101, "", "zz"),
        (102, "b", None),
    ]
    return language.fit_language_model(table(spark, rows, LABELLED_SCHEMA), steps=120)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in language.init_weights(rng, 4, 3).items()}
    mask = np.arange(9)[:, None] < [9, 9, 4, 1, 7]
    batch = rng.integers(0, 6, (9, 5)), mask, rng.integers(0, 3, 5)
    evaluate = partial(language.loss_and_gradients, weights, *batch)
    support.assert_gradients(weights, evaluate, evaluate()[1])


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    expected = [*SYLLABLES] * 10
    texts = [make_text(f"new{n}", 8, lang) for n, lang in enumerate(expected)]
    mixed_text = f"{make_text(0, 500, 'aa')} {make_text(0, 5000, 'bb')}"
    docs = support.with_conflicting_columns(
        make_documents(spark, [*texts, mixed_text, *EDGE_CASE_TEXTS])
    )
    rows = collect_sorted_by_id(language.identify_language(docs, model))
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in rows[:35]] == [*expected, "bb", *["und"] * 4]
    assert all(row.lang_pred in SYLLABLES for row in rows[35:])
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )
    support.assert_input_columns_preserved(rows, {"score", "lang_pred"})


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = [make_text(n, 7 * n, "bb") for n in range(20)]
    unbatched = np.concatenate([model.pool(Texts.of([text])) for text in texts])
    np.testing.assert_allclose(model.pool(Texts.of(texts)), unbatched, atol=1e-6)


def test_labels_every_byte_of_mixed_language_text(spark, model):
    first = make_text(1, 40, "aa")
    second = make_text(1, 40, "cc")
    docs = make_documents(spark, [first + second, None])
    mixed, empty = collect_sorted_by_id(language.label_language_spans(docs, model))
    labels = [
        span.lang for span in mixed.lang_spans for _ in range(span.start, span.end)
    ]
    expected = ["aa"] * len(first) + ["cc"] * len(second.encode())
    assert np.mean(np.array(labels) == expected) > 0.95
    assert empty.lang_spans == []


def test_handles_empty_tables(spark, model):
    untrained_model = language.fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert language.identify_language(
        make_documents(spark, ["ka"]), untrained_model
    ).first()[2:] == ("und", 0)
    assert language.identify_language(make_documents(spark, []), model).collect() == []


def test_report_is_accurate_on_held_out_fold(spark, corpus):
    rows = collect_sorted_by_id(queries.language_id(spark, corpus))
    docs = read(corpus, "documents")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [r.lang_pred == doc["lang"] for r, doc in zip(rows, docs) if r.held_out]
        )
        > 0.95
    )
