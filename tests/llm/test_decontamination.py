"""Test winnowing-based contamination detection against a brute-force n-gram search."""

import random
import re
from pathlib import Path

import numpy as np
import pytest

from feira.llm import queries, statements
from feira.llm.decontamination import find_contamination, winnow
from feira.operators import joins
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_words,
    table,
    make_text,
)
from tests.support.compare import Result, assert_results_equal, run_sql

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items):
    words, ngram_index = tokenize_words(text), {}
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if item_id is not None
    ):
        for i in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(item_words[i : i + 10], set()).add(str(item_id))
    matched_positions, matched_items = set(), set()
    for width in {len(ngram) for ngram in ngram_index}:
        for i in range(len(words) - width + 1):
            if item_ids := ngram_index.get(words[i : i + width]):
                matched_positions.update(range(i, i + width))
                matched_items |= item_ids
    return len(words), len(matched_positions), sorted(matched_items)


def test_winnow_selects_exactly_the_window_minima():
    hashes = np.random.default_rng(0).integers(1, 9, 60, np.uint64)
    offsets = np.array([0, 3, 30, 60])
    windows = [
        range(i, i + 4) for a, b in zip(offsets, offsets[1:]) for i in range(a, b - 3)
    ]
    expected = {
        i for window in windows for i in window if hashes[i] == hashes[window].min()
    }
    assert winnow(hashes, offsets, 4).tolist() == sorted(expected)


@pytest.mark.parametrize(("gram", "broadcast"), [(6, True), (2, False), (10, True)])
def test_contamination_matches_brute_force(spark, monkeypatch, gram, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(gram)
    sources = [make_words(f"item{n}", n) for n in (1, 3, 6, 7, 9, 10, 11, 25, 60)]
    sources += [["on", "and"] * 8, rng.choices("ab", k=30), sources[-1][20:40]]
    items = [
        *enumerate(map(" ".join, sources)),
        (4, make_text("twin", 12)),
        (None, make_text("lost", 12)),
    ]
    items += [items[5], (50, None), (51, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        make_text("lost", 12),
        make_text("twin", 12),
        make_text("twin", 12),
    ]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(20)]
    for n in range(300):
        source = rng.choice(sources)
        start = rng.choice([0, rng.randrange(len(source))])
        excerpt = rng.choice([" ", ", ", "\n_"]).join(
            source[start : start + rng.randint(8, 13)]
        )
        texts.append(
            f"{make_text(n, n % 7)} {rng.choice([excerpt, excerpt.upper()])} {make_text(-n, n % 5)}"
        )
    docs = support.with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_by_id(
        find_contamination(docs, table(spark, items, ITEM_SCHEMA), gram=gram)
    )
    actual = [(row.n_words, row.n_hit, row["items"]) for row in rows]
    assert actual == [brute_force_contamination(text, items) for text in texts]
    support.assert_input_columns_preserved(rows, {"items"})


def test_spans_are_byte_ranges_and_null_ids_are_allowed(spark):
    docs = table(spark, [(None, "é, One two! x one-two")] * 2)
    rows = find_contamination(
        docs, table(spark, [(1, "one two")], ITEM_SCHEMA)
    ).collect()
    assert [row.hit_spans for row in rows] == [[(4, 11), (15, 22)]] * 2


def test_empty_tables(spark):
    row = find_contamination(
        make_documents(spark, ["a b"]), table(spark, [], ITEM_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, corpus):
    expected = run_sql(statements.BENCHMARK_OVERLAP_SQL, Path(corpus))
    assert_results_equal(Result.of(queries.benchmark_overlap(spark, corpus)), expected)
