"""Test bucket boundaries against brute force, and batches by decoding them back to the texts."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feira.llm import batching, queries
from feira.llm.batching import (
    fill_batches,
    load_tokenizer,
    find_optimal_bucket_boundaries,
    plan_batches,
)
from feira.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read,
    table,
    make_text,
    with_conflicting_columns,
)


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9
    ),
    buckets=st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    lengths, counts = np.array(sorted(histogram.items())).T
    boundaries = find_optimal_bucket_boundaries(lengths, counts, buckets)
    candidates = combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
    assert len(boundaries) <= buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, lengths[-1]]) for candidate in candidates
    )


def test_batches_are_full_within_budget_and_round_trip(spark, tokenizer):
    texts = [
        *(make_text(n, n % 90) for n in range(400)),
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 1_100_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7]), (8, "another text")]
    docs = with_conflicting_columns(table(spark, rows))
    plan = plan_batches(docs, tokenizer, max_length=256, buckets=5, batch_tokens=2048)
    filled = sorted(fill_batches(docs, plan, tokenizer, max_length=256).collect())
    batches = defaultdict(list)
    tokens_by_doc = defaultdict(list)
    for row in plan.orderBy("token_start").collect():
        batches[row.batch_id].append(row)
        tokens = filled[row.batch_id].tokens[row.slot]
        assert len(tokens) == row.padded_length
        tokens_by_doc[row.doc_id] += tokens[: row.n_tokens]

    assert sorted(batches) == list(range(len(batches)))
    partial_batches = Counter()
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= 2048
        partial_batches[padded_length] += (len(batch) + 1) * padded_length <= 2048
    assert len(partial_batches) == 5 and max(partial_batches.values()) <= 1

    actual = Counter()
    for doc_id, tokens in tokens_by_doc.items():
        ends = np.flatnonzero(np.equal(tokens, tokenizer.eot_token))
        actual.update(
            (doc_id, tokenizer.decode(tokens[a:b]))
            for a, b in zip([0, *ends + 1], ends)
        )
    assert actual == Counter((doc_id, text or "") for doc_id, text in rows)


@pytest.mark.parametrize("broadcast", [True, False])
def test_plan_with_tokens_builds_batches_without_documents(
    spark, tokenizer, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs = table(
        spark,
        [
            (1, make_text(1, 40)),
            (1, make_text(1, 40)),
            (1, "ka"),
            (None, "to"),
            (2, None),
        ],
    )
    limits = {"max_length": 32, "batch_tokens": 128}
    plan = plan_batches(docs, tokenizer, **limits)
    filled = fill_batches(docs, plan, tokenizer, max_length=32).collect()
    plan_with_tokens = plan_batches(docs, tokenizer, **limits, with_tokens=True)
    assert plan_with_tokens.columns == [*plan.columns, "tokens"]
    assert sorted(
        batching.gather_batches(plan_with_tokens, tokenizer).collect()
    ) == sorted(filled)


def test_fill_batches_raises_if_texts_changed(spark, tokenizer):
    plan = plan_batches(make_documents(spark, ["ka", "to"]), tokenizer)
    with pytest.raises(Exception, match="documents do not hold"):
        fill_batches(make_documents(spark, ["ka", "mi"]), plan, tokenizer).collect()


def test_empty_input_and_invalid_token_budget(spark, tokenizer):
    assert plan_batches(make_documents(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="longest sequence"):
        plan_batches(
            make_documents(spark, []), tokenizer, max_length=10, batch_tokens=9
        )


def test_report_includes_all_tokens(spark, corpus):
    encode = load_tokenizer().encode_ordinary
    token_counts = Counter()
    rows = queries.length_batches(spark, corpus).collect()
    for row in rows:
        token_counts[row.doc_id] += row.n_tokens
    docs = read(corpus, "documents")
    assert token_counts == {doc["doc_id"]: len(encode(doc["text"])) + 1 for doc in docs}
    assert sum(row.padded_length for row in rows) < 1.15 * token_counts.total()
