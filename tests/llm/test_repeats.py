"""Tests for suffix sorting and repeated substring removal against brute-force references."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feira.llm import queries
from feira.llm.repeats import remove_repeats
from feira.llm.suffixes import sort_suffixes
from feira.operators import joins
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


def brute_force_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + length] for doc in encoded for i in range(len(doc) - length + 1)
    )
    for doc in encoded:
        removed_mask = np.zeros(len(doc), bool)
        for offset in range(len(doc) - length + 1):
            if counts[doc[offset : offset + length]] > 1:
                removed_mask[offset : offset + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(doc, np.uint8)[~removed_mask].tobytes()
        yield len(doc), int(removed_mask.sum()), list(
            zip(boundaries[::2], boundaries[1::2])
        ), retained_bytes


def brute_force_passages(texts, length):
    encoded = [(text or "").encode() for text in texts]

    def iter_passages(doc):
        matches = list(re.finditer(rb"\S+", doc))
        words = [match[0] for match in matches]
        for i, last_match in enumerate(matches[length - 1 :]):
            yield b" ".join(words[i : i + length]), matches[i].start(), last_match.end()

    counts = Counter(passage for doc in encoded for passage, _, _ in iter_passages(doc))
    for doc in encoded:
        repeated_mask = np.zeros(len(doc), bool)
        for passage, start, end in iter_passages(doc):
            if counts[passage] > 1:
                repeated_mask[start:end] = True
        boundaries = np.flatnonzero(
            np.diff(repeated_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2]))


@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"abababab"]), min_size=1),
    st.integers(1, 40),
)
def test_suffixes_are_sorted_and_equal_prefixes_share_a_pointer(parts, depth):
    data = b"".join(parts)
    suffixes, pointers = sort_suffixes(data, depth)
    valid_offsets = [offset for offset in suffixes if offset + depth <= len(data)]
    prefixes = [data[offset : offset + depth] for offset in valid_offsets]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    assert (
        len(set(zip(prefixes, pointers[valid_offsets])))
        == len(set(prefixes))
        == len(set(pointers[valid_offsets]))
    )


@pytest.mark.parametrize(
    ("length", "task_bytes", "broadcast"),
    [(400, 1 << 20, True), (400, 4000, False), (13, 2000, True)],
)
def test_removed_substrings_match_brute_force(
    spark, monkeypatch, length, task_bytes, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(length)
    passage = make_text("passage", 150)
    other = make_text("other", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(1, 100, "cc"),
        make_text(1, 100, "cc"),
        "q" * length,
        "r" * (length + 1),
    ]
    texts += [
        f"{make_text(n, n)} {passage[rng.randrange(3) * 90 :]} {make_text(-n, 9)}"
        for n in range(40)
    ]
    texts += [f"{marker}{other[: length - 1]}{marker}" for marker in "12"]
    texts += [f"{marker}{other[-length:]}{marker}" for marker in "34"]
    texts += [
        f"{make_text('self', 90)} | {make_text('self', 90)}",
        other[600:900],
        other[900:1200],
    ]
    texts += [other[600:1200], "uvw" * (length // 3 + 2), make_text("long", 8000, "bb")]
    texts += [f"{make_text(n, 3)} {'ab ' * (100 + 7 * n)}{n}" for n in range(40)]
    docs = support.with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_by_id(
        remove_repeats(docs, length=length, task_bytes=task_bytes)
    )
    actual = [(row.n_bytes, row.n_removed, row.removed_spans, row.kept) for row in rows]
    assert actual == list(brute_force_repeats(texts, length))
    support.assert_input_columns_preserved(rows, {"kept"})


@pytest.mark.parametrize(
    ("words", "task_bytes", "broadcast"), [(50, 1 << 20, True), (13, 1000, False)]
)
def test_passage_spans_match_brute_force(
    spark, monkeypatch, words, task_bytes, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    common = make_words("common", 70, "cc")
    other = make_words("other", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 500,
        make_text(1, words),
        make_text(1, words),
        *[make_text(2, words - 1)] * 2,
    ]
    texts += [
        "q " * words,
        "r " * (words + 1),
        f"{make_text('self', words)} | {make_text('self', words)}",
    ]
    texts += [
        " ".join([f"<{n}", *common[n % 3 * 9 :], f"{n}>", *make_words(-n, n)])
        for n in range(40)
    ]
    texts += [" ".join([marker, *other[: words - 1], marker]) for marker in "12"]
    texts += [sep.join([str(len(sep)), *other[-words:]]) for sep in (" ", "\r\n\t")]
    texts += [
        make_text("case", words),
        make_text("case", words).upper(),
        make_text("long", 40_000, "bb"),
    ]
    texts += [f"{make_text(n, 3)} {'ab ' * (words + 7 * n)}{n}" for n in range(20)]
    docs = support.with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_by_id(
        remove_repeats(docs, passage_words=words, task_bytes=task_bytes)
    )
    assert [row.passage_spans for row in rows] == list(
        brute_force_passages(texts, words)
    )
    actual = [(row.n_bytes, row.n_removed, row.removed_spans, row.kept) for row in rows]
    assert actual == list(brute_force_repeats(texts, 400))
    support.assert_input_columns_preserved(rows, {"kept"})


def test_texts_with_too_few_words_have_no_passage_spans(spark):
    docs = make_documents(spark, ["x" * 200, "x" * 200, " " * 200])
    assert [
        row.passage_spans
        for row in collect_sorted_by_id(remove_repeats(docs, passage_words=50))
    ] == [[]] * 3


def test_report_includes_shared_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(51))
    texts = [f"{make_text(n, 30)} <{n} {passage} {n}>" for n in range(2)] + [
        make_text(2, 200)
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(queries.repeated_strings(spark, str(tmp_path)))
    assert [row.n_removed for row in rows] == [0, 0, 0]
    assert [row.n_passage_bytes for row in rows] == [len(passage), len(passage), 0]


def test_removes_all_text_from_duplicate_rows_with_null_ids(spark):
    docs = table(spark, [(None, make_text(0, 200))] * 2)
    assert [row.kept for row in remove_repeats(docs).collect()] == [b"", b""]


def test_handles_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, corpus):
    texts = [row["text"] for row in read(corpus, "documents")]
    expected = zip(brute_force_repeats(texts, 400), brute_force_passages(texts, 50))
    assert [
        row[1:] for row in collect_sorted_by_id(queries.repeated_strings(spark, corpus))
    ] == [
        (
            n_bytes,
            n_removed,
            len(spans),
            sha256(retained_bytes).hexdigest(),
            sum(end - start for start, end in passages),
        )
        for (n_bytes, n_removed, spans, retained_bytes), passages in expected
    ]
